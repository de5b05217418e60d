"""Classifiers and the likelihood score on held-out rows; fingerprints against plain parsing."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimflow.llm.fingerprint import Signer, fingerprint_texts, likeness, phrase_ends, signature
from claimflow.llm.likelihood import CLASSES, RARE, WindowNet, fit, huffman, score_likelihood
from claimflow.llm.quality import score_quality
from claimflow.llm.toxicity import GRAMS, char_grams, remove_toxic, score_toxicity
from tests.llm.rows import odd_texts, sentence, table


def labelled(spark, label: str):
    """Documents in which an invented slur, or repeated junk, marks one class."""
    rng = random.Random(5)
    texts, labels = {}, []
    for i in range(400):
        marked = i % 3 == 0
        words = sentence(rng, 40).split()
        if marked and label == "toxic":
            words[rng.randrange(40)] = "zorgwit"  # made up for the test
        if marked and label == "quality":
            words = [w + "###" for w in words]
        texts[i] = " ".join(words)
        labels.append((i, int(marked == (label == "toxic"))))
    return table(spark, texts | {900: None, 901: ""}), spark.createDataFrame(labels, f"doc_id long, {label} int")


@pytest.mark.parametrize(("score", "label"), [(score_toxicity, "toxic"), (score_quality, "quality")])
def test_held_out_rows_are_classified(spark, score, label):
    docs, labels = labelled(spark, label)
    rows = score(docs, labels).join(labels, "doc_id", "left").collect()
    assert len(rows) == 402
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rows)
    held = [r for r in rows if r.held_out and r[label] is not None]
    assert len(held) > 40
    assert sum(r.predicted == r[label] for r in held) >= 0.95 * len(held)


def test_different_phrases_count_apart():
    text = "".join(random.Random(4).choices("abcdefghijklmnopqrstuvwxyz", k=300_000))
    padded = f" {text} "
    different = sum(len({padded[i : i + n] for i in range(len(padded) - n + 1)}) for n in GRAMS)
    assert len(set(char_grams(text).tolist())) > 0.999 * different


def test_scores_without_labels_or_with_one_class(spark):
    docs, labels = labelled(spark, "toxic")
    for few in (labels.where("false"), labels.where("toxic = 0"), labels.withColumn("toxic", F.lit(None).cast("int"))):
        assert {r.predicted for r in score_toxicity(docs, few).collect()} == {0}
        assert remove_toxic(docs, few).count() == 402
    assert score_toxicity(table(spark, {}), labels).count() == 0


def test_likelihood_prefers_the_language_it_was_trained_on(spark):
    rng = random.Random(2)
    phrases = [sentence(rng, 5) for _ in range(8)]
    texts = {i: " ".join(rng.choice(phrases) for _ in range(60)) for i in range(80)}
    mixed = {i + 1000: " ".join(rng.sample(t.split(), len(t.split()))) for i, t in list(texts.items())[:20]}
    rows = score_likelihood(table(spark, texts | mixed | {5000: None, 5001: "..."}), every=1, rounds=3).collect()
    mean = lambda low, high: sum(r.per_word for r in rows if low <= r.doc_id < high) / (high - low)
    assert mean(0, 80) > mean(1000, 1020) + 0.3
    assert [(r.n_words, r.log_likelihood, r.per_word) for r in rows if r.doc_id >= 5000] == [(0, 0, None)] * 2


def test_vocabulary_grows_with_the_corpus(spark):
    names = [f"w{i:04d}" for i in range(2000)]  # all of one length
    texts = table(spark, {i: " ".join(names[: 500 * (1 + i % 4)]) for i in range(24)} | {99: "once upon"}).select("text")
    assert len(fit(texts).vocabulary) == 2000
    assert len(fit(texts.where("text not like '%w0500%'")).vocabulary) == 500


def test_likelihood_of_tables_without_words(spark):
    assert score_likelihood(table(spark, {})).count() == 0
    rows = score_likelihood(table(spark, {1: None, 2: "", 3: "one two"}).repartition(6)).collect()
    assert {r.doc_id: r.n_words for r in rows} == {1: 0, 2: 0, 3: 2}


def test_every_word_has_its_share_of_the_probability():
    counts = np.random.default_rng(0).integers(1, 99, 700)
    up, depth = huffman(counts)
    weights = np.random.default_rng(1).normal(0, 0.5, (64 + CLASSES + len(up), 16)).astype(np.float32)
    net = WindowNet(np.arange(700 - RARE, dtype=np.uint64), np.ones(RARE + 1), up, depth, weights, 2)
    logs = net.log_probabilities(np.tile([[3, 50, 70, 699]], (700, 1)), np.arange(700))
    assert len(set(logs.tolist())) == 700
    assert np.exp(logs).sum() == pytest.approx(1, abs=1e-4)


def plain_ends(text: str) -> list[int]:
    seen, ends, start = set(), [], 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in seen:
            seen.add(text[start:end])
            ends.append(end)
            start = end
    return ends + [len(text)] * (start < len(text))


def test_phrases_and_shared_parsing_equal_plain_parsing():
    rng = random.Random(1)
    for _ in range(500):
        a = "".join(rng.choice("abé") for _ in range(rng.randrange(50)))
        b = a[: rng.randrange(51)] + "".join(rng.choice("abé") for _ in range(rng.randrange(9)))
        assert phrase_ends(a) == plain_ends(a)
        assert Signer(8).sign([a, b, a]) == [signature(t, plain_ends(t), 8) for t in (a, b, a)]


def test_fingerprints_follow_likeness(spark):
    texts = {i: t for i, t in odd_texts().items() if t is None or len(t) != 3}
    docs = table(spark, texts).withColumn("same", F.col("text")).withColumn("other", F.reverse("text"))
    out = fingerprint_texts(docs, {"f": "text", "g": "same", "r": "other"}, {"equal": ("f", "g"), "apart": ("f", "r")})
    for r in out.collect():
        assert r.f == r.g and r.equal == 1.0
        assert r.apart < 0.5 or len(texts[r.doc_id] or "") < 10
    assert likeness(b"", b"\1\0\0\0", 8) == 0.0


def test_quality_is_the_calibrated_size_difference():
    """Scores follow from compressing each piece with either dictionary, computed here anew."""
    import zstandard

    from claimflow.llm.quality import fit as fit_quality

    rng = random.Random(8)
    texts = [sentence(rng, 300) if i % 3 else " ".join(f"{w}###" for w in sentence(rng, 300).split()) for i in range(120)]
    model = fit_quality(texts, np.array([int(i % 3 > 0) for i in range(120)]))
    late = "x" * 3000 + texts[0]  # what marks a text may stand far behind its start
    assert model.score(late) < model.score("x" * 3000 + texts[1])
    differences = []
    for text in [*texts, late, "", "é"]:
        data, saved = text.encode(), 0
        for i in range(0, len(data), 500):
            for sign, words in ((-1, model.good), (1, model.bad)):
                packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(words), write_content_size=False)
                saved += sign * len(packer.compress(data[i : i + 500]))
        differences.append((saved / max(len(data), 1), model.score(text)))
    differences.sort()
    assert all(a[1] <= b[1] for a, b in zip(differences, differences[1:]))
    assert differences[0][1] < 0.1 and differences[-1][1] > 0.9
