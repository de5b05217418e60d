"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimflow.llm.collocations import _pack, _unpack, cut_score, frequent_filter, mine_collocations
from tests.llm.rows import WORDS

SCHEMA = "text string, lang string, n long, rank string, part int"


def made_docs(seed: int = 3) -> list[tuple[str | None, str | None]]:
    """Texts with set phrases, odd white space and stops, nulls and one very long text."""
    rng = random.Random(seed)
    phrases = ["ice cold tea", "New\tYork", "a b a b a", "tea pot"]
    texts: list[str | None] = [None, "", " .,; \n", "one"]
    for i in range(80):
        words = [rng.choice(phrases if rng.random() < 0.3 else WORDS[:9]) for _ in range(4000 if i == 5 else 40)]
        texts.append("".join(w + rng.choice([" ", " ", "  ", ", ", "\n", "!", " \t"]) for w in words))
    return [(text, ["en", "de", None, "und", ""][i % 5]) for i, text in enumerate(texts + texts[-6:])]


def expected(docs, support: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= support}
        best = []
        for phrase, a in often.items():
            if any(len(t) > len(phrase) and phrase in (t[:2], t[1:]) and 2 * b >= a for t, b in often.items()):
                continue
            cuts = [(10**6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            best.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(rows)


@pytest.mark.parametrize(("shards", "filter_bits", "top"), [(4, 20, 2000), (1, 8, 20), (3, 12, 7)])
def test_collocations_equal_a_plain_count(spark, shards, filter_bits, top):
    """A small filter lets rare phrases through, which the exact count then drops."""
    docs = made_docs()
    table = spark.createDataFrame([(*d, 1, "x", 2) for d in docs], SCHEMA).repartition(6)
    got = mine_collocations(table, top=top, shards=shards, filter_bits=filter_bits)
    assert sorted(map(tuple, got.collect())) == expected(docs, 10, top)


def test_only_phrases_frequent_in_the_whole_corpus_are_counted(spark):
    """Nine in one shard are more than its share of ten, but not ten."""
    texts = lambda n: spark.createDataFrame([("en", "ice tea")] * n, "lang string, text string").coalesce(1)
    bits = lambda n: int.from_bytes(frequent_filter(texts(n), 3, 10, 4, 16)).bit_count()
    assert (bits(9), bits(10)) == (0, 3)


def test_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA), filter_bits=10).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [(10**14 + 7, 10**15 - 1, 10**14 + 9), (3, 7, 3), (10**13, 10**13, 10**13), (10**12 + 1, 10**12 + 1, 10**12 + 2)]
    table = spark.createDataFrame(rows, "a long, l long, r long")
    got = [r[0] for r in table.select(cut_score(F.col("a"), F.col("l"), F.col("r"))).collect()]
    assert got == [10**6 * a * a // (left * right) for a, left, right in rows]


def test_keys_unpack_as_packed():
    keys = np.sort(np.random.default_rng(1).integers(0, 1 << 48, 1000).astype(np.uint64))
    assert (_unpack(_pack(keys)) == keys).all()
