"""Small documents made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, score string, h long, id string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "té", "So") for b in ("n", "ra", "vel", "dus", "pim")]


def sentence(rng: random.Random, count: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(count))


def table(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple]) -> DataFrame:
    """A document table with extra columns whose names operators also use inside."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], SCHEMA)


def odd_texts(seed: int = 1) -> dict[int, str | None]:
    """Nulls, empty and blank texts, exact and near copies, a long text and short ones."""
    rng = random.Random(seed)
    base = [sentence(rng, 60) for _ in range(6)]
    texts = [None, "", " \n\t ", "one", "one two", "ONE two", *base, base[0], base[0].upper(), sentence(rng, 5000)]
    for text in base:
        for edits in (1, 2, 3, 6):
            words = text.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = "edit"
            texts.append(" ".join(words))
    texts += ["a\n" + base[1] + "\nb\n", base[1] + "\n" + base[2], "  " + base[1] + " \n\n"]
    rng.shuffle(texts)
    return dict(enumerate(texts, 3))
