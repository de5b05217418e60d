"""Removing lines that repeat across documents, with levelled sorted runs of line keys."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.storage import Stage

WHITE = " \t\n\x0b\f\r"


class LineRuns:
    """Line keys with the document that keeps each, held as levels of sorted runs.

    Documents are added in batches from the largest id down. Of every batch, the
    keys that no run holds yet form a new run; for the others, only the number of
    documents is noted. When a level has ``fanout`` runs they are merged into one
    run of the next level, so a new batch joins few runs and each key is rewritten
    a few times only.
    """

    def __init__(self, stage: Stage, fanout: int = 3):
        self.stage, self.fanout = stage, fanout
        self.levels: list[list[DataFrame]] = []
        self.again: list[DataFrame] = []

    def _sorted(self, keys: DataFrame) -> DataFrame:
        return self.stage.keep(keys.repartition("h", "g").sortWithinPartitions("h", "g"))

    def add(self, batch: DataFrame) -> None:
        """Add the keys of ``batch``: ``h``, ``g``, ``keeper`` and how many ``docs`` hold them."""
        runs = [run.select("h", "g") for level in self.levels for run in level]
        if runs:
            held = reduce(DataFrame.union, runs).withColumn("held", F.lit(True))
            batch = self.stage.keep(batch.join(held.hint("merge"), ["h", "g"], "left"))
            self.again.append(batch.where("held").drop("held"))
            batch = batch.where("held IS NULL").drop("held")
        self._push(0, self._sorted(batch))

    def _push(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            merged = reduce(DataFrame.union, self.levels[level])
            self.levels[level] = []
            self._push(level + 1, self._sorted(merged))

    def repeated(self, min_docs: int) -> DataFrame:
        """Keys that ``min_docs`` documents or more hold, with the one that keeps each."""
        rows = reduce(DataFrame.union, [*self.again, *[run for level in self.levels for run in level]])
        totals = rows.groupBy("h", "g").agg(F.max("keeper").alias("keeper"), F.sum("docs").alias("docs"))
        return totals.where(F.col("docs") >= min_docs).drop("docs")


def _key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE)), string.ascii_uppercase, string.ascii_lowercase)


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    batches: int = 6,
    fanout: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop lines found in ``min_docs`` documents or more, except in the last of them.

    Lines are equal if they are so without white space at their ends and with
    A-Z in lower case. Keys shorter than ``min_chars`` code points never
    count. Of a repeated line, only the document with the largest id keeps its
    copies (all of them). Returns every row and column of ``docs`` with the
    text rebuilt, plus ``n_lines`` (before) and ``n_dropped``; existing columns
    of those two names are replaced.

    Documents are taken from the largest id down in ``batches`` slices; see
    :class:`LineRuns`. A null text counts as one empty line and stays null. A
    row without an id is returned as it is and counts for no line. Rows that
    repeat an id count as one document and lose the lines at the same places.
    """
    stage = Stage(docs, "line-dedup")
    split = lambda text: F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")
    doc = F.col(id_col).cast("long")
    parts = docs.where(doc.isNotNull()).select(doc.alias("doc"), F.posexplode(split(F.col(text_col))).alias("pos", "line"))
    keyed = parts.select("doc", "pos", _key(F.col("line")).alias("key")).where(F.char_length("key") >= min_chars)
    keyed = stage.keep(keyed.select("doc", "pos", F.xxhash64("key").alias("h"), F.xxhash64(F.lit(1), "key").alias("g")))

    runs = LineRuns(stage, fanout)
    steps = [i / batches for i in range(1, batches)]
    cuts = sorted(set(keyed.approxQuantile("doc", steps, 0.01)), reverse=True) if steps else []
    for low, high in zip([*cuts, None], [None, *cuts], strict=True):
        part = keyed.select("h", "g", "doc")
        part = part if low is None else part.where(F.col("doc") >= low)
        part = part if high is None else part.where(F.col("doc") < high)
        runs.add(part.distinct().groupBy("h", "g").agg(F.max("doc").alias("keeper"), F.count("*").alias("docs")))

    repeated = stage.keep(runs.repeated(min_docs))
    drop = keyed.join(repeated, ["h", "g"]).where("doc < keeper").groupBy("doc").agg(F.collect_set("pos").alias("drop"))
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(F.struct(*columns).alias("row"), doc.alias("doc")).join(drop, "doc", "left")
    rows = rows.withColumn("lines", split(F.col("row")[text_col]))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("drop"))
    text = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    rebuilt = F.when(F.col("drop").isNull(), F.col("row")[text_col]).otherwise(text)
    return rows.select(
        *[(rebuilt if c == text_col else F.col("row")[c]).alias(c) for c in columns],
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("drop"), F.lit(0)).cast("long").alias("n_dropped"),
    )
