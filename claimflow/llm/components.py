"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.storage import Stage


def _stars(links: DataFrame) -> DataFrame:
    """One contraction: hang larger neighbours, then smaller ones, on each node's least neighbour."""
    both = links.select("a", "b").union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("low"))
    large = (
        both.join(least, "node")
        .where("other > node")
        .select(F.col("other").alias("a"), F.least("low", "node").alias("b"))
        .distinct()
    )
    low = large.groupBy("a").agg(F.min("b").alias("low"))
    ends = F.explode(F.array("a", "b")).alias("a")
    return large.join(low, "a").select(ends, F.col("low").alias("b")).where("a != b").distinct()


def connected_components(links: DataFrame, stage: Stage) -> DataFrame:
    """(``node``, ``component``) of every linked node; the component is its least node.

    ``links`` has two integer columns ``a`` and ``b``; a link to itself and a
    null end are ignored. Each round writes its links, so no round recomputes
    an earlier one. Rounds stop when a contraction changes nothing; their
    number grows with the logarithm of the longest chain.
    """
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("two"))
    now = stage.keep(ends.where("two").select("a", "b").distinct())
    state = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state or mark[0] == 0:
            break
        state, now = mark, stage.keep(_stars(now))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
