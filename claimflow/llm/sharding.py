"""Training shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.storage import Stage

# Rows are ranked in blocks of about this many; one row per block gives its offset.
BLOCK_ROWS = 1000
MOST_BLOCKS = 100_000


def _offsets(rows: DataFrame, block: str, *within: str) -> DataFrame:
    """Rows before each block and in all blocks together, for each value of ``within``."""
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    before = group.orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    return rows.groupBy(*within, block).agg(F.count("*").alias("size")).select(
        *within, block, F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"), F.sum("size").over(group).alias("total")
    )


def shard_documents(docs: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Deal documents into shards of equal row counts with the same share of every source.

    The rows of each source are shuffled by a seeded hash of their id and spread
    evenly over the range from 0 to 1, from a starting point of the source's own.
    Sorted by that fraction, all sources are interleaved in proportion, and the
    sequence is cut into ``shards`` pieces whose row counts differ by one at most.

    Returns every row and column of ``docs`` with ``shard`` (from 0) and ``slot``,
    the row's place in its shard (from 0, without gaps); existing columns of those
    names are replaced. The same rows and seed give the same shards. Rows with a
    null source form a source of their own, those without an id are shuffled by
    all their columns, and repeated rows each get a slot. An empty table gives no
    rows; with fewer rows than shards, some shards stay empty. Columns that can't
    be compared, such as maps, aren't supported.
    """
    docs = docs.drop("shard", "slot")
    stage = Stage(docs, "sharding")
    blocks = min(max(docs.count() // BLOCK_ROWS, 1), MOST_BLOCKS)
    content = F.xxhash64(*docs.columns)
    rows = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("source"),
        F.xxhash64(F.lit(seed), F.coalesce(F.col(id_col).cast("string"), content.cast("string"))).alias("draw"),
        content.alias("content"),
    ).withColumn("block", F.pmod("draw", F.lit(blocks)))

    shuffled = Window.partitionBy("source", "block").orderBy("draw", "content")
    start = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    ranked = rows.withColumn("rank", F.row_number().over(shuffled) - 1).join(_offsets(rows, "block", "source"), ["source", "block"])
    spread = ranked.withColumn("fraction", (F.col("before") + F.col("rank") + start) / F.col("total"))
    spread = stage.keep(
        spread.select("row", "source", "draw", "content", "fraction", F.floor(F.col("fraction") * blocks).alias("block"))
    )

    interleaved = Window.partitionBy("block").orderBy("fraction", "source", "draw", "content")
    placed = spread.withColumn("rank", F.row_number().over(interleaved) - 1).join(_offsets(spread, "block"), "block")
    placed = placed.withColumn("place", F.col("before") + F.col("rank"))
    shard = F.expr(f"place * {int(shards)} div total")
    first = F.expr(f"(shard * total + {int(shards) - 1}) div {int(shards)}")
    return placed.withColumn("shard", shard).select("row.*", F.col("shard").cast("int"), (F.col("place") - first).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write every shard to a folder of its own, ``shard=N``, whose files in name order are in slot order."""
    order = ["shard", "slot"]
    sharded.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("shard").parquet(path)
