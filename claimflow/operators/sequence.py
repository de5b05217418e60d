"""Whole-table running operators over a unique ordering column.

A window ordered over the whole table runs in a single task. These helpers
split the ordering column into blocks instead: the running part is computed
per block in parallel, and only one row per block goes through a global
window to find each block's offset. That small table has one row per block,
so it stays small however large the input grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def _block(order_col: str, block_size: int):
    return F.floor(F.col(order_col) / F.lit(int(block_size)))


def global_row_number(
    df: DataFrame, order_col: str, out_col: str = "rank", block_size: int = DEFAULT_BLOCK
) -> DataFrame:
    """Position of each row in ``order_col`` order, from 1; the column is unique."""
    rows = df.withColumn("_blk", _block(order_col, block_size))
    rows = rows.withColumn("_pos", F.row_number().over(Window.partitionBy("_blk").orderBy(order_col)))
    sizes = rows.groupBy("_blk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_blk",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return rows.join(offsets, "_blk").select(
        *df.columns, (F.col("_offset") + F.col("_pos")).cast("long").alias(out_col)
    )


def prior_max(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Greatest ``value_col`` over all rows strictly before each row in ``order_col`` order.

    NULL for the first row. ``order_col`` must be unique.
    """
    rows = df.withColumn("_blk", _block(order_col, block_size))
    before = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in_block", F.max(value_col).over(before))
    block_max = rows.groupBy("_blk").agg(F.max(value_col).alias("_m"))
    carried = block_max.select(
        "_blk",
        F.max("_m").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)).alias(
            "_carried"
        ),
    )
    return rows.join(carried, "_blk").select(
        *df.columns, F.greatest(F.col("_in_block"), F.col("_carried")).alias(out_col)
    )


def running_totals(df: DataFrame, order_col: str, value_cols: list[str], block_size: int = 1024) -> DataFrame:
    """Each of ``value_cols`` summed over all rows up to this one in ``order_col`` order.

    ``order_col`` is a unique integer column.
    """
    rows = df.withColumn("_blk", _block(order_col, block_size))
    until = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("_blk").agg(*[F.sum(c).alias(f"_sum_{c}") for c in value_cols])
    carried = blocks.select("_blk", *[F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)).alias(f"_carried_{c}") for c in value_cols])
    inside = rows.withColumns({c: F.sum(c).over(until) for c in value_cols})
    totals = {c: F.col(c) + F.col(f"_carried_{c}") for c in value_cols}
    return inside.join(carried, "_blk").withColumns(totals).select(df.columns)
