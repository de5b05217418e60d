"""Reading the customer source table from a relational database once.

The snapshot is read in parallel: the key range is split into ``partitions``
slices, each read by one task with its own connection, so no single task
reads the whole table. The bounds only shape the slices; rows outside them
still land in the first or last slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_snapshot(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """The whole source table read over JDBC in ``partitions`` key-range slices."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    return spark.read.jdbc(
        url=url,
        table=table,
        column=key,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=props,
    )
