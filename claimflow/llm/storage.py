"""Storing intermediate tables so that later steps neither recompute nor lose them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimflow.session import new_run_dir


class Stage:
    """A fresh folder of the session's shared checkpoint folder for one operator run."""

    def __init__(self, df: DataFrame, name: str):
        self.spark = df.sparkSession
        self.root = new_run_dir(self.spark, name)
        self.count = 0

    def keep(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` as Parquet and read it back: cuts lineage, survives lost executors."""
        self.count += 1
        path = f"{self.root}/{self.count:03d}"
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
