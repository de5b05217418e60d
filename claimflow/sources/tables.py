"""Reading the input tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimflow.schemas import INPUT_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset) under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    streaming: bool = False,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read input table ``name`` from ``source_dir`` with its declared schema.

    Parquet keeps filters and column pruning at the scan. With
    ``streaming=True`` the same files are read as a file stream; every file is
    processed once and progress is kept in the query's checkpoint.
    """
    schema = schema or INPUT_SCHEMAS[name]
    path = table_path(source_dir, name)
    if streaming:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if _is_file(spark, path):
            # A file stream watches a folder: watch the table's folder for this file.
            folder, name = path.rsplit("/", 1)
            return reader.option("pathGlobFilter", name).parquet(folder)
        return reader.parquet(path)
    return spark.read.schema(schema).parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()
