"""Session settings and the shared folder for checkpoints and stored stages."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Interpret and display every instant in UTC, as all claim times are."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` in which column names differ by case.

    Spark refuses to write a table with columns such as ``ID`` and ``id`` from any
    other session. ``spark`` itself is left as it is.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stored stages, streaming checkpoints and lineage cuts go there so that a
    lost executor never loses them. When the session names no such folder,
    one is created under the SQL warehouse directory, which is shared storage
    on a cluster, and registered as the session's checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_claimflow_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


_made: set[str] = set()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint root."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _made.add(path)
    return path


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`new_run_dir` gave in this process; any other is refused."""
    if path not in _made:
        raise ValueError(f"{path} was not made by this run")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    _made.discard(path)

