"""Keyed upsert sink for a stream of versions, without a table format.

Keys are hashed into parts, and a snapshot is a small table that says which
folder holds each part. Each micro-batch, in ``foreachBatch``:

1. appends its versions to the version log, under ``batch=<id>/attempt=<uuid>``;
2. merges only the parts that its keys fall in: per key, the row with the greatest
   (time, tiebreak). Deletes stay as tombstones, so an older version arriving
   later can never bring a deleted row back;
3. publishes a new snapshot, which takes every other part from the one before.

Nothing is overwritten, least of all the snapshot that is read. An attempt is
complete when its snapshot committed (``_SUCCESS``). A batch that is retried
after a failure writes a new attempt; every complete attempt of a batch holds
the same rows, because a batch's input and the snapshot before it are fixed, so
readers may take any of them. The version log keeps every attempt's folder, and
:meth:`UpsertSink.version_log` reads only the attempt each committed snapshot
was built from, so a retried batch counts once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimflow.operators.versions import latest_per_key


def _children(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in fs.listStatus(path)]


def _complete_attempt(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """Folder of one committed attempt of ``batch_id`` under ``root``, if any."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/batch={batch_id}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    for attempt in fs.listStatus(path):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")):
            return attempt.getPath().toString()
    return None


def _complete_attempts(spark: SparkSession, root: str) -> dict[int, str]:
    """Batch id -> folder of one committed attempt, for every batch under ``root``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return {}
    found: dict[int, str] = {}
    for batch in fs.listStatus(path):
        name = batch.getPath().getName()
        if not name.startswith("batch="):
            continue
        for attempt in fs.listStatus(batch.getPath()):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")):
                found[int(name.split("=", 1)[1])] = attempt.getPath().toString()
                break
    return found


class UpsertSink:
    """``foreachBatch`` target keeping a compacted keyed table under ``root``.

    ``parts`` may change between starts: the first batch after a change rewrites
    the table once. Choose it so that a part stays at some 100 MB. Parts that this
    sink wrote and that none of the last ``keep`` snapshots uses are deleted; what
    an earlier process wrote is left in place.
    """

    def __init__(
        self, root: str, keys: list[str], order: list[str], deleted_col: str | None = "is_deleted", parts: int = 64, keep: int = 10
    ):
        self.root = root.rstrip("/")
        self.keys = keys
        self.order = order
        self.deleted_col = deleted_col
        self.parts = parts
        self.keep = max(keep, 2)  # a retried batch reads the snapshot before it
        self._written: set[str] = set()
        self._published: list[tuple[int, set[str]]] = []

    @property
    def log(self) -> str:
        return f"{self.root}/version_log"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = f"batch={batch_id}/attempt={uuid.uuid4().hex}"
        batch.write.parquet(f"{self.log}/{attempt}")
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")
        logged = spark.read.schema(batch.schema).parquet(f"{self.log}/{attempt}")
        changed = {r[0] for r in logged.select(part).distinct().collect()}

        places, parts = self._places(spark, self._before(spark, batch_id))
        if places and parts != self.parts:  # another number of parts: every row moves
            merged, places = list(places.values()), {}
        else:
            merged = [places[p] for p in changed if p in places]
        if changed or merged:
            rows = latest_per_key(logged, self.keys, self.order)
            if merged:
                rows = rows.unionByName(spark.read.schema(batch.schema).parquet(*merged))
            # One shuffle by part serves both the merge and the write.
            rows = rows.withColumn("_part", part).repartition("_part")
            folder = f"{self.root}/parts/{attempt}"
            latest_per_key(rows, ["_part", *self.keys], self.order).write.partitionBy("_part").parquet(folder)
            written = {int(name.split("=", 1)[1]): f"{folder}/{name}" for name in _children(spark, folder) if name.startswith("_part=")}
            places |= written
            self._written |= set(written.values())
        table = spark.createDataFrame([(p, self.parts, f) for p, f in sorted(places.items())], "part int, parts int, folder string")
        table.coalesce(1).write.parquet(f"{self.snapshots}/{attempt}")
        self._expire(spark, batch_id, set(places.values()))

    def _before(self, spark: SparkSession, batch_id: int) -> str | None:
        """The snapshot that batch ``batch_id`` builds on."""
        # Usually the previous batch wrote it; list everything only when it did not.
        previous = _complete_attempt(spark, self.snapshots, batch_id - 1) if batch_id > 0 else None
        if previous is None:
            earlier = {i: p for i, p in _complete_attempts(spark, self.snapshots).items() if i < batch_id}
            previous = earlier[max(earlier)] if earlier else None
        return previous

    @staticmethod
    def _places(spark: SparkSession, snapshot: str | None) -> tuple[dict[int, str], int]:
        """A snapshot's folder of each part, and the number of parts it was cut into."""
        rows = spark.read.schema("part int, parts int, folder string").parquet(snapshot).collect() if snapshot else []
        return {r.part: r.folder for r in rows}, rows[0].parts if rows else 0

    def _expire(self, spark: SparkSession, batch_id: int, used: set[str]) -> None:
        """Delete parts written by this object that no recent snapshot uses."""
        self._published = [(i, u) for i, u in self._published if i > batch_id - self.keep] + [(batch_id, used)]
        unused = self._written - set().union(*(u for _, u in self._published))
        for folder in unused:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._written -= unused

    def version_log(self, spark: SparkSession) -> DataFrame | None:
        """Every logged version exactly once: per batch, the attempt its snapshot was built from.

        A snapshot attempt and the log attempt it was built from share their
        folder name, so an attempt that failed before its snapshot committed
        is never read, and a retried batch counts once.
        """
        done = _complete_attempts(spark, self.snapshots)
        if not done:
            return None
        folders = [f"{self.log}/batch={i}/{p.rsplit('/', 1)[-1]}" for i, p in sorted(done.items())]
        return spark.read.parquet(*folders)

    def current(self, spark: SparkSession) -> DataFrame | None:
        """The newest snapshot without tombstones, or None before the first batch."""
        done = _complete_attempts(spark, self.snapshots)
        if not done:
            return None
        places, _ = self._places(spark, done[max(done)])
        rows = spark.read.parquet(*places.values()) if places else self.version_log(spark).where("false")
        if self.deleted_col:
            rows = rows.filter(~F.col(self.deleted_col)).drop(self.deleted_col)
        return rows


def start_upsert(
    versions: DataFrame,
    sink: UpsertSink,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Run ``sink`` over every micro-batch of ``versions`` with a checkpoint."""
    writer = versions.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()
