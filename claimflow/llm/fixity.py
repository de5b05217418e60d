"""Fixity audit of web archive copies: hash trees over records and offset ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.storage import Stage


def warc_record(record_id: Column, url: Column, body: Column) -> Column:
    """A WARC 1.0 resource record as bytes; null values count as empty."""
    data = F.coalesce(body.cast("string"), F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:record:"),
        F.coalesce(record_id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Length: "),
        F.octet_length(data).cast("string"),
        F.lit("\r\n\r\n"),
    )
    return F.concat(head.cast("binary"), data, F.lit("\r\n\r\n").cast("binary"))


def _combine(nodes: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Hash of the members' hashes in order; a member's place is part of what is hashed."""
    member = F.struct(*order, "hash")
    line = lambda m: F.concat_ws(" ", *[m[c].cast("string") for c in order], m["hash"])
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(member)), line), "\n")
    return nodes.groupBy(*keys).agg(F.sha2(joined, 256).alias("hash"))


class HashTree:
    """Stored levels of a copy's tree: records, offset ranges, wider ranges, one root per file.

    Every node covers one range of offsets of one file, so a file of any size
    is hashed in parallel and no task sees more than ``range_bytes`` of
    records or ``fanout`` nodes.
    """

    def __init__(self, records: DataFrame, stage: Stage, range_bytes: int, fanout: int, height: int):
        hashed = records.where("file is not null and offset is not null").select(
            F.col("file").cast("string").alias("file"),
            F.col("offset").cast("long").alias("offset"),
            F.sha2(F.coalesce(F.col("record"), F.lit("").cast("binary")), 256).alias("hash"),
            F.regexp_extract(F.substring("record", 1, 1000).cast("string"), "WARC-Record-ID: *<([^>]*)>", 1).alias("id"),
        )
        self.records = stage.keep(hashed.withColumn("node", F.floor(F.col("offset") / range_bytes)))
        levels = [stage.keep(_combine(self.records, ["file", "node"], ["offset"]))]
        for _ in range(height):
            parents = levels[-1].withColumns({"child": F.col("node"), "node": F.floor(F.col("node") / fanout)})
            levels.append(stage.keep(_combine(parents, ["file", "node"], ["child"])))
        self.levels = levels


def _mismatches(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    left, right = a.withColumnRenamed("hash", "a"), b.withColumnRenamed("hash", "b")
    return left.join(right, keys, "full_outer").where(~F.col("a").eqNullSafe(F.col("b")))


def _paired(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Records of two copies side by side; those that agree on ``keys`` pair up in order of offset."""
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy("offset", "hash"))
    sides = [r.select(*keys, nth.alias("nth"), F.struct("file", "offset", "hash", "id").alias(name)) for r, name in ((a, "a"), (b, "b"))]
    return sides[0].join(sides[1], [*keys, "nth"], "full_outer").select("a", "b")


def _alone(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records of either copy that found no partner."""
    return pairs.where("b is null").select("a.*"), pairs.where("a is null").select("b.*")


def _damage(a: DataFrame, b: DataFrame, stage: Stage) -> DataFrame:
    """Pairs of differing records, and records that one copy lacks.

    Records found unchanged in the same file have only moved. The others pair up
    by their record id, then by their offset.
    """
    counts = a.select("file", "hash", F.lit(1).alias("n")).union(b.select("file", "hash", F.lit(-1).alias("n")))
    uneven = counts.groupBy("file", "hash").agg(F.sum("n").alias("n")).where("n != 0").drop("n")
    a, b = (r.join(uneven, ["file", "hash"], "left_semi") for r in (a, b))
    a, b = _alone(stage.keep(_paired(a, b, ["file", "hash"]).where("a is null or b is null")))
    same_id = stage.keep(_paired(a.where("id != ''"), b.where("id != ''"), ["file", "id"]))
    a, b = (rest.union(r.where("id = ''").select(rest.columns)) for rest, r in zip(_alone(same_id), (a, b), strict=True))
    return same_id.where("a is not null and b is not null").union(_paired(a, b, ["file", "offset"]))


def audit_copies(first: DataFrame, second: DataFrame, range_bytes: int = 1 << 20, fanout: int = 16) -> DataFrame:
    """Records in which two copies of an archive differ.

    Both copies have ``file``, ``offset`` and ``record`` (bytes). Each file's
    roots are compared first; only branches whose hashes differ are followed
    down to offset ranges and then to records. Returns ``file``, ``offset`` (in
    the first copy if it has the record), ``first_sha256``, ``second_sha256``,
    ``status`` (``changed``, ``missing_in_first`` or ``missing_in_second``) and
    ``second_offset``.

    A lost or longer record moves all that follow it in its file; those are not
    reported. A null record counts as empty. Records without a file or an offset
    belong to no place and are left out. Of equal records in one file, the last
    ones count as missing. Other columns are ignored.
    """
    stage = Stage(first, "fixity")
    last = first.select("offset").union(second.select("offset")).agg(F.max("offset")).first()[0] or 0
    height, width = 0, last // range_bytes + 1
    while width > 1:
        height, width = height + 1, -(-width // fanout)
    a, b = (HashTree(copy, stage, range_bytes, fanout, height) for copy in (first, second))
    wrong = stage.keep(_mismatches(a.levels[-1], b.levels[-1], ["file", "node"]).select("file", "node"))
    for x, y in zip(reversed(a.levels[:-1]), reversed(b.levels[:-1]), strict=True):
        parent = wrong.withColumnRenamed("node", "parent")
        below = [n.withColumn("parent", F.floor(F.col("node") / fanout)).join(parent, ["file", "parent"], "left_semi").drop("parent") for n in (x, y)]
        wrong = stage.keep(_mismatches(*below, ["file", "node"]).select("file", "node"))
    inside = [t.records.join(wrong, ["file", "node"], "left_semi") for t in (a, b)]
    found = _damage(*inside, stage)
    status = F.when(F.col("a").isNull(), "missing_in_first").when(F.col("b").isNull(), "missing_in_second").otherwise("changed")
    return found.select(
        F.coalesce("a.file", "b.file").alias("file"),
        F.coalesce("a.offset", "b.offset").alias("offset"),
        F.col("a.hash").alias("first_sha256"),
        F.col("b.hash").alias("second_sha256"),
        status.alias("status"),
        F.col("b.offset").alias("second_offset"),
    )
