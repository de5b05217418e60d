"""Avro records inside binary topic messages, behind a schema-registry header.

A message value is a zero byte, the writer schema's id (four bytes, highest
first) and one record in Avro's binary encoding. Values are written and read for
whole Arrow batches at a time with numpy. Records of ``string``, ``int``,
``long``, ``double`` and ``boolean`` fields are supported.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADER = 5
_ARROW = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}

Part = tuple[np.ndarray, np.ndarray]  # bytes of every row one after the other, and how many each row has


def _fields(schema: str) -> list[dict]:
    return json.loads(schema)["fields"]


def _text(column: pa.Array) -> Part:
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    where = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[where[0] : where[-1]], np.diff(where)


def _varints(numbers: np.ndarray) -> Part:
    numbers = numbers.astype(np.int64)
    left = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    groups = left[:, None] >> (np.arange(10, dtype=np.uint64) * np.uint64(7))
    size = np.maximum((groups != 0).sum(axis=1), 1)
    place = np.arange(10)
    coded = (groups & np.uint64(127)).astype(np.uint8) | np.where(place < size[:, None] - 1, 128, 0).astype(np.uint8)
    return coded[place < size[:, None]], size


def encode(columns: list[pa.Array], types: list[str], schema_id: int) -> pa.Array:
    """The message value of every row; columns hold no nulls."""
    rows = len(columns[0])
    head = np.frombuffer(b"\0" + schema_id.to_bytes(HEADER - 1, "big"), np.uint8)
    parts: list[Part] = [(np.tile(head, rows), np.full(rows, HEADER))]
    for column, kind in zip(columns, types, strict=True):
        if kind == "string":
            data, size = _text(column)
            parts += [_varints(size), (data, size)]
        elif kind in ("int", "long"):
            parts.append(_varints(column.to_numpy()))
        else:
            wide = "<f8" if kind == "double" else "u1"
            data = column.to_numpy(zero_copy_only=False).astype(wide)
            parts.append((data.view(np.uint8), np.full(rows, data.itemsize)))
    sizes = np.column_stack([size for _, size in parts])
    ends = np.cumsum(sizes.ravel()).reshape(sizes.shape)
    out = np.empty(ends[-1, -1] if rows else 0, np.uint8)
    for i, (data, size) in enumerate(parts):
        out[_places(ends[:, i] - size, size)] = data
    offsets = np.concatenate([[0], ends[:, -1]]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(out)]).cast(pa.binary())


def _places(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Positions ``start`` to ``start + size`` of every row, one after the other."""
    before = np.cumsum(size) - size
    return np.repeat(start - before, size) + np.arange(size.sum())


class _Reader:
    """Reads one field after the other from many records at once; ``good`` marks those still sound."""

    def __init__(self, data: np.ndarray, at: np.ndarray, end: np.ndarray):
        self.data, self.at, self.end, self.good = data, at.copy(), end, at <= end

    def take(self, size: np.ndarray) -> Part:
        """The next bytes of every record; none of records that lack them."""
        self.good &= (size >= 0) & (size <= self.end - self.at)
        size = np.where(self.good, size, 0)
        found = self.data[_places(self.at, size)]
        self.at += size
        return found, size

    def number(self, bits: int) -> np.ndarray:
        value, more = np.zeros(len(self.at), np.uint64), self.good.copy()
        for step in range(10):
            byte, size = self.take(more.astype(np.int64))
            more = size > 0
            value[more] |= (byte & 127).astype(np.uint64) << np.uint64(7 * step)
            more[more] = byte >= 128
        signed = (value >> np.uint64(1)).view(np.int64) ^ -(value & np.uint64(1)).view(np.int64)
        self.good &= ~more & (signed >= -(1 << (bits - 1))) & (signed <= (1 << (bits - 1)) - 1)
        return np.where(self.good, signed, 0)

    def fixed(self, kind: str) -> np.ndarray:
        wide = np.dtype(kind)
        data, size = self.take(np.full(len(self.at), wide.itemsize))
        out = np.zeros(len(self.at), wide)
        out[size > 0] = data.view(wide)
        return out

    def field(self, kind: str) -> pa.Array:
        if kind in ("int", "long"):
            return pa.array(self.number(32 if kind == "int" else 64), _ARROW[kind])
        if kind == "double":
            return pa.array(self.fixed("<f8"))
        if kind == "boolean":
            flag = self.fixed("u1")
            self.good &= flag <= 1
            return pa.array(flag == 1)
        # More bytes than a record has are refused by take().
        data, size = self.take(self.number(64))
        offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
        raw = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:  # some text is not UTF-8
            texts = [_utf8(value) for value in raw.to_pylist()]
            self.good &= np.array([text is not None for text in texts])
            return pa.array(texts, pa.string())


def _utf8(value: bytes) -> str | None:
    try:
        return value.decode()
    except UnicodeDecodeError:
        return None


def decode(values: pa.Array, writers: Mapping[int, str], reader: str) -> tuple[list[pa.Array], pa.Array]:
    """The reader schema's fields of every message value, and why a value was refused (null: it was not).

    A field that the writer lacked takes the reader's default. All fields of
    a refused value are null.
    """
    data, size = _text(pc.fill_null(values, b""))
    start = np.cumsum(size) - size
    head = _Reader(data, start, start + size)
    lead, number = head.fixed("u1"), head.fixed(">u4")
    reason = np.where(head.good & (lead == 0), "unknown schema", "no header").astype(object)
    wanted = _fields(reader)
    empty = [pa.nulls(len(values), _ARROW[f["type"]]) for f in wanted]
    for schema_id, schema in writers.items():
        mine = np.flatnonzero(head.good & (lead == 0) & (number == schema_id))
        if not len(mine):
            continue
        record = _Reader(data, head.at[mine], head.end[mine])
        read = {f["name"]: record.field(f["type"]) for f in _fields(schema)}
        sound = record.good & (record.at == record.end)
        reason[mine] = np.where(sound, None, "broken record")
        into, kept = np.zeros(len(values), np.int64), np.zeros(len(values), bool)
        into[mine], kept[mine] = np.arange(len(mine)), sound
        for i, f in enumerate(wanted):
            found = read[f["name"]].cast(_ARROW[f["type"]]) if f["name"] in read else pa.array([f["default"]] * len(mine), _ARROW[f["type"]])
            empty[i] = pc.if_else(pa.array(kept), found.take(pa.array(into)), empty[i])
    return empty, pa.array(reason, pa.string())


def write_messages(events: DataFrame, schema: str, schema_id: int, key: str, keep: str) -> DataFrame:
    """One message per event: ``key`` as text, the binary ``value``, and the column ``keep``."""
    names, types = [f["name"] for f in _fields(schema)], [f["type"] for f in _fields(schema)]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = encode([batch.column(name) for name in names], types, schema_id)
            yield pa.RecordBatch.from_arrays([batch.column("_key"), value, batch.column("_keep")], ["key", "value", keep])

    kept = events.schema[keep].dataType.simpleString()
    rows = events.select(*names, F.col(key).cast("string").alias("_key"), F.col(keep).alias("_keep"))
    return rows.mapInArrow(build, f"key string, value binary, `{keep}` {kept}")


def read_messages(messages: DataFrame, writers: Mapping[int, str], reader: str, value: str = "value") -> DataFrame:
    """``messages`` with the fields decoded from their values, and ``refused``, the reason for those that don't decode.

    ``writers`` has the schemas by id. A null value counts as having no header.
    """
    fields = _fields(reader)
    sql = {"string": "string", "int": "int", "long": "long", "double": "double", "boolean": "boolean"}
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in messages.schema], *[f"`{f['name']}` {sql[f['type']]}" for f in fields], "refused string"])
    names = [*messages.columns, *[f["name"] for f in fields], "refused"]
    writers = dict(writers)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, refused = decode(batch.column(value), writers, reader)
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns, refused], names)

    return messages.mapInArrow(parse, schema)
