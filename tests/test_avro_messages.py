"""Avro topic messages: known bytes, round trips, other writers and broken values."""

from __future__ import annotations

import json
import struct

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from claimflow.sources.avro_messages import decode, encode, read_messages, write_messages

KINDS = ["string", "int", "long", "double", "boolean"]


def schema(kinds, **defaults) -> str:
    fields = [{"name": f"{k}_{i}", "type": k} | ({"default": defaults[f"{k}_{i}"]} if f"{k}_{i}" in defaults else {}) for i, k in enumerate(kinds)]
    return json.dumps({"type": "record", "name": "Row", "fields": fields})


def test_bytes_are_avro():
    """Zigzag numbers of 7-bit groups, lengths before text, little-endian doubles."""
    value = encode([pa.array(["é"]), pa.array([-65], pa.int32()), pa.array([300]), pa.array([1.5]), pa.array([True])], KINDS, 258)
    assert value.to_pylist() == [b"\0\0\0\x01\x02" + b"\x04\xc3\xa9" + b"\x81\x01" + b"\xd8\x04" + struct.pack("<d", 1.5) + b"\x01"]


ROWS = st.lists(
    st.tuples(
        st.text(st.characters(exclude_categories=["Cs"])), st.integers(-(2**31), 2**31 - 1), st.integers(-(2**63), 2**63 - 1), st.floats(allow_nan=False), st.booleans()
    ),
    max_size=20,
)


@settings(max_examples=80, deadline=None)
@given(ROWS, st.data())
def test_round_trip_and_any_cut(rows, data):
    """Every row comes back; cut short or lengthened it is refused."""
    types = [pa.string(), pa.int32(), pa.int64(), pa.float64(), pa.bool_()]
    columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
    values = encode(columns, KINDS, 7)
    found, refused = decode(values, {7: schema(KINDS)}, schema(KINDS))
    assert [c.to_pylist() for c in found] == [c.to_pylist() for c in columns]
    assert refused.null_count == len(rows)
    for value in values.to_pylist():
        broken = [value[: data.draw(st.integers(0, len(value) - 1))], value + b"\0", None]
        found, refused = decode(pa.array(broken, pa.binary()), {7: schema(KINDS)}, schema(KINDS))
        assert refused.null_count == 0
        assert all(c.null_count == 3 for c in found)


def test_other_writers_and_broken_values(spark):
    """A field that an older writer lacked takes its default. The broken bytes are made up for the test."""
    old, new = schema(["string", "int"]), schema(["string", "int", "boolean"], boolean_2=True)
    rows = spark.createDataFrame([("ä b ", 5, "k")], "string_0 string, int_1 int, at string")
    good = write_messages(rows, old, 1, "int_1", "at").first()
    assert good.key == "5"
    v = bytes(good.value)
    cases = [v, b"\x01" + v[1:], v[:4] + b"\x09" + v[5:], v[:5] + b"\x02\xff\x0a", v[:5] + b"\x02a" + b"\xff" * 10, v[:5] + b"\x01", None]
    table = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, value binary")
    got = {r.i: tuple(r)[2:] for r in read_messages(table, {1: old, 2: new}, new).collect()}
    assert got[0] == ("ä b ", 5, True, None)
    assert [got[i][3] for i in range(1, 7)] == ["no header", "unknown schema", "broken record", "broken record", "broken record", "no header"]
    assert all(got[i][:3] == (None, None, None) for i in range(1, 7))
