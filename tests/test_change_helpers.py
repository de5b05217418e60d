"""Building a change feed from a snapshot, and update changes by predicate.

Rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from claimflow.plans import customers as K


def test_change_feed_puts_snapshot_first(spark):
    snapshot = spark.createDataFrame([(1.0, "Ann"), (2.0, "Bo")], "ACCOUNT_ID double, FIRST_NAME string")
    changes = spark.createDataFrame(
        [(1.0, "Ana", 5, "U", dt.datetime(2024, 3, 2))],
        "ACCOUNT_ID double, FIRST_NAME string, seq long, op string, change_ts timestamp",
    )
    feed = K.change_feed(snapshot, changes, dt.datetime(2024, 3, 1), snapshot_seq=0)
    ranked = K.ordered_change_feed(feed).orderBy("rank").collect()
    assert [(r["op"], r["FIRST_NAME"]) for r in ranked][-1] == ("U", "Ana")
    assert sorted(r["op"] for r in ranked[:2]) == ["R", "R"]
    assert all(r["change_ts"] == dt.datetime(2024, 3, 1) for r in ranked[:2])


def test_update_where_gives_whole_row_changes(spark):
    current = spark.createDataFrame(
        [(1, "Zoë", "MA"), (2, "Zoe", "NH"), (3, None, "VT")], "account_id int, first_name string, state string"
    )
    changes = K.update_where(current, F.col("first_name") == "Zoë", {"state": F.lit("NY")}, dt.datetime(2024, 4, 1))
    rows = changes.collect()
    assert [(r["account_id"], r["state"], r["op"]) for r in rows] == [(1, "NY", "U")]
    assert rows[0]["change_ts"] == dt.datetime(2024, 4, 1)
