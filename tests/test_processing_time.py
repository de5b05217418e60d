"""Versions stamped with processing time: one instant per run, newer than every stored claim."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from claimflow.plans import claims as C
from claimflow.plans import customers as K
from claimflow.sources.tables import read_table


def test_processing_time_versions(spark, sf001):
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    cdc = read_table(spark, sf001, "customers_cdc")
    versions = K.processing_time_versions(cdc)
    stamps = versions.select("updated_at").distinct().collect()
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(seconds=1)
    assert len(stamps) == 1 and start <= stamps[0][0] <= end
    expected = K.from_source_table(cdc).select("seq").distinct().count()
    assert versions.count() == expected

    # Replaying old claims against such versions matches none of them.
    full = K.build_versions(cdc, version_time="processing")
    enriched = C.enrich(C.normalize_claims(read_table(spark, sf001, "auto_fnol")), full)
    assert enriched.count() == 0
    assert full.filter(F.col("updated_at").isNull()).count() == 0
