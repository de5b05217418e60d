"""Results do not depend on input order or partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimflow.plans import claims as C
from claimflow.plans import customers as K
from claimflow.sources.tables import read_table

from .compare import spark_rows


def test_outcomes_independent_of_order_and_partitions(spark, sf001):
    fnol = read_table(spark, sf001, "auto_fnol")
    cdc = read_table(spark, sf001, "customers_cdc")
    base = C.with_outcomes(C.normalize_claims(fnol), K.build_versions(cdc))
    shuffled_fnol = fnol.repartition(13, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=4))
    shuffled_cdc = cdc.repartition(5, F.rand(seed=5)).sortWithinPartitions(F.desc("seq"))
    other = C.with_outcomes(C.normalize_claims(shuffled_fnol), K.build_versions(shuffled_cdc), bucket_seconds=600)
    cols = base.columns
    assert spark_rows(other.select(*cols), cols) == spark_rows(base, cols)
