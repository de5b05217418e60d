"""Rule-based routing of one input to several outputs.

Rules are an ordered mapping of route name to a boolean ``Column``. A rule
that is false or unknown (NULL) does not hold. Every rule is evaluated
independently in one pass over the input; writing all routes goes through a
single file sink partitioned by route, so all outputs commit together and a
reader of one route prunes the others away.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route_labels(rules: Mapping[str, Column]) -> Column:
    """Array of the names of every rule that holds, in rule order; never NULL."""
    return F.array_compact(F.array(*[F.when(p, F.lit(name)) for name, p in rules.items()]))


def first_route(rules: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Name of the first rule that holds, else ``otherwise`` (NULL by default)."""
    expr = None
    for name, p in rules.items():
        expr = F.when(p, F.lit(name)) if expr is None else expr.when(p, F.lit(name))
    if expr is None:
        return F.lit(otherwise)
    return expr.otherwise(F.lit(otherwise))


def label(df: DataFrame, rules: Mapping[str, Column], col: str = "routes") -> DataFrame:
    """Add ``col``, the array of routes each row meets."""
    return df.withColumn(col, route_labels(rules))


def route(df: DataFrame, rules: Mapping[str, Column]) -> dict[str, DataFrame]:
    """One filtered DataFrame per rule, for callers that want them apart."""
    return {name: df.filter(F.coalesce(p, F.lit(False))) for name, p in rules.items()}


def explode_routes(df: DataFrame, rules: Mapping[str, Column], col: str = "route") -> DataFrame:
    """One row per (input row, route it meets), labelled in ``col``.

    Rows meeting no rule disappear; a row meeting two rules appears twice.
    """
    return df.withColumn(col, F.explode(route_labels(rules)))


def write_routes(
    df: DataFrame,
    rules: Mapping[str, Column],
    path: str,
    col: str = "route",
    mode: str = "append",
) -> None:
    """Write every route from one read of ``df``, partitioned by route name."""
    explode_routes(df, rules, col).write.mode(mode).partitionBy(col).parquet(path)
