"""Typed table definitions in the session catalog.

The pipeline's tables are declared with explicit column types (nothing is
inferred) as external Parquet tables at a location the caller chooses.
Dropping a table removes only its catalog entry; the files stay where they
are, because they may be another job's input.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from claimflow.schemas import CLAIMS, CUSTOMERS, ENRICHED_COLUMNS, WINDOW_SUMS

# Routed tables store the 17 enriched columns.
_ENRICHED = StructType([CLAIMS[c] if c in CLAIMS.fieldNames() else CUSTOMERS[c] for c in ENRICHED_COLUMNS])

# Every table the claims pipeline declares.
PIPELINE_TABLES = {
    "customers": CUSTOMERS,
    "claims": CLAIMS,
    "enriched_claims": _ENRICHED,
    "rejected_claims": _ENRICHED,
    "potentially_fraudulent_claims": _ENRICHED,
    "validated_claims": _ENRICHED,
    "stp_claims": _ENRICHED,
    "hitl_claims": _ENRICHED,
    "thirty_second_sums": WINDOW_SUMS,
}


def column_ddl(schema: StructType) -> str:
    """``name type, ...`` text of a schema, with names quoted."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table(
    spark: SparkSession, name: str, schema: StructType, location: str, if_not_exists: bool = True
) -> None:
    """Declare an external Parquet table ``name`` with ``schema`` at ``location``."""
    guard = "IF NOT EXISTS " if if_not_exists else ""
    spark.sql(
        f"CREATE TABLE {guard}`{name}` ({column_ddl(schema)}) USING parquet LOCATION '{location}'"
    )


def point_table(spark: SparkSession, name: str, schema: StructType, location: str) -> None:
    """Let table ``name`` show the files at ``location``; it is declared if absent.

    Readers see the earlier files until the switch, and those are kept. A table of
    that name with other columns is someone else's and is left alone (ValueError).
    """
    if spark.catalog.tableExists(name):
        columns = [(f.name, f.dataType) for f in spark.table(name).schema]
        if columns != [(f.name, f.dataType) for f in schema]:
            raise ValueError(f"table {name} exists with other columns")
    create_table(spark, name, schema, location)
    spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove table ``name`` from the catalog if it is there; its files are kept."""
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")


def create_pipeline_tables(spark: SparkSession, root: str, if_not_exists: bool = True) -> dict[str, str]:
    """Declare every pipeline table under ``root``; returns each table's location."""
    locations = {}
    for name, schema in PIPELINE_TABLES.items():
        locations[name] = f"{root.rstrip('/')}/{name}"
        create_table(spark, name, schema, locations[name], if_not_exists)
    return locations
