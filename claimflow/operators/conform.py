"""Binding a result to a target table by column position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, target: StructType) -> DataFrame:
    """Rename ``df``'s columns by position to ``target``'s names and cast to its types.

    This is what an insert by position does: the i-th select item lands in the
    i-th target column whatever its name. A column count mismatch raises.
    """
    if len(df.columns) != len(target.fields):
        raise ValueError(
            f"cannot bind {len(df.columns)} columns to a table of {len(target.fields)}: "
            f"{df.columns} -> {target.fieldNames()}"
        )
    return df.select(
        *[
            F.col(f"`{src}`").cast(field.dataType).alias(field.name)
            for src, field in zip(df.columns, target.fields)
        ]
    )
