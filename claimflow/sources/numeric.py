"""Mapping source decimals to the narrowest fitting primitive type.

A change-capture source declares its numbers as decimals of some precision
and scale. Whole numbers (scale 0) map by precision: below 3 digits to
tinyint, below 5 to smallint, below 10 to int and below 19 to bigint; any
other decimal (19 digits or more, or a fraction) becomes double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
)


def best_fit_type(dtype: DataType) -> DataType:
    """The primitive type a decimal maps to; other types are kept."""
    if not isinstance(dtype, DecimalType):
        return dtype
    if dtype.scale == 0:
        if dtype.precision < 3:
            return ByteType()
        if dtype.precision < 5:
            return ShortType()
        if dtype.precision < 10:
            return IntegerType()
        if dtype.precision < 19:
            return LongType()
    return DoubleType()


def fit_numerics(df: DataFrame) -> DataFrame:
    """Cast every decimal column to its best-fit primitive in one projection."""
    return df.select(
        *[
            F.col(f"`{f.name}`").cast(best_fit_type(f.dataType)).alias(f.name)
            for f in df.schema.fields
        ]
    )
