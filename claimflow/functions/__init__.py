"""Column helpers built only from Spark's built-in functions.

Everything here returns a ``Column`` and stays inside whole-stage codegen; no
Python runs per row.
"""

from claimflow.functions.casts import (
    epoch_seconds_to_timestamp,
    processing_time,
    to_int32,
    truncate_to_millis,
    utc_date,
)
from claimflow.functions.dates import YMD_PATTERN, parse_ymd
from claimflow.functions.logic import is_false, is_true

__all__ = [
    "YMD_PATTERN",
    "epoch_seconds_to_timestamp",
    "is_false",
    "is_true",
    "parse_ymd",
    "processing_time",
    "to_int32",
    "truncate_to_millis",
    "utc_date",
]
