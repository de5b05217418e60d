"""Type conversions used when cleaning claims and customer changes.

They are written on epoch values so the result does not depend on the
session time zone: every instant is interpreted in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int32(value: Column | str) -> Column:
    """Numeric to a 32-bit integer, truncating any fraction toward zero.

    Under ANSI mode a value outside the 32-bit range raises instead of
    wrapping around.
    """
    return _col(value).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant read in UTC (the time of day is dropped)."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def epoch_seconds_to_timestamp(seconds: Column | str) -> Column:
    """Fractional epoch seconds to an instant at whole-second precision.

    The fraction is floored away, so 70.9 gives 70 s after the epoch and the
    schema default 0.0 gives the epoch itself.
    """
    return F.timestamp_seconds(F.floor(_col(seconds)))


def truncate_to_millis(ts: Column | str) -> Column:
    """Drop sub-millisecond digits of an instant."""
    return F.date_trunc("millisecond", _col(ts))


def processing_time() -> Column:
    """The job's clock at millisecond precision; one instant per query."""
    return F.date_trunc("millisecond", F.current_timestamp())
