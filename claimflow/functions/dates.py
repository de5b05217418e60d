"""Parsing of date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year from 0001, one- or two-digit month and day, hyphens, nothing else.
YMD_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_ymd(text: Column | str) -> Column:
    """Parse ``yyyy-M-d`` text into a date, or NULL when it is not one.

    Padded and unpadded months and days are both accepted (``2024-4-2`` and
    ``2024-04-02``). Empty text, other layouts (slashes, undelimited digits,
    spaces, a time of day) and impossible calendar dates such as ``2024-02-30``
    give NULL instead of an error, so untrusted input never fails a job.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(YMD_PATTERN), F.try_to_date(text, "yyyy-M-d"))
