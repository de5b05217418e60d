"""Truth tests that never return NULL.

Plain comparisons follow SQL's three-valued logic: a comparison with NULL is
unknown, ``AND`` is false if either side is false, and ``OR`` is true if
either side is true. ``IS TRUE`` and ``IS FALSE`` collapse unknown to false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(c: Column | str) -> Column:
    """``c IS TRUE``: false, never NULL, when ``c`` is NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return c.eqNullSafe(F.lit(True))


def is_false(c: Column | str) -> Column:
    """``c IS FALSE``: false, never NULL, when ``c`` is NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return c.eqNullSafe(F.lit(False))
