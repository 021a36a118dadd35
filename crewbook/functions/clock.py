"""Clock times typed as ``H:M`` text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Hour, colon, minute: one or two ASCII digits each and nothing else
# (\z, not $, so a trailing line break does not pass).
CLOCK_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2})\z"


def clock_minutes(col: Column) -> Column:
    """Minutes after midnight of a typed clock time, or null when it is not valid.

    Valid times are hour 0-23 and minute 0-59 written as ``H:M``, so ``8:5``
    is 08:05, while ``24:00``, ``noon``, seconds and surrounding spaces are
    not times.
    """
    parts = F.split(col, ":", 2)
    h = parts.getItem(0).try_cast("int")
    m = parts.getItem(1).try_cast("int")
    return F.when(col.rlike(CLOCK_PATTERN) & (h <= 23) & (m <= 59), h * 60 + m)


def span_hours(minutes: Column) -> Column:
    """Hours of a span of minutes, rounded to two places (20 minutes is 0.33)."""
    return F.round(minutes.cast("decimal(10,0)") / F.lit(60), 2).cast("decimal(6,2)")
