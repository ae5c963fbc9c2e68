"""Timestamps without zone, validity sentinels and inclusive ends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# End of an open version in a dimension: the far-future sentinel.
SENTINEL_TEXT = "9999-12-31 23:59:59.999"
SENTINEL = dt.datetime(9999, 12, 31, 23, 59, 59, 999000)


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal from a naive datetime or its text."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def sentinel() -> Column:
    return ts_lit(SENTINEL_TEXT)


def inclusive_end(valid_to) -> Column:
    """History end minus 1 ms, or the sentinel while open."""
    end = F.col(valid_to) if isinstance(valid_to, str) else valid_to
    return F.coalesce(F.timestamp_add("MILLISECOND", F.lit(-1), end), sentinel())


def flag_from_end(valid_to) -> Column:
    """'Y' exactly when the version is open."""
    end = F.col(valid_to) if isinstance(valid_to, str) else valid_to
    return F.when(end.isNull(), F.lit("Y")).otherwise(F.lit("N"))


def wall_clock_text(ts) -> Column:
    """``yyyy-MM-dd HH:mm:ss.ffffff`` of a zoneless time, whatever the session's zone."""
    text = (F.col(ts) if isinstance(ts, str) else ts).cast("string")
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))
