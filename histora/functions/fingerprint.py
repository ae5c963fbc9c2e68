"""Row fingerprints and version identifiers.

The default fingerprint is the lower-case hex MD5 of the UTF-8 text that joins
the fields with '|', each field written ``<character count>:<value>`` and NULL
written ``~``. Unlike a plain concatenation or Spark's 32-bit ``hash`` it tells
('a', NULL) from (NULL, 'a'), cannot be fooled by '|' inside a value, and makes
accidental collisions negligible. ``row_hash32`` keeps Spark's ``hash`` for
parity with histories that were fingerprinted with it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from histora.functions.timestamps import wall_clock_text


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_field(c) -> Column:
    """``<character count>:<value>``, or ``~`` for NULL."""
    c = _col(c)
    text = c.cast("string")
    return F.when(c.isNull(), F.lit("~")).otherwise(
        F.concat(F.length(text).cast("string"), F.lit(":"), text)
    )


def row_hash(*cols) -> Column:
    """NULL-safe, length-prefixed MD5 fingerprint of the given columns."""
    return F.md5(F.concat_ws("|", *[encode_field(c) for c in cols]))


def row_hash32(*cols) -> Column:
    """Spark's 32-bit Murmur3 ``hash``; skips NULLs, so it misses some changes."""
    return F.hash(*[_col(c) for c in cols])


def version_id(key_cols, start) -> Column:
    """MD5 of the business key and the version's start, joined by '|'."""
    parts = [_col(k).cast("string") for k in key_cols]
    parts.append(wall_clock_text(_col(start)))
    return F.md5(F.concat_ws("|", *parts))


def upper_full(c) -> Column:
    """Full Unicode upper case (so 'ß' becomes 'SS'); never trims."""
    return F.upper(_col(c))
