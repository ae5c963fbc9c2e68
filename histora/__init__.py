"""histora: type-2 slowly changing dimensions on Spark.

Given successive full extracts (or a change feed) of a source table, histora
keeps one row per version of every business key, with a dense surrogate key,
a half-open validity interval and a current flag, and publishes dimension
tables with inclusive ends and an unknown member. Everything runs as
DataFrame operations; only a handful of scalars per run reach the driver.
"""

from histora.spec import ScdSpec

__all__ = ["ScdSpec"]
