"""Questions asked of a finished history: as-of views, gaps, churn, ended keys.

Histories kept from full extracts hold at most one version per key and run,
so per-key windows here are bounded by the number of runs, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histora.functions.timestamps import ts_lit


def as_of(history: DataFrame, t) -> DataFrame:
    """Versions valid at ``t``: start <= t < end (open ends never end)."""
    moment = ts_lit(t)
    return history.where(
        (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (moment < F.col("valid_to")))
    )


def gaps(history: DataFrame, key: str) -> DataFrame:
    """Periods a key had no version between two of its versions."""
    w = Window.partitionBy(key).orderBy("valid_from")
    prev_end = F.lag("valid_to").over(w)
    return (
        history.select(key, "valid_from", prev_end.alias("gap_start"))
        .where(F.col("gap_start") < F.col("valid_from"))
        .select(key, "gap_start", F.col("valid_from").alias("gap_end"))
    )


def version_counts(history: DataFrame, key: str) -> DataFrame:
    """How many keys have 1, 2, 3, ... versions."""
    per_key = history.groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
    return per_key.groupBy("versions").agg(F.count(F.lit(1)).alias("suppliers"))


def ended_keys(history: DataFrame, key: str, surrogate_key: str) -> DataFrame:
    """Keys without an open version, with their last version's key and end."""
    last = F.max_by(F.struct(surrogate_key, "valid_to"), "valid_from")
    return (
        history.groupBy(key)
        .agg(F.count_if(F.col("valid_to").isNull()).alias("open"), last.alias("last"))
        .where(F.col("open") == 0)
        .select(
            key,
            F.col(f"last.{surrogate_key}").alias("last_key"),
            F.col("last.valid_to").alias("closed_at"),
        )
    )
