"""Data checks. Each returns the violating rows; an empty result is a pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histora.sources.extracts import key_is_null


def check_unique(df: DataFrame, key: Sequence[str] | str, within: Sequence[str] = ()) -> DataFrame:
    """Non-NULL key values found on more than one row (per ``within`` group)."""
    key = [key] if isinstance(key, str) else list(key)
    return (
        df.where(~key_is_null(key))
        .groupBy(*within, *key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def check_not_null(df: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Rows whose key (any part of it) is NULL, as they are."""
    key = [key] if isinstance(key, str) else list(key)
    return df.where(key_is_null(key))


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or repeated, with their row counts (one pass)."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col(key).isNull() | (F.col("row_count") > 1))
    )


def history_violations(history: DataFrame, key: str, surrogate_key: str, flag: str = "current_flag") -> DataFrame:
    """Broken version chains: repeated rows, several open versions, overlaps,
    inverted intervals and flags that disagree with the end."""
    repeated = (
        history.groupBy(surrogate_key)
        .agg(F.count(F.lit(1)).alias("n"), F.min(key).alias(key))
        .where(F.col("n") > 1)
        .select(surrogate_key, key, F.lit("repeated_row").alias("violation"))
    )
    rows = history.distinct()
    by_key = Window.partitionBy(key)
    ordered = Window.partitionBy(key).orderBy("valid_from", surrogate_key)
    marked = rows.select(
        surrogate_key,
        key,
        "valid_from",
        "valid_to",
        flag,
        F.count_if(F.col("valid_to").isNull()).over(by_key).alias("_open"),
        F.lead("valid_from").over(ordered).alias("_next_from"),
    )
    checks = [
        ("several_open", F.col("valid_to").isNull() & (F.col("_open") > 1)),
        ("overlap", F.col("valid_to") > F.col("_next_from")),
        ("inverted", F.col("valid_to") < F.col("valid_from")),
        (
            "flag_mismatch",
            ~F.coalesce(
                F.when(F.col("valid_to").isNull(), F.col(flag) == "Y").otherwise(F.col(flag) == "N"),
                F.lit(False),
            ),
        ),
    ]
    found = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda v: v.isNotNull()
    )
    chains = marked.select(surrogate_key, key, F.explode(found).alias("violation"))
    return repeated.unionByName(chains).distinct()
