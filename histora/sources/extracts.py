"""Full extracts: one table holding every run, told apart by ``run_ts``.

A run is fit to load only when its business key is never NULL and never
repeated (exact copies count as repeats). Judging all runs takes one
aggregation with map-side combining: rows are first counted per (run, key),
then per run; only one small row per run reaches the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histora.functions.timestamps import ts_lit


@dataclass(frozen=True)
class RunVerdict:
    run_ts: dt.datetime
    rows: int
    null_keys: int
    repeated_keys: int

    @property
    def accepted(self) -> bool:
        return self.null_keys == 0 and self.repeated_keys == 0

    @property
    def reason(self) -> str | None:
        if self.accepted:
            return None
        parts = []
        if self.null_keys:
            parts.append(f"{self.null_keys} rows with a NULL key")
        if self.repeated_keys:
            parts.append(f"{self.repeated_keys} repeated keys")
        return ", ".join(parts)


def key_is_null(key: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in key:
        cond = cond | F.col(k).isNull()
    return cond


def run_validation(extract: DataFrame, key: Sequence[str], run_col: str = "run_ts") -> DataFrame:
    """Per run: rows, rows with a NULL key, repeated non-NULL keys, accepted."""
    key = list(key)
    per_key = extract.groupBy(run_col, *key).agg(F.count(F.lit(1)).alias("n"))
    null_key = key_is_null(key)
    return per_key.groupBy(run_col).agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(null_key, F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count_if(~null_key & (F.col("n") > 1)).cast("long").alias("repeated_keys"),
    ).withColumn("accepted", (F.col("null_keys") == 0) & (F.col("repeated_keys") == 0))


def verdicts(extract: DataFrame, key: Sequence[str], run_col: str = "run_ts") -> list[RunVerdict]:
    """All runs in time order with their verdicts (one small row per run)."""
    rows = run_validation(extract, key, run_col).orderBy(run_col).collect()
    return [
        RunVerdict(r[run_col], int(r["rows"]), int(r["null_keys"]), int(r["repeated_keys"]))
        for r in rows
    ]


def accepted_runs(extract: DataFrame, key: Sequence[str], run_col: str = "run_ts") -> list[dt.datetime]:
    return [v.run_ts for v in verdicts(extract, key, run_col) if v.accepted]


def first_accepted(extract: DataFrame, key: Sequence[str], run_col: str = "run_ts") -> dt.datetime | None:
    """The earliest accepted run, or None when every run is rejected."""
    return next((v.run_ts for v in verdicts(extract, key, run_col) if v.accepted), None)


def run_rows(extract: DataFrame, run_ts, run_col: str = "run_ts") -> DataFrame:
    """Rows of one run; the equality filter reaches the Parquet scan."""
    return extract.where(F.col(run_col) == ts_lit(run_ts))


def latest_run(extract: DataFrame, run_col: str = "run_ts") -> DataFrame:
    """Rows of the latest run (the current extract)."""
    last = extract.agg(F.max(run_col).alias("m")).first()["m"]
    if last is None:
        return extract.limit(0)
    return run_rows(extract, last, run_col)
