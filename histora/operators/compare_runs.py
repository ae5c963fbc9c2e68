"""Comparing each accepted extract run with the previous accepted run.

The list of accepted runs is tiny (one row per run), so it becomes a literal
map from each run to its predecessor. Rows are then joined to the
predecessor's rows on (run, key): one equi-join that spreads evenly however
many runs there are, instead of a window over each key's whole past.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histora.functions.timestamps import ts_lit


def with_previous_run(extract: DataFrame, runs: Sequence[dt.datetime], run_col: str = "run_ts") -> DataFrame:
    """Rows of accepted runs, with ``prev_run`` (NULL for the first)."""
    runs = sorted(runs)
    if not runs:
        return extract.limit(0).withColumn("prev_run", F.lit(None).cast("timestamp_ntz"))
    pairs = []
    for prev, cur in zip(runs, runs[1:]):
        pairs += [ts_lit(cur), ts_lit(prev)]
    accepted = F.col(run_col).isin(*[ts_lit(r) for r in runs])
    prev = F.element_at(F.create_map(*pairs), F.col(run_col)) if pairs else F.lit(None)
    return extract.where(accepted).withColumn("prev_run", prev.cast("timestamp_ntz"))


def consecutive_pairs(
    extract: DataFrame,
    runs: Sequence[dt.datetime],
    key: Sequence[str],
    cols: Sequence[str],
    run_col: str = "run_ts",
) -> DataFrame:
    """Keys present in a run and in the previous accepted run: ``new_*`` and ``old_*`` columns."""
    key = list(key)
    cur = with_previous_run(extract, runs, run_col).where(F.col("prev_run").isNotNull())
    cur = cur.select(run_col, "prev_run", *key, *[F.col(c).alias("new_" + c) for c in cols])
    old = extract.where(F.col(run_col).isin(*[ts_lit(r) for r in runs])).select(
        F.col(run_col).alias("prev_run"), *key, *[F.col(c).alias("old_" + c) for c in cols]
    )
    return cur.join(old, ["prev_run", *key], "inner")


def differs(cols: Sequence[str]) -> Column:
    """Any of ``cols`` differs NULL-safely between the new and old side."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col("new_" + c).eqNullSafe(F.col("old_" + c))
    return cond
