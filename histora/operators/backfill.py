"""Rebuilding a whole history from every extract run in one pass.

The run-by-run store is what a weekly job runs; a rebuild (a new tracked
column, a repaired source, a first load of years of extracts) would replay
every run one after the other. Here all accepted runs are staged at once and
each key's rows are read in run order: a version starts where the key
appears after an absence or its fingerprint differs from the previous run,
and it ends at the run after its last run. One shuffle on the key feeds both
the window and the grouping (a key has at most one row per run, so no
window is larger than the number of runs), and surrogate keys are numbered
by (start, key) without a single-partition window. The result equals the
history the run-by-run store keeps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histora.functions.fingerprint import version_id
from histora.functions.numbering import dense_number
from histora.functions.timestamps import flag_from_end, ts_lit
from histora.operators.stage import stage
from histora.spec import ScdSpec


def history_from_extracts(extract: DataFrame, spec: ScdSpec, runs: Sequence[dt.datetime], run_col: str = "run_ts") -> DataFrame:
    """History of ``spec`` over the accepted ``runs`` of ``extract``."""
    if spec.effective_time:
        raise ValueError("one-pass rebuilds use run times; timestamp mode is kept run by run")
    runs = sorted(runs)
    key = list(spec.key)
    if not runs:
        return _empty(extract, spec)
    ordinal = F.create_map(*[x for i, t in enumerate(runs) for x in (ts_lit(t), F.lit(i + 1))])
    times = F.array(*[ts_lit(t) for t in runs])
    accepted = extract.where(F.col(run_col).isin(*[ts_lit(t) for t in runs]))
    staged = stage(accepted.withColumn("_r", F.element_at(ordinal, F.col(run_col))), spec, keep=["_r"])
    w = Window.partitionBy(*key).orderBy("_r")
    prev_r, prev_hash = F.lag("_r").over(w), F.lag("row_hash").over(w)
    if spec.close_missing:
        same = (prev_r == F.col("_r") - 1) & (prev_hash == F.col("row_hash"))
    else:
        same = prev_hash == F.col("row_hash")
    starts = staged.withColumn("_start", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
    grouped = starts.withColumn(
        "_g", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    first = F.min_by(F.struct(*spec.tracked, "row_hash"), F.col("_r"))
    versions = grouped.groupBy(*key, "_g").agg(
        F.min("_r").alias("_r0"), F.max("_r").alias("_r1"), first.alias("_v")
    )
    valid_from = F.element_at(times, F.col("_r0"))
    if spec.close_missing:
        valid_to = F.try_element_at(times, F.col("_r1") + 1)
    else:
        valid_to = F.lead(valid_from).over(Window.partitionBy(*key).orderBy("_r0"))
    out = versions.select(
        *key,
        *[F.col("_v." + c).alias(c) for c in spec.tracked],
        F.col("_v.row_hash").alias("row_hash"),
        version_id(key, valid_from).alias("scd_id"),
        valid_from.alias("updated_at"),
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
    )
    if spec.current_flag:
        out = out.withColumn(spec.current_flag, flag_from_end("valid_to"))
    if spec.surrogate_key:
        out = dense_number(out, ["valid_from", *key], spec.surrogate_key)
    return out.select(*spec.history_columns())


def _empty(extract: DataFrame, spec: ScdSpec) -> DataFrame:
    staged = stage(extract.limit(0), spec)
    cols = []
    if spec.surrogate_key:
        cols.append(F.lit(None).cast("long").alias(spec.surrogate_key))
    cols += [*spec.key, *spec.tracked, "row_hash"]
    cols += [F.lit(None).cast("string").alias("scd_id")]
    cols += [F.lit(None).cast("timestamp_ntz").alias(c) for c in ("updated_at", "valid_from", "valid_to")]
    if spec.current_flag:
        cols.append(F.lit(None).cast("string").alias(spec.current_flag))
    return staged.select(*cols)
