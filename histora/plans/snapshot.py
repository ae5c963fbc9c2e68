"""Keeping a history from a table of full extracts, one accepted run at a time.

Runs are judged together in one aggregation, then applied in time order.
A run with a NULL or repeated business key is rejected and logged; it changes
nothing. Each accepted run is staged (fingerprint of raw values, stored
values upper-cased where asked), classified against the open versions and
committed to the store. Stopping at any point and running again resumes after
the last committed run and gives the same final history.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histora.functions.timestamps import ts_lit

from histora.operators.stage import stage
from histora.plans.store import HistoryStore, RunResult
from histora.sources.extracts import run_rows, verdicts
from histora.spec import ScdSpec

log = logging.getLogger("histora.snapshot")


def staged_types(extract: DataFrame, spec: ScdSpec) -> dict:
    return {f.name: f.dataType for f in stage(extract, spec).schema.fields}


def _use_spec(store: HistoryStore, extract: DataFrame, spec: ScdSpec) -> None:
    if spec != store.spec:
        store.spec = spec
        store.types.update(staged_types(extract, spec))


def run_snapshot(
    spark: SparkSession,
    extract: DataFrame,
    spec: ScdSpec,
    store_path: str,
    after_run: Callable[[HistoryStore, RunResult], None] | None = None,
    spec_for_run: Callable[[object], ScdSpec] | None = None,
    store: HistoryStore | None = None,
    stop_after: int | None = None,
) -> HistoryStore:
    """Apply every run of ``extract`` (a table with ``run_ts``) to the store.

    ``spec_for_run`` lets the tracked columns change from a given run on;
    ``after_run`` is called after each accepted run (for example to refresh a
    dimension); ``stop_after`` stops after that many runs (to test resuming).
    """
    if store is None:
        store = HistoryStore(spark, store_path, spec, staged_types(extract, spec))
    if spec_for_run is not None and store.last_applied() is not None:
        # Resuming: the tracked columns are those of the last applied run.
        _use_spec(store, extract, spec_for_run(store.last_applied()))
    # Only runs the log has not seen are judged, so a weekly job does not
    # re-read years of extracts; the run filter reaches the Parquet scan.
    present = sorted(r[0] for r in extract.select("run_ts").distinct().collect())
    seen = {r["run_ts"] for r in store.log() if r["run_ts"] is not None}
    pending = [t for t in present if t not in seen]
    if stop_after is not None:
        pending = [t for t in present[:stop_after] if t not in seen]
    if not pending:
        return store
    candidates = extract.where(F.col("run_ts").isin(*[ts_lit(t) for t in pending]))
    done = 0
    for verdict in verdicts(candidates, spec.key):
        done += 1
        if store.has_run(verdict.run_ts):
            continue
        if not verdict.accepted:
            log.warning("rejected run %s: %s", verdict.run_ts, verdict.reason)
            store.reject(verdict.run_ts, verdict.reason)
            continue
        if spec_for_run is not None:
            _use_spec(store, extract, spec_for_run(verdict.run_ts))
        result = store.apply_or_reject(stage(run_rows(extract, verdict.run_ts), store.spec), verdict.run_ts)
        if after_run is not None and result.status != "rejected":
            after_run(store, result)
    return store
