"""A golden history: four extracts derived from the supplier table by a fixed
rule per id % 10, covering every case a run can meet, with the expected
versions and per-run counts worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from histora.operators import dimension as dim_ops
from histora.operators.stage import stage
from histora.plans.dimension_job import DimensionStore
from histora.plans.snapshot import run_snapshot
from histora.session import new_workspace
from histora.spec import ScdSpec

RUNS = [dt.datetime(2024, 1, d) for d in (1, 8, 15, 22)]
T1, T2, T3, T4 = RUNS


def name_in_run(i: int, name: str, run: int):
    """The extract rule: (present?, name) of supplier i in run 0..3."""
    case = i % 10
    if case == 1:
        return True, name if run == 0 else name + " b"
    if case == 2:
        return True, [name, name + " b", name + " c", name + " c"][run]
    if case == 3:
        return run == 0, name
    if case == 4:
        return run != 1, name
    if case == 5:
        return run != 0, name
    if case == 6:
        return True, name if run == 0 else name.lower()
    if case == 7:
        return True, None if run == 1 else name
    if case == 8:
        return run >= 2, name
    if case == 9:
        return run != 3, name
    return True, name


def extracts(spark, small):
    suppliers = spark.read.parquet(os.path.join(small, "supplier.parquet")).select("s_suppkey", "s_name").collect()
    rows = []
    for s in suppliers:
        for r, t in enumerate(RUNS):
            present, name = name_in_run(s["s_suppkey"], s["s_name"], r)
            if present:
                rows.append((s["s_suppkey"], name, t))
    return spark.createDataFrame(rows, "supplier_id bigint, supplier_name string, run_ts timestamp_ntz")


GOLDEN = [
    (1, 0, "SUPPLIER#000000000", T1, None), (2, 1, "SUPPLIER#000000001", T1, T2),
    (3, 2, "SUPPLIER#000000002", T1, T2), (4, 3, "SUPPLIER#000000003", T1, T2),
    (5, 4, "SUPPLIER#000000004", T1, T2), (6, 6, "SUPPLIER#000000006", T1, T2),
    (7, 7, "SUPPLIER#000000007", T1, T2), (8, 9, "SUPPLIER#000000009", T1, T4),
    (9, 1, "SUPPLIER#000000001 B", T2, None), (10, 2, "SUPPLIER#000000002 B", T2, T3),
    (11, 5, "SUPPLIER#000000005", T2, None), (12, 6, "SUPPLIER#000000006", T2, None),
    (13, 7, None, T2, T3), (14, 2, "SUPPLIER#000000002 C", T3, None),
    (15, 4, "SUPPLIER#000000004", T3, None), (16, 7, "SUPPLIER#000000007", T3, None),
    (17, 8, "SUPPLIER#000000008", T3, None),
]
SPEC = ScdSpec(key=("supplier_id",), tracked=("supplier_name",), surrogate_key="supplier_key", upper=("supplier_name",))


def test_golden_history_counts_and_dimension(spark, small):
    store = run_snapshot(spark, extracts(spark, small), SPEC, new_workspace(spark, "golden"))
    history = store.history()
    got = sorted(
        (r["supplier_key"], r["supplier_id"], r["supplier_name"], r["valid_from"], r["valid_to"])
        for r in history.collect()
    )
    assert got == GOLDEN
    assert all((r["current_flag"] == "Y") == (r["valid_to"] is None) for r in history.collect())
    counts = [(r["inserts"], r["updates"], r["deletes"], r["open_rows"]) for r in store.log()]
    assert counts == [(8, 0, 0, 8), (5, 4, 2, 7), (4, 2, 0, 9), (0, 0, 1, 8)]

    dims = DimensionStore(spark, new_workspace(spark, "golden-dim"), SPEC, history=store.history)
    deltas = []
    for t in RUNS:
        before = dims.version() if dims.log() else None
        if before is not None:
            mark = dim_ops.mark_of(before, SPEC)
            deltas.append(dim_ops.delta_rows(store.history(upto=t), SPEC, mark).count())
        dims.refresh(store.history(upto=t), t)
    replay_mark = dim_ops.mark_of(dims.version(), SPEC)
    deltas.append(dim_ops.delta_rows(history, SPEC, replay_mark).count())
    assert deltas == [11, 6, 1, 1]
    final = dims.version().collect()
    assert len(final) == 18
    unknown = [r for r in final if r["supplier_key"] == 0][0]
    assert (unknown["supplier_id"], unknown["supplier_name"], unknown["current_flag"]) == (0, "N/A", "Y")
    ends = {r["supplier_key"]: r["valid_to"] for r in final}
    assert ends[2] == T2 - dt.timedelta(milliseconds=1)
    assert ends[1] == dt.datetime(9999, 12, 31, 23, 59, 59, 999000)


def test_tracking_all_columns(spark, small):
    ex = extracts(spark, small).withColumn("note", F.when(F.col("run_ts") == F.lit(T4).cast("timestamp_ntz"), "x"))
    spec = ScdSpec.all_columns(ex.columns, "supplier_id", surrogate_key="supplier_key")
    assert spec.tracked == ("supplier_name", "note")
    store = run_snapshot(spark, ex, spec, new_workspace(spark, "golden-all"))
    # Every supplier present in the last run changes 'note' there.
    assert store.log()[-1]["inserts"] == 8
    staged = stage(ex.limit(1), spec)
    assert "row_hash" in staged.columns
