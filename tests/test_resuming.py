"""Jobs that go on where they stopped, and input that once stopped them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from histora.functions.fingerprint import version_id
from histora.plans import builds, employee, supplier
from histora.plans.dimension_job import DimensionStore
from histora.plans.snapshot import run_snapshot
from histora.plans.store import HistoryStore
from histora.session import new_workspace
from histora.sources.tables import SUPPLIER_EXTRACT

WEEKS = [dt.datetime(2024, 1, 1) + dt.timedelta(weeks=i) for i in range(4)]


def _extract(spark, path, names):
    rows = [(1, name, week) for name, week in zip(names, WEEKS)]
    spark.createDataFrame(rows, SUPPLIER_EXTRACT).coalesce(1).write.mode("overwrite").parquet(f"{path}/supplier_extract.parquet")


def test_changed_source_gives_new_result_and_same_source_resumes(spark, scratch):
    _extract(spark, scratch, ["a", "b", "b"])
    assert supplier.supplier_snapshot(spark, scratch).count() == 2
    store = supplier.build_supplier(spark, scratch).store
    builds.forget_builds()  # as in a new session
    again = supplier.build_supplier(spark, scratch).store
    assert again.path == store.path and len(again.log()) == 3
    _extract(spark, scratch, ["a", "b", "c"])
    assert supplier.supplier_snapshot(spark, scratch).count() == 3


def test_late_run_is_logged_and_newer_ones_still_apply(spark, scratch):
    root = new_workspace(spark, "late-run")
    for names, weeks in ((["a", "b"], [0, 2]), (["x", "c"], [1, 3])):
        rows = [(1, name, WEEKS[week]) for name, week in zip(names, weeks)]
        store = run_snapshot(spark, spark.createDataFrame(rows, SUPPLIER_EXTRACT), supplier.SUPPLIER, root)
    assert {r["run_ts"]: r["status"] for r in store.log()} == dict(zip(WEEKS, ["applied", "rejected", "applied", "applied"]))


def test_version_ids_do_not_depend_on_the_session_zone(spark):
    times = [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 3, 30, 0, 1200)]
    df = spark.createDataFrame([(1, t) for t in times], "k long, t timestamp_ntz").select(version_id(["k"], F.col("t")).alias("v"))
    found = {}
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found[zone] = [r["v"] for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found["UTC"] == found["America/New_York"] and len(set(found["UTC"])) == 2


def test_dimension_over_source_times_equals_full_build(spark, small):
    store = employee.build_by_time(spark, small)
    spec = employee.EMPLOYEE_BY_TIME
    kept = DimensionStore(spark, new_workspace(spark, "by-time"), spec, history=store.history).follow(store).version()
    built_at = min(r["run_ts"] for r in store.log() if r["status"] == "applied")
    full = DimensionStore(spark, new_workspace(spark, "by-time-full"), spec, built_at=built_at, history=store.history)
    full.refresh(store.history(), max(r["run_ts"] for r in store.log()))
    columns = [c for c in kept.columns if c != "part"]
    assert sorted(map(repr, kept.select(columns).collect())) == sorted(map(repr, full.version().select(columns).collect()))
