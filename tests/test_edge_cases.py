"""Edge cases of keeping history, on small DataFrames built here.

Names and ids are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histora.functions.numbering import dense_number
from histora.operators import dimension as dim_ops
from histora.operators.stage import stage
from histora.plans.dimension_job import DimensionStore
from histora.plans.snapshot import run_snapshot, staged_types
from histora.plans.store import HistoryStore, SchemaDrift, StaleRun
from histora.session import new_workspace
from histora.spec import HASH_32, ScdSpec

T1, T2, T3, T4 = (dt.datetime(2024, 1, d) for d in (1, 8, 15, 22))
SCHEMA = "id bigint, a string, b string, run_ts timestamp_ntz"
SPEC = ScdSpec(key=("id",), tracked=("a", "b"), surrogate_key="sk", upper=("a", "b"))


def extract(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


def history_of(spark, rows, spec=SPEC, schema=SCHEMA, **kw):
    ex = extract(spark, rows, schema)
    store = run_snapshot(spark, ex, spec, new_workspace(spark, "edge"), **kw)
    return store, sorted(store.history().collect(), key=lambda r: (r["valid_from"], *[r[k] for k in spec.key]))


def test_null_moving_between_fields_is_a_change(spark):
    _, h = history_of(spark, [(1, "a", None, T1), (1, None, "a", T2)])
    assert len(h) == 2 and h[0]["valid_to"] == T2


def test_null_moving_between_fields_is_missed_by_32_bit_hash(spark):
    spec = ScdSpec(key=("id",), tracked=("a", "b"), surrogate_key="sk", hash_mode=HASH_32)
    _, h = history_of(spark, [(1, "a", None, T1), (1, None, "a", T2)], spec=spec)
    assert len(h) == 1


def test_known_32_bit_collision_is_caught_by_default(spark):
    schema = "id bigint, a string, run_ts timestamp_ntz"
    rows = [(1, "N145859", T1), (1, "N263516", T2)]
    assert (
        spark.range(1).select(F.hash(F.lit(1).cast("long"), F.lit("N145859")) == F.hash(F.lit(1).cast("long"), F.lit("N263516"))).first()[0]
    )
    spec = ScdSpec(key=("id",), tracked=("a",), surrogate_key="sk")
    _, h = history_of(spark, rows, spec=spec, schema=schema)
    assert len(h) == 2
    spec32 = ScdSpec(key=("id",), tracked=("a",), surrogate_key="sk", hash_mode=HASH_32)
    _, h32 = history_of(spark, rows, spec=spec32, schema=schema)
    assert len(h32) == 1


def test_case_only_edit_opens_identical_looking_version(spark):
    _, h = history_of(spark, [(1, "Ab", "x", T1), (1, "AB", "x", T2)])
    assert [r["a"] for r in h] == ["AB", "AB"]


def test_keys_do_not_depend_on_partitioning(spark):
    rows = [(i, f"n{i}", None, T1) for i in range(50, 0, -1)]
    one = extract(spark, rows).coalesce(1)
    many = extract(spark, rows).repartition(7)
    keys = []
    for df in (one, many):
        store = run_snapshot(spark, df, SPEC, new_workspace(spark, "edge"))
        keys.append(sorted((r["id"], r["sk"]) for r in store.history().collect()))
    assert keys[0] == keys[1] == [(i, i) for i in range(1, 51)]


def test_dense_number_is_global_order(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(9)
    out = dense_number(df, ["k"], "n", after=10).collect()
    assert sorted((r["k"], r["n"]) for r in out) == [(k, k + 11) for k in range(1000)]


def test_keys_continue_past_32_bits(spark):
    ex = extract(spark, [(1, "a", None, T2), (2, "b", None, T2)])
    spec = SPEC
    store = HistoryStore(spark, new_workspace(spark, "edge"), spec, staged_types(ex, spec))
    seed = spark.createDataFrame(
        [(2147483647, 9, "OLD", None, None, None, T1, T1, None, "Y")], store.schema()
    )
    store.seed(seed.limit(0), seed, 2147483647)
    store.apply(stage(ex, spec), T2)
    keys = sorted(r["sk"] for r in store.history().collect())
    assert keys == [2147483647, 2147483648, 2147483649]


def test_empty_existing_history_starts_keys_at_one(spark):
    ex = extract(spark, [(5, "a", None, T2)])
    store = HistoryStore(spark, new_workspace(spark, "edge"), SPEC, staged_types(ex, SPEC))
    empty = spark.createDataFrame([], store.schema())
    store.seed(empty, empty, 0)
    store.apply(stage(ex, SPEC), T2)
    assert [r["sk"] for r in store.history().collect()] == [1]


def test_replay_changes_nothing_and_stale_change_is_refused(spark):
    ex = extract(spark, [(1, "a", None, T1), (1, "b", None, T2)])
    store = run_snapshot(spark, ex, SPEC, new_workspace(spark, "edge"))
    before = sorted(store.history().collect())
    run2 = stage(ex.where(F.col("run_ts") == F.lit("2024-01-08").cast("timestamp_ntz")), SPEC)
    store.apply(run2, T2)
    store.apply(run2.withColumn("a", F.col("a")), T2 + dt.timedelta(seconds=0))
    assert sorted(store.history().collect()) == before
    old = stage(extract(spark, [(1, "c", None, T1)]), SPEC)
    store._log_cache = None
    with pytest.raises(StaleRun):
        store.apply(old, dt.datetime(2024, 1, 2))


def test_runs_with_null_or_repeated_keys_are_rejected(spark):
    rows = [(1, "a", None, T1), (None, "x", None, T2), (1, "b", None, T2), (1, "c", None, T3), (1, "c", None, T3)]
    store, h = history_of(spark, rows)
    assert len(h) == 1
    statuses = {r["run_ts"]: r["status"] for r in store.log()}
    assert statuses == {T1: "applied", T2: "rejected", T3: "rejected"}


def test_two_column_business_key(spark):
    schema = "k1 bigint, k2 string, a string, run_ts timestamp_ntz"
    spec = ScdSpec(key=("k1", "k2"), tracked=("a",), surrogate_key="sk")
    rows = [(1, "x", "a", T1), (1, "y", "a", T1), (1, "x", "b", T2), (1, "y", "a", T2)]
    _, h = history_of(spark, rows, spec=spec, schema=schema)
    assert sorted((r["k1"], r["k2"], r["a"], r["valid_to"]) for r in h) == [
        (1, "x", "a", T2), (1, "x", "b", None), (1, "y", "a", None)
    ]


def test_empty_extract_closes_everything_unless_partial(spark):
    ex = extract(spark, [(1, "a", None, T1), (2, "b", None, T1)])
    for close_missing, open_after in ((True, 0), (False, 2)):
        spec = ScdSpec(key=("id",), tracked=("a", "b"), surrogate_key="sk", close_missing=close_missing)
        store = run_snapshot(spark, ex, spec, new_workspace(spark, "edge"))
        store.apply(stage(ex.limit(0), spec), T2)
        assert store.history().where("valid_to IS NULL").count() == open_after


def test_dimension_first_built_late_still_loads_everything(spark):
    ex = extract(spark, [(1, "a", None, T1), (1, "b", None, T2), (2, "c", None, T2)])
    store = run_snapshot(spark, ex, SPEC, new_workspace(spark, "edge"))
    dims = DimensionStore(spark, new_workspace(spark, "edge-dim"), SPEC, built_at=T3)
    dims.refresh(store.history(upto=T1), T1)
    dims.refresh(store.history(), T2)
    full = dim_ops.build_dimension(store.history(), SPEC, T3)
    assert sorted(dims.version().collect()) == sorted(full.collect())


def test_versions_shorter_than_a_millisecond_invert_in_the_dimension(spark):
    t2 = T1 + dt.timedelta(microseconds=500)
    _, h = history_of(spark, [(1, "a", None, T1), (1, "b", None, t2)])
    assert h[0]["valid_to"] == t2
    store, _ = history_of(spark, [(1, "a", None, T1), (1, "b", None, t2)])
    rows = dim_ops.dimension_rows(store.history(), SPEC).where("valid_to < valid_from").collect()
    assert len(rows) == 1


def test_unknown_member_types_and_overrides(spark):
    schema = T.StructType(
        [
            T.StructField("sk", T.LongType()),
            T.StructField("small", T.ShortType()),
            T.StructField("i", T.IntegerType()),
            T.StructField("d", T.DoubleType()),
            T.StructField("dec", T.DecimalType(10, 2)),
            T.StructField("day", T.DateType()),
            T.StructField("ok", T.BooleanType()),
            T.StructField("tags", T.ArrayType(T.StringType())),
            T.StructField("Name", T.StringType()),
            T.StructField("updated_at", T.TimestampNTZType()),
            T.StructField("valid_from", T.TimestampNTZType()),
            T.StructField("valid_to", T.TimestampNTZType()),
            T.StructField("current_flag", T.StringType()),
        ]
    )
    spec = ScdSpec(key=("i",), tracked=("Name",), surrogate_key="sk")
    row = dim_ops.unknown_member(schema, spark, spec, T1, {"NAME": "nobody", "dec": "1.5"}).first()
    assert row["sk"] == 0 and row["i"] == 0 and row["small"] is None and row["d"] is None
    assert row["dec"] == decimal.Decimal("1.50") and row["day"] is None and row["ok"] is None
    assert row["tags"] is None and row["Name"] == "nobody" and row["current_flag"] == "Y"
    assert row["valid_to"] == dt.datetime(9999, 12, 31, 23, 59, 59, 999000)
    with pytest.raises(ValueError):
        dim_ops.unknown_member(schema, spark, spec, T1, {"valid_from": T2})


def test_flag_renamed_or_absent_and_dimension_needs_key(spark):
    rows = [(1, "a", None, T1), (1, "b", None, T2)]
    renamed = ScdSpec(key=("id",), tracked=("a", "b"), surrogate_key="sk", current_flag="is_current")
    _, h = history_of(spark, rows, spec=renamed)
    assert [r["is_current"] for r in h] == ["N", "Y"]
    no_flag = ScdSpec(key=("id",), tracked=("a", "b"), surrogate_key="sk", current_flag=None)
    store, h = history_of(spark, rows, spec=no_flag)
    assert "current_flag" not in store.history().columns and len(h) == 2
    no_key = ScdSpec(key=("id",), tracked=("a", "b"))
    store, h = history_of(spark, rows, spec=no_key)
    assert len(h) == 2
    with pytest.raises(ValueError):
        dim_ops.dimension_rows(store.history(), no_key)


def test_removed_tracked_column_or_changed_type_is_an_error(spark):
    ex = extract(spark, [(1, "a", "x", T1)])
    store = run_snapshot(spark, ex, SPEC, new_workspace(spark, "edge"))
    missing = spark.createDataFrame([(1, "a", T2)], "id bigint, a string, run_ts timestamp_ntz")
    with pytest.raises(SchemaDrift):
        store.apply(missing.select("id", "a", F.lit("h").alias("row_hash")), T2)
    retyped = spark.createDataFrame([(1, "a", 5, T2)], "id bigint, a string, b int, run_ts timestamp_ntz")
    with pytest.raises(SchemaDrift):
        store.apply(stage(retyped, SPEC), T2)


def test_added_tracked_column_is_null_in_old_versions(spark):
    schema = "id bigint, a string, b string, d string, run_ts timestamp_ntz"
    rows = [(1, "a", "x", None, T1), (2, "b", "y", None, T1), (1, "a", "x", None, T2), (2, "b", "y", "D1", T2)]
    ex = extract(spark, rows, schema)
    wider = SPEC.with_tracked(("a", "b", "d"))
    store = run_snapshot(
        spark, ex, SPEC, new_workspace(spark, "edge"), spec_for_run=lambda t: wider if t >= T2 else SPEC
    )
    h = sorted(store.history().collect(), key=lambda r: (r["id"], r["valid_from"]))
    assert [(r["id"], r["d"], r["valid_to"]) for r in h] == [(1, None, None), (2, None, T2), (2, "D1", None)]


def test_resume_after_a_stop_gives_the_same_history(spark):
    rows = [(i, f"n{i}", None, t) for t in (T1, T2, T3, T4) for i in range(1, 6) if (i + t.day) % 4]
    rows += [(1, "changed", None, T3)] if (1 + T3.day) % 4 == 0 else []
    ex = extract(spark, rows)
    path = new_workspace(spark, "edge")
    run_snapshot(spark, ex, SPEC, path, stop_after=2)
    resumed = run_snapshot(spark, ex, SPEC, path)
    fresh = run_snapshot(spark, ex, SPEC, new_workspace(spark, "edge"))
    assert sorted(resumed.history().collect()) == sorted(fresh.history().collect())


def test_timestamp_mode_uses_source_times(spark):
    schema = "id bigint, a string, b string, u timestamp_ntz, run_ts timestamp_ntz"
    spec = ScdSpec(key=("id",), tracked=("a", "b"), surrogate_key="sk", effective_time="u")
    e1, e2 = dt.datetime(2023, 12, 30), dt.datetime(2024, 1, 5)
    rows = [(1, "a", None, e1, T1), (2, "b", None, None, T1), (1, "a", None, e2, T2), (2, "z", None, None, T2)]
    _, h = history_of(spark, rows, spec=spec, schema=schema)
    assert [(r["id"], r["valid_from"], r["valid_to"], r["a"]) for r in h] == [
        (1, e1, e2, "a"), (2, T1, None, "b"), (1, e2, None, "a")
    ]


def test_dimension_resumes_and_equals_a_full_build(spark):
    rows = [(1, "a", None, T1), (2, "b", None, T1), (1, "c", None, T2), (3, "d", None, T3), (2, "b", None, T4)]
    store = run_snapshot(spark, extract(spark, rows), SPEC, new_workspace(spark, "edge"))
    path = new_workspace(spark, "edge-dim")
    partial = DimensionStore(spark, path, SPEC, built_at=T1)
    for row in store.log()[:2]:
        partial.refresh(store.history(upto=row["run_ts"]), row["run_ts"])
    resumed = DimensionStore(spark, path, SPEC, built_at=T1).follow(store)
    full = dim_ops.build_dimension(store.history(), SPEC, T1)
    assert sorted(resumed.version().collect()) == sorted(full.collect())
    assert sorted(resumed.version(T2).collect()) == sorted(
        dim_ops.build_dimension(store.history(upto=T2), SPEC, T1).collect()
    )


def test_resumed_store_keeps_an_added_tracked_column(spark):
    schema = "id bigint, a string, b string, d string, run_ts timestamp_ntz"
    rows = [(1, "a", "x", None, T1), (1, "a", "x", "D1", T2)]
    ex = extract(spark, rows, schema)
    wider = SPEC.with_tracked(("a", "b", "d"))

    def pick(t):
        return wider if t >= T2 else SPEC

    path = new_workspace(spark, "edge")
    run_snapshot(spark, ex, SPEC, path, spec_for_run=pick)
    resumed = run_snapshot(spark, ex, SPEC, path, spec_for_run=pick)
    assert "d" in resumed.history().columns
    assert sorted(r["d"] or "" for r in resumed.history().collect()) == ["", "D1"]


def test_every_kind_of_broken_version_chain_is_reported(spark):
    from histora.operators.checks import history_violations

    # Made-up imported versions, one problem each.
    t = dt.datetime
    rows = [
        (1, 10, t(2024, 1, 1), t(2024, 1, 5), "N"),   # fine
        (1, 10, t(2024, 1, 1), t(2024, 1, 5), "N"),   # exact copy: repeated_row
        (2, 10, t(2024, 1, 5), None, "Y"),            # fine
        (3, 20, t(2024, 1, 1), None, "Y"),            # several_open
        (4, 20, t(2024, 1, 3), None, None),           # several_open, flag_mismatch
        (5, 30, t(2024, 1, 1), t(2024, 1, 9), "N"),   # overlap with key 6
        (6, 30, t(2024, 1, 5), None, "Y"),
        (7, 40, t(2024, 1, 9), t(2024, 1, 2), "N"),   # inverted
        (8, 50, t(2024, 1, 1), t(2024, 1, 2), "Y"),   # flag_mismatch
    ]
    history = spark.createDataFrame(
        rows, "employee_key bigint, employee_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, current_flag string"
    )
    found = sorted(tuple(r) for r in history_violations(history, "employee_id", "employee_key").collect())
    assert found == [
        (1, 10, "repeated_row"), (3, 20, "several_open"), (4, 20, "flag_mismatch"), (4, 20, "several_open"),
        (5, 30, "overlap"), (7, 40, "inverted"), (8, 50, "flag_mismatch"),
    ]


def test_time_travel_and_resuming(spark):
    rows = [(i, f"n{i}{t.day}" if i % 2 else f"n{i}", None, t) for t in (T1, T2, T3, T4) for i in range(1, 7) if (i + t.day) % 5]
    ex = extract(spark, rows)
    path = new_workspace(spark, "edge")
    store = run_snapshot(spark, ex, SPEC, path, stop_after=3)
    at_t2 = run_snapshot(spark, ex, SPEC, new_workspace(spark, "edge"), stop_after=2)
    assert sorted(store.history(upto=T2).collect()) == sorted(at_t2.history().collect())
    resumed = run_snapshot(spark, ex, SPEC, path)
    fresh = run_snapshot(spark, ex, SPEC, new_workspace(spark, "edge"))
    assert sorted(resumed.history().collect()) == sorted(fresh.history().collect())
    assert {r["status"] for r in resumed.log()} == {"applied"}
