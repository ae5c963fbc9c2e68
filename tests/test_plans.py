"""Physical plans: filters reach the Parquet scan, numbering never collapses
to one partition, and no Python UDF runs in the history path."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from histora.functions.numbering import dense_number
from histora.operators import dimension as dim_ops
from histora.operators.changes import classify
from histora.operators.lookup import Side, lookup_keys
from histora.operators.stage import stage
from histora.plans import supplier
from histora.plans.dimension_job import held_open
from histora.sources.extracts import run_rows


def plan_of(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_run_filter_is_pushed_to_the_scan(spark, small, capsys):
    extract = supplier.supplier_extract(spark, small)
    plan = plan_of(run_rows(extract, dt.datetime(2024, 1, 8)), capsys)
    assert "PushedFilters" in plan and "EqualTo(run_ts" in plan


def test_delta_filter_is_pushed_to_the_scan(spark, small, capsys):
    history = supplier.supplier_snapshot(spark, small)
    plan = plan_of(dim_ops.delta_rows(history, supplier.SUPPLIER, dt.datetime(2024, 1, 22)), capsys)
    assert "GreaterThan(valid_to" in plan and "GreaterThan(valid_from" in plan


def test_projection_prunes_scan_columns(spark, small, capsys):
    plan = plan_of(supplier.history_as_of(spark, small), capsys)
    assert "row_hash" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_numbering_never_uses_a_single_partition(spark, capsys):
    df = spark.range(0, 1000).select((F.col("id") % 97).alias("k"), "id")
    plan = plan_of(df.repartitionByRange("k", "id"), capsys)
    assert "SinglePartition" not in plan and "rangepartitioning" in plan.lower()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = dense_number(df, ["k", "id"], "n")
        parts = numbered.select(F.spark_partition_id().alias("p")).distinct().count()
        rows = sorted(numbered.collect(), key=lambda r: (r["k"], r["id"]))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts > 1
    assert [r["n"] for r in rows] == list(range(1, 1001))
    plan = plan_of(numbered, capsys)
    assert "SinglePartition" not in plan and "Window" not in plan


def test_classification_has_no_python_udf(spark, small, capsys):
    extract = supplier.supplier_extract(spark, small)
    history = supplier.supplier_snapshot(spark, small)
    staged = stage(run_rows(extract, dt.datetime(2024, 2, 19)), supplier.SUPPLIER)
    plan = plan_of(classify(staged, history.where("valid_to IS NULL"), supplier.SUPPLIER, dt.datetime(2024, 2, 26)), capsys)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan or "BroadcastHashJoin" in plan


def test_keys_of_open_dimension_rows_are_not_broadcast(spark, capsys):
    rows = spark.range(100).withColumnRenamed("id", "k")
    plan = plan_of(held_open(rows.where("k < 3"), rows, "k"), capsys)
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_facts_move_once_for_large_sides_of_one_key(spark, capsys):
    versions = spark.sql("SELECT id AS k, id, TIMESTAMP_NTZ'2024-01-01' AS valid_from, CAST(NULL AS TIMESTAMP_NTZ) AS valid_to FROM range(50)")
    facts = spark.sql("SELECT id AS fid, id % 60 AS id, TIMESTAMP_NTZ'2024-02-01' AS ts FROM range(500)")
    sides = [Side(versions, "id", "id", "k", name) for name in ("first", "second")]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(lookup_keys(facts, sides, "fid", "ts", broadcast_rows=0), capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Arguments: hashpartitioning(") == 3  # the facts and each side's versions
