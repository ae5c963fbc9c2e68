"""Queries whose output is an estimate or has no fixed form, checked by
tolerance and by the properties they promise."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from histora.plans import employee, quality
from histora.plans.employee import NAMES


def test_approx_distinct_keys_within_five_percent(spark, medium):
    got = {(r["source"], r["run_ts"]): r["approx_keys"] for r in quality.approx_distinct_keys(spark, medium).collect()}
    for source, key, table in (("supplier", "supplier_id", "supplier_extract"), ("employee", "employee_id", "employee_extract")):
        df = spark.read.parquet(os.path.join(medium, f"{table}.parquet"))
        for r in df.groupBy("run_ts").agg(F.countDistinct(key).alias("n")).collect():
            assert abs(got[(source, r["run_ts"])] - r["n"]) <= 0.05 * r["n"]


def test_parity_hash_is_sparks_32_bit_hash(spark, small):
    out = employee.stage_row_hash_parity(spark, small)
    latest = employee.employee_extract(spark, small).agg(F.max("run_ts")).first()[0]
    raw = employee.employee_extract(spark, small).where(F.col("run_ts") == F.lit(latest))
    want = sorted(raw.select("employee_id", F.hash("employee_id", *NAMES).alias("h")).collect())
    assert sorted((r["employee_id"], r["row_hash"]) for r in out.collect()) == [tuple(r) for r in want]


def test_hash_change_misses_are_real_changes_the_32_bit_hash_hides(spark, scratch):
    # Made-up employees: 1 swaps a name into the NULL field, 2 changes normally.
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 8)
    rows = [
        (1, "Ann", None, None, None, t1), (1, None, "Ann", None, None, t2),
        (2, "Bo", "Ek", None, None, t1), (2, "Bo", "Eke", None, None, t2),
    ]
    schema = ("employee_id bigint, employee_first_name string, employee_last_name string, "
              "department string, updated_at timestamp_ntz, run_ts timestamp_ntz")
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, "employee_extract.parquet"))
    misses = employee.hash_change_misses(spark, scratch).collect()
    assert [(r["run_ts"], r["employee_id"]) for r in misses] == [(t2, 1)]
