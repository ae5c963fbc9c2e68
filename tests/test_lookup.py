"""The point-in-time lookup gives the same keys whether the versions are
broadcast or joined by a salted shuffle with hot keys spread."""

from __future__ import annotations

import datetime as dt

from histora.operators.lookup import Side, lookup_keys
from histora.plans import employee, facts, supplier

from helpers import rows_of


def test_salted_shuffle_equals_broadcast(spark, small):
    sides = [
        Side(supplier.supplier_snapshot(spark, small), "supplier_id", "supplier_id", "supplier_key", "supplier_key"),
        Side(employee.build_migration(spark, small).history(), "employee_id", "employee_id", "employee_key", "employee_key"),
    ]
    receipts = facts.receipts(spark, small)
    broadcast = lookup_keys(receipts, sides, "receipt_id", "received_ts")
    salted = lookup_keys(receipts, sides, "receipt_id", "received_ts", broadcast_rows=0, hot_share=0.001, salt_buckets=5)
    assert rows_of(salted) == rows_of(broadcast)


def test_overlapping_versions_prefer_latest_start_then_largest_key(spark):
    # Made-up versions of one employee that overlap, and facts around them.
    t = dt.datetime
    versions = spark.createDataFrame(
        [(10, 7, t(2024, 1, 1), t(2024, 1, 20)), (11, 7, t(2024, 1, 10), None), (12, 7, t(2024, 1, 10), t(2024, 1, 15))],
        "k bigint, id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    facts_df = spark.createDataFrame(
        [(1, 7, t(2024, 1, 5)), (2, 7, t(2024, 1, 12)), (3, 7, t(2024, 1, 16)), (4, None, t(2024, 1, 5)), (5, 8, t(2024, 1, 5))],
        "fid bigint, id bigint, ts timestamp_ntz",
    )
    for limit in (0, 100):
        out = lookup_keys(facts_df, [Side(versions, "id", "id", "k", "key")], "fid", "ts", broadcast_rows=limit, hot_share=0.1, salt_buckets=3)
        assert sorted((r["fid"], r["key"]) for r in out.collect()) == [(1, 10), (2, 12), (3, 11), (4, 0), (5, 0)]


def test_hot_keys_take_one_pass_over_the_facts(spark):
    # Made-up facts that count how often they are read, and one open version for each of their keys.
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    facts_df = spark.range(100).selectExpr("id AS fid", "id % 7 AS id", "TIMESTAMP_NTZ '2024-01-05' AS ts")
    facts_df = facts_df.mapInArrow(count, facts_df.schema)
    versions = spark.range(7).selectExpr("id", "id + 1 AS k", "TIMESTAMP_NTZ '2024-01-01' AS valid_from", "CAST(NULL AS TIMESTAMP_NTZ) AS valid_to")
    out = lookup_keys(facts_df, [Side(versions, "id", "id", "k", "key")], "fid", "ts", broadcast_rows=0)
    assert seen.value == 100
    assert all(r["key"] == r["id"] + 1 for r in out.collect())
