"""Load monitoring over both extract tables: run verdicts, key counts, audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histora.plans import employee, supplier
from histora.sources.extracts import run_validation

# Relative standard deviation asked of the distinct-key sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def _extracts(spark, source_dir):
    return [
        ("supplier", supplier.supplier_extract(spark, source_dir), "supplier_id"),
        ("employee", employee.employee_extract(spark, source_dir), "employee_id"),
    ]


def extract_run_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and run: rows, NULL keys, repeated keys, and whether it may load."""
    out = None
    for name, df, key in _extracts(spark, source_dir):
        v = run_validation(df, [key]).select(F.lit(name).alias("source"), "*")
        out = v if out is None else out.unionByName(v)
    return out


def approx_distinct_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and run: an estimate of the distinct non-NULL keys (mergeable sketch)."""
    out = None
    for name, df, key in _extracts(spark, source_dir):
        est = df.groupBy("run_ts").agg(
            F.approx_count_distinct(key, rsd=DISTINCT_RSD).cast("double").alias("approx_keys")
        )
        v = est.select(F.lit(name).alias("source"), "run_ts", "approx_keys")
        out = v if out is None else out.unionByName(v)
    return out


def run_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and accepted run: versions opened, closed by change, closed by
    deletion; read from the audit rows each history appends when it commits a run."""
    out = None
    for store in (supplier.build_supplier(spark, source_dir).store, employee.build_employee(spark, source_dir).store):
        rows = store.audit().where(F.col("status") == "applied").select(
            "source", "run_ts", "inserts", "updates", "deletes"
        )
        out = rows if out is None else out.unionByName(rows)
    return out


# ------------------------------------------------------- reference SQL
# Reference SQL (DuckDB dialect, views named after the source tables).
def _validation(table: str, key: str, name: str) -> str:
    return f"""
SELECT '{name}' AS source, run_ts, sum(n) AS rows, coalesce(sum(n) FILTER (WHERE {key} IS NULL), 0) AS null_keys,
       count(*) FILTER (WHERE {key} IS NOT NULL AND n > 1) AS repeated_keys,
       coalesce(sum(n) FILTER (WHERE {key} IS NULL), 0) = 0
         AND count(*) FILTER (WHERE {key} IS NOT NULL AND n > 1) = 0 AS accepted
FROM (SELECT run_ts, {key}, count(*) AS n FROM {table} GROUP BY run_ts, {key}) GROUP BY run_ts"""


EXTRACT_RUN_VALIDATION_SQL = (
    _validation("supplier_extract", "supplier_id", "supplier")
    + "\nUNION ALL"
    + _validation("employee_extract", "employee_id", "employee")
)


def _run_audit_sql() -> str:
    from histora.plans.employee import _EMP_HISTORY_CTE
    from histora.plans.supplier import _SUPPLIER_HISTORY_CTE

    def per_run(name, hist, acc, key):
        return f"""
SELECT '{name}' AS source, a.run_ts,
       (SELECT count(*) FROM {hist} h WHERE h.valid_from = a.run_ts) AS inserts,
       (SELECT count(*) FROM {hist} h WHERE h.valid_to = a.run_ts AND EXISTS (
          SELECT 1 FROM {hist} n WHERE n.{key} = h.{key} AND n.valid_from = a.run_ts)) AS updates,
       (SELECT count(*) FROM {hist} h WHERE h.valid_to = a.run_ts AND NOT EXISTS (
          SELECT 1 FROM {hist} n WHERE n.{key} = h.{key} AND n.valid_from = a.run_ts)) AS deletes
FROM {acc} a"""

    return (
        "WITH" + _SUPPLIER_HISTORY_CTE + "," + _EMP_HISTORY_CTE
        + per_run("supplier", "history", "acc", "supplier_id")
        + "\nUNION ALL"
        + per_run("employee", "e_history", "e_acc", "employee_id")
    )


RUN_AUDIT_SQL = _run_audit_sql()
