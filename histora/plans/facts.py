"""Goods receipts keyed to the supplier and employee versions valid at the time.

``receipts`` rows name a supplier and an employee by business key and carry a
business time ``received_ts``. Supplier versions come from the supplier
history kept from weekly extracts; employee versions from the imported
employee history continued by the weekly employee extracts. Copies of a
receipt count once; late-loaded receipts are treated like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histora.operators.dimension import UNKNOWN_KEY
from histora.operators.lookup import Side, lookup_keys, miss_reasons
from histora.plans import employee, supplier
from histora.plans.builds import built, table_path
from histora.session import new_workspace
from histora.sources.tables import RECEIPTS, read_declared

FACT_COLUMNS = ["receipt_id", "supplier_key", "employee_key", "received_ts", "quantity", "amount", "currency"]


def receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts with copies collapsed (rows equal in receipt_id are copies)."""
    return read_declared(spark, table_path(source_dir, "receipts"), RECEIPTS).dropDuplicates(["receipt_id"])


def _histories(spark, source_dir):
    return (
        supplier.build_supplier(spark, source_dir).store.history(),
        employee.build_migration(spark, source_dir).history(),
    )


def build_keyed_receipts(spark: SparkSession, source_dir: str, fresh: bool = False) -> str:
    """Write the keyed fact table once per session and input; returns its path."""

    def make(_folder):
        sup, emp = _histories(spark, source_dir)
        sides = [
            Side(sup, "supplier_id", "supplier_id", "supplier_key", "supplier_key"),
            Side(emp, "employee_id", "employee_id", "employee_key", "employee_key"),
        ]
        keyed = lookup_keys(receipts(spark, source_dir), sides, "receipt_id", "received_ts")
        path = f"{new_workspace(spark, 'receipts')}/keyed"
        keyed.select(*FACT_COLUMNS, "supplier_id", "employee_id").write.mode("overwrite").parquet(path)
        return path

    inputs = [
        table_path(source_dir, n)
        for n in ("receipts", "supplier_extract", "employee_extract", "employee_history")
    ]
    return built(spark, "keyed_receipts", inputs, make, fresh)


def fact_surrogate_key_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each receipt with the supplier and employee keys valid at its business time."""
    return spark.read.parquet(build_keyed_receipts(spark, source_dir)).select(*FACT_COLUMNS)


def fact_lookup_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts that fell back to the unknown member, per side, with the reason."""
    keyed = spark.read.parquet(build_keyed_receipts(spark, source_dir))
    sup, emp = _histories(spark, source_dir)
    return miss_reasons(keyed, sup, "receipt_id", "supplier_id", "supplier_key", "supplier", "supplier_id").unionByName(
        miss_reasons(keyed, emp, "receipt_id", "employee_id", "employee_key", "employee", "employee_id")
    )


def receipts_per_supplier_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipt totals per supplier version and currency (trimmed, upper-cased)."""
    keyed = fact_surrogate_key_lookup(spark, source_dir)
    return keyed.groupBy(
        "supplier_key", F.upper(F.trim(F.col("currency"))).alias("currency")
    ).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
        F.sum("amount").cast("decimal(24,2)").alias("amount"),
    )


# ---------------------------------------------------- published dimensions
def _inclusive(dimension: DataFrame, surrogate_key: str) -> DataFrame:
    """Dimension rows as half-open versions: an inclusive end lasts one microsecond longer."""
    rows = dimension.where(F.col(surrogate_key) != UNKNOWN_KEY)
    return rows.withColumn("valid_to", F.col("valid_to") + F.expr("INTERVAL 1 MICROSECOND"))


def build_keyed_from_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """All receipts keyed from the published dimensions and from the histories, written once."""

    def make(_folder: str) -> DataFrame:
        sup, emp = _histories(spark, source_dir)
        published = (
            _inclusive(supplier.supplier_dimension(spark, source_dir), "supplier_key"),
            _inclusive(employee.employee_dimension_from_migration(spark, source_dir), "employee_key"),
        )
        both = None
        for source in ("receipts", "day_end_receipts"):
            rows = read_declared(spark, table_path(source_dir, source), RECEIPTS).dropDuplicates(["receipt_id"])
            rows = rows.select(F.struct(F.lit(source).alias("source"), "receipt_id").alias("receipt"), "received_ts", "supplier_id", "employee_id")
            both = rows if both is None else both.unionByName(rows)
        sides = [
            Side(versions, f"{name}_id", f"{name}_id", f"{name}_key", f"{prefix}{name}_key")
            for prefix, tables in (("", published), ("history_", (sup, emp)))
            for name, versions in zip(("supplier", "employee"), tables, strict=True)
        ]
        keyed = lookup_keys(both, sides, "receipt", "received_ts")
        keys = [side.out_col for side in sides]
        differs = (F.col(keys[0]) != F.col(keys[2])) | (F.col(keys[1]) != F.col(keys[3]))
        path = f"{new_workspace(spark, 'receipts-by-dimension')}/keyed"
        keyed.select("receipt.*", "received_ts", *keys, differs.alias("differs")).write.parquet(path)
        return spark.read.parquet(path)

    names = ("receipts", "day_end_receipts", "supplier_extract", "employee_extract", "employee_history")
    return built(spark, "receipts_by_dimension", [table_path(source_dir, n) for n in names], make)


def dimension_point_in_time_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts keyed from the dimensions, and whether the histories give other versions.

    Dimension ends are inclusive and 1 ms early, so a receipt in a version's last
    millisecond finds no dimension row.
    """
    return build_keyed_from_dimensions(spark, source_dir)


# ------------------------------------------------------- reference SQL
# Reference SQL (DuckDB dialect), built on the reference SQL of both
# histories: the version valid at the receipt's time, else key 0.
def _lookup_cte() -> str:
    from histora.plans.employee import _migration_cte
    from histora.plans.supplier import _SUPPLIER_HISTORY_CTE

    return _SUPPLIER_HISTORY_CTE + "," + _migration_cte() + """, rcpt AS (
  SELECT DISTINCT * FROM receipts
), s_pick AS (
  SELECT r.receipt_id, h.supplier_key FROM rcpt r JOIN history h
    ON h.supplier_id = r.supplier_id AND h.valid_from <= r.received_ts
   AND (h.valid_to IS NULL OR r.received_ts < h.valid_to)
  QUALIFY row_number() OVER (PARTITION BY r.receipt_id ORDER BY h.valid_from DESC, h.supplier_key DESC) = 1
), e_pick AS (
  SELECT r.receipt_id, h.employee_key FROM rcpt r JOIN m_history h
    ON h.employee_id = r.employee_id AND h.valid_from <= r.received_ts
   AND (h.valid_to IS NULL OR r.received_ts < h.valid_to)
  QUALIFY row_number() OVER (PARTITION BY r.receipt_id ORDER BY h.valid_from DESC, h.employee_key DESC) = 1
), keyed AS (
  SELECT r.receipt_id, coalesce(s.supplier_key, 0) AS supplier_key, coalesce(e.employee_key, 0) AS employee_key,
         r.received_ts, r.quantity, r.amount, r.currency, r.supplier_id, r.employee_id
  FROM rcpt r LEFT JOIN s_pick s USING (receipt_id) LEFT JOIN e_pick e USING (receipt_id)
)"""


FACT_LOOKUP_SQL = "WITH" + _lookup_cte() + """
SELECT receipt_id, supplier_key, employee_key, received_ts, quantity, amount, currency FROM keyed"""
FACT_LOOKUP_MISSES_SQL = "WITH" + _lookup_cte() + """
SELECT receipt_id, 'supplier' AS side,
       CASE WHEN supplier_id IS NULL THEN 'null_id'
            WHEN supplier_id NOT IN (SELECT supplier_id FROM history) THEN 'unknown_id'
            ELSE 'no_version_at_time' END AS reason
FROM keyed WHERE supplier_key = 0
UNION ALL
SELECT receipt_id, 'employee',
       CASE WHEN employee_id IS NULL THEN 'null_id'
            WHEN employee_id NOT IN (SELECT employee_id FROM m_history) THEN 'unknown_id'
            ELSE 'no_version_at_time' END
FROM keyed WHERE employee_key = 0"""
RECEIPTS_PER_SUPPLIER_VERSION_SQL = "WITH" + _lookup_cte() + """
SELECT supplier_key, upper(trim(currency)) AS currency, count(*) AS receipts,
       coalesce(sum(quantity), 0) AS quantity, sum(amount) AS amount
FROM keyed GROUP BY supplier_key, upper(trim(currency))"""

DIMENSION_JOIN_SQL = "WITH" + _lookup_cte().split(", rcpt AS")[0] + """, facts AS (
  SELECT DISTINCT 'receipts' AS source, * FROM receipts UNION ALL SELECT DISTINCT 'day_end_receipts', * FROM day_end_receipts
), found AS (
  SELECT f.source, f.receipt_id, f.received_ts,
         arg_max(s.supplier_key, (s.valid_from, s.supplier_key))
           FILTER (WHERE s.valid_to IS NULL OR f.received_ts <= s.valid_to - INTERVAL 1 MILLISECOND) AS supplier_key,
         arg_max(e.employee_key, (e.valid_from, e.employee_key))
           FILTER (WHERE e.valid_to IS NULL OR f.received_ts <= e.valid_to - INTERVAL 1 MILLISECOND) AS employee_key,
         arg_max(s.supplier_key, (s.valid_from, s.supplier_key)) AS history_supplier_key,
         arg_max(e.employee_key, (e.valid_from, e.employee_key)) AS history_employee_key
  FROM facts f
  LEFT JOIN history s ON s.supplier_id = f.supplier_id AND s.valid_from <= f.received_ts AND (s.valid_to IS NULL OR f.received_ts < s.valid_to)
  LEFT JOIN m_history e ON e.employee_id = f.employee_id AND e.valid_from <= f.received_ts AND (e.valid_to IS NULL OR f.received_ts < e.valid_to)
  GROUP BY ALL
), keyed AS (
  SELECT source, receipt_id, received_ts, coalesce(supplier_key, 0) AS supplier_key, coalesce(employee_key, 0) AS employee_key,
         coalesce(history_supplier_key, 0) AS history_supplier_key, coalesce(history_employee_key, 0) AS history_employee_key FROM found
)
SELECT *, supplier_key <> history_supplier_key OR employee_key <> history_employee_key AS differs FROM keyed"""
