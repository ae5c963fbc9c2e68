"""Supplier history and dimension from weekly full supplier extracts.

The supplier source is extracted in full every week into ``supplier_extract``
(``supplier_id``, ``supplier_name``, ``run_ts``). The history tracks the name:
its fingerprint covers the key and the raw name, the stored name is
upper-cased. Each function here takes the folder holding the source tables and
returns a DataFrame; histories are built in the shared folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histora.operators import dimension as dim_ops
from histora.operators import profile
from histora.operators.checks import check_not_null, check_unique
from histora.plans.builds import built, table_path
from histora.plans.dimension_job import DimensionStore
from histora.operators.stage import stage
from histora.plans.snapshot import run_snapshot, staged_types
from histora.plans.store import HistoryStore
from histora.session import new_workspace
from histora.sources.extracts import first_accepted, latest_run, run_rows
from histora.sources.tables import SUPPLIER_EXTRACT, read_declared
from histora.spec import ScdSpec

SUPPLIER = ScdSpec(
    key=("supplier_id",),
    tracked=("supplier_name",),
    surrogate_key="supplier_key",
    upper=("supplier_name",),
)
SUPPLIER_PARTIAL = ScdSpec(
    key=("supplier_id",),
    tracked=("supplier_name",),
    surrogate_key="supplier_key",
    upper=("supplier_name",),
    close_missing=False,
)

# The dimension whose refresh is shown step by step: as it stood after this run.
REFRESH_BASE_RUN = dt.datetime(2024, 1, 22)
# Moment of the as-of report.
AS_OF = dt.datetime(2024, 2, 1)

DIM_COLUMNS = [
    "supplier_key", "supplier_id", "supplier_name", "updated_at", "valid_from", "valid_to", "current_flag",
]


def supplier_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_declared(spark, table_path(source_dir, "supplier_extract"), SUPPLIER_EXTRACT)


class SupplierBuild:
    def __init__(self, store: HistoryStore):
        self.store = store


def build_supplier(spark: SparkSession, source_dir: str, spec: ScdSpec = SUPPLIER, fresh: bool = False) -> SupplierBuild:
    """The supplier history after every accepted run."""

    def make(root):
        extract = supplier_extract(spark, source_dir)
        store = HistoryStore(spark, f"{root}/history", spec, staged_types(extract, spec), source="supplier")
        run_snapshot(spark, extract, spec, "", store=store)
        return SupplierBuild(store)

    label = "supplier" if spec.close_missing else "supplier_partial"
    return built(spark, label, [table_path(source_dir, "supplier_extract")], make, fresh, spec)


def build_supplier_dimension(spark: SparkSession, source_dir: str, fresh: bool = False) -> DimensionStore:
    """The supplier dimension, refreshed after every accepted run of the history
    (a full build at the first, incremental upserts afterwards)."""

    def make(root):
        store = build_supplier(spark, source_dir, fresh=fresh).store
        dims = DimensionStore(spark, root, SUPPLIER, history=store.history)
        return dims.follow(store)

    return built(spark, "supplier_dimension", [table_path(source_dir, "supplier_extract")], make, fresh, SUPPLIER)


def _history(spark, source_dir) -> DataFrame:
    return build_supplier(spark, source_dir).store.history()


# --------------------------------------------------------------- history
def supplier_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every supplier version after all accepted weekly runs."""
    return _history(spark, source_dir)


def supplier_history_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier history rebuilt from every accepted run in one pass; equal to
    the history kept run by run, at the cost of one shuffle."""
    from histora.operators.backfill import history_from_extracts
    from histora.sources.extracts import accepted_runs

    extract = supplier_extract(spark, source_dir)
    return history_from_extracts(extract, SUPPLIER, accepted_runs(extract, SUPPLIER.key))


def history_initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """History created from the first accepted run alone: every row an open version."""
    extract = supplier_extract(spark, source_dir)
    store = HistoryStore(spark, new_workspace(spark, "supplier-initial"), SUPPLIER, staged_types(extract, SUPPLIER))
    first = first_accepted(extract, SUPPLIER.key)
    if first is not None:
        store.apply(stage(run_rows(extract, first), SUPPLIER), first)
    return store.history()


def change_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tagged insert / update / delete rows of every accepted run."""
    return build_supplier(spark, source_dir).store.change_sets()


def change_set_no_deletes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change sets when every run is treated as a partial extract."""
    return build_supplier(spark, source_dir, SUPPLIER_PARTIAL).store.change_sets()


def detect_inserts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run, keys needing a new open version: new, returning or changed."""
    return change_set(spark, source_dir).where(F.col("change_type") == "insert").select(
        "run_ts", "supplier_id", "supplier_name", "row_hash"
    )


def detect_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run, open versions closed because their values changed."""
    return change_set(spark, source_dir).where(F.col("change_type") == "update").select(
        "run_ts", "supplier_key", "supplier_id", "supplier_name", "row_hash", "scd_id", "valid_from", "valid_to"
    )


def detect_deletes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run, open versions closed because the key left the full extract."""
    return change_set(spark, source_dir).where(F.col("change_type") == "delete").select(
        "run_ts", "supplier_key", "supplier_id", "scd_id", "valid_from", "valid_to"
    )


def history_as_of(spark: SparkSession, source_dir: str, t: dt.datetime = AS_OF) -> DataFrame:
    """Each supplier's version valid at ``t``."""
    return profile.as_of(_history(spark, source_dir), t).select(
        "supplier_id", "supplier_key", "supplier_name"
    )


def keys_without_open_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suppliers that no longer exist, with their last version."""
    return profile.ended_keys(_history(spark, source_dir), "supplier_id", "supplier_key")


def history_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Absences between two versions of the same supplier."""
    return profile.gaps(_history(spark, source_dir), "supplier_id")


def version_count_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of suppliers having each number of versions."""
    return profile.version_counts(_history(spark, source_dir), "supplier_id")


# ------------------------------------------------------------- dimension
def _dims(spark, source_dir) -> DimensionStore:
    return build_supplier_dimension(spark, source_dir)


def supplier_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The supplier dimension after the last accepted run, refreshed run by run."""
    return _dims(spark, source_dir).version().select(*DIM_COLUMNS)


def dimension_high_water_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The refresh bookmark of the dimension as it stood after the base run."""
    base = _dims(spark, source_dir).version(REFRESH_BASE_RUN)
    return base.agg(dim_ops.high_water_mark(base, SUPPLIER).alias("high_water_mark"))


def dimension_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final-history versions a refresh of the base dimension must load."""
    base = _dims(spark, source_dir).version(REFRESH_BASE_RUN)
    mark = dim_ops.mark_of(base, SUPPLIER)
    history = build_supplier(spark, source_dir).store.history()
    return dim_ops.delta_rows(history, SUPPLIER, mark).select(*DIM_COLUMNS)


def dimension_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The base dimension refreshed once with the final history's delta."""
    base = _dims(spark, source_dir).version(REFRESH_BASE_RUN)
    delta = dimension_delta(spark, source_dir)
    refreshed = dim_ops.upsert(base.select(*DIM_COLUMNS), delta, SUPPLIER).select(*DIM_COLUMNS)
    path = f"{new_workspace(spark, 'supplier-dimension-upsert')}/dimension"
    refreshed.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dimension_current_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current supplier rows of the final dimension, without the unknown member."""
    return dim_ops.current_rows(supplier_dimension(spark, source_dir), SUPPLIER).select(
        "supplier_key", "supplier_id", "supplier_name", "valid_from"
    )


# ------------------------------------------------------------- checks
def source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the latest extract run, with the declared schema, as stored."""
    return latest_run(supplier_extract(spark, source_dir))


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier keys repeated within one run, with their row counts."""
    return check_unique(supplier_extract(spark, source_dir), "supplier_id", within=["run_ts"])


def check_not_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier extract rows whose key is NULL."""
    return check_not_null(supplier_extract(spark, source_dir), "supplier_id")


# ------------------------------------------------------- reference SQL
# Reference SQL (DuckDB dialect, views named after the source tables). The
# unknown member is stamped with the first accepted run, so without one there
# is no dimension at all. The supplier history is derived in one pass, independently of the run-by-run
# merge: accepted runs are numbered, a version starts where a key appears after
# an absence or its fingerprint differs from the previous run, and ends at the
# run after its last run. DuckDB's upper() keeps 'ß', so it is replaced first.
_SUPPLIER_HISTORY_CTE = """
runs AS (
  SELECT run_ts, count(*) - count(supplier_id) AS null_keys,
         count(supplier_id) - count(DISTINCT supplier_id) AS repeats
  FROM supplier_extract GROUP BY run_ts
), acc AS (
  SELECT run_ts, row_number() OVER (ORDER BY run_ts) AS r
  FROM runs WHERE null_keys = 0 AND repeats = 0
), staged AS (
  SELECT e.supplier_id, e.supplier_name, a.r,
         md5(length(CAST(e.supplier_id AS VARCHAR)) || ':' || CAST(e.supplier_id AS VARCHAR) || '|' ||
             CASE WHEN e.supplier_name IS NULL THEN '~'
                  ELSE length(e.supplier_name) || ':' || e.supplier_name END) AS row_hash
  FROM supplier_extract e JOIN acc a USING (run_ts)
), marked AS (
  SELECT *, CASE WHEN lag(r) OVER w = r - 1 AND lag(row_hash) OVER w = row_hash
                 THEN 0 ELSE 1 END AS is_start
  FROM staged WINDOW w AS (PARTITION BY supplier_id ORDER BY r)
), grouped AS (
  SELECT *, sum(is_start) OVER (PARTITION BY supplier_id ORDER BY r) AS g FROM marked
), versions AS (
  SELECT supplier_id, min(r) AS r0, max(r) AS r1,
         arg_min(supplier_name, r) AS supplier_name, arg_min(row_hash, r) AS row_hash
  FROM grouped GROUP BY supplier_id, g
), history AS (
  SELECT row_number() OVER (ORDER BY a0.run_ts, v.supplier_id) AS supplier_key,
         v.supplier_id,
         upper(replace(v.supplier_name, 'ß', 'SS')) AS supplier_name,
         v.row_hash,
         md5(CAST(v.supplier_id AS VARCHAR) || '|' || strftime(a0.run_ts, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
         a0.run_ts AS updated_at, a0.run_ts AS valid_from, a1.run_ts AS valid_to,
         CASE WHEN a1.run_ts IS NULL THEN 'Y' ELSE 'N' END AS current_flag
  FROM versions v JOIN acc a0 ON a0.r = v.r0 LEFT JOIN acc a1 ON a1.r = v.r1 + 1
)"""

SUPPLIER_HISTORY_SQL = "WITH" + _SUPPLIER_HISTORY_CTE + "\nSELECT * FROM history"

SUPPLIER_INITIAL_LOAD_SQL = "WITH" + _SUPPLIER_HISTORY_CTE + """
SELECT row_number() OVER (ORDER BY supplier_id) AS supplier_key, supplier_id, supplier_name, row_hash,
       scd_id, updated_at, valid_from, NULL::TIMESTAMP AS valid_to, 'Y' AS current_flag
FROM history WHERE valid_from = (SELECT run_ts FROM acc WHERE r = 1)"""

# Change sets follow from the history: versions starting at T are inserts;
# versions ending at T are updates when the key starts a new version at T,
# deletes otherwise.
_SUPPLIER_CHANGES_CTE = _SUPPLIER_HISTORY_CTE + """, changes AS (
  SELECT valid_from AS run_ts, 'insert' AS change_type, supplier_key, supplier_id, supplier_name, row_hash,
         scd_id, updated_at, valid_from, NULL::TIMESTAMP AS valid_to, 'Y' AS current_flag
  FROM history
  UNION ALL
  SELECT o.valid_to, CASE WHEN n.supplier_id IS NULL THEN 'delete' ELSE 'update' END, o.supplier_key,
         o.supplier_id, n.supplier_name, n.row_hash, o.scd_id, o.valid_to, o.valid_from, o.valid_to, 'N'
  FROM history o LEFT JOIN history n ON n.supplier_id = o.supplier_id AND n.valid_from = o.valid_to
  WHERE o.valid_to IS NOT NULL
)"""

SUPPLIER_CHANGE_SET_SQL = "WITH" + _SUPPLIER_CHANGES_CTE + "\nSELECT * FROM changes"
SUPPLIER_DETECT_INSERTS_SQL = "WITH" + _SUPPLIER_CHANGES_CTE + """
SELECT run_ts, supplier_id, supplier_name, row_hash FROM changes WHERE change_type = 'insert'"""
SUPPLIER_DETECT_UPDATES_SQL = "WITH" + _SUPPLIER_CHANGES_CTE + """
SELECT run_ts, supplier_key, supplier_id, supplier_name, row_hash, scd_id, valid_from, valid_to
FROM changes WHERE change_type = 'update'"""
SUPPLIER_DETECT_DELETES_SQL = "WITH" + _SUPPLIER_CHANGES_CTE + """
SELECT run_ts, supplier_key, supplier_id, scd_id, valid_from, valid_to FROM changes WHERE change_type = 'delete'"""

# Partial extracts: absences are ignored, so a version starts where the
# fingerprint differs from the key's previous appearance.
SUPPLIER_CHANGE_SET_NO_DELETES_SQL = """
WITH runs AS (
  SELECT run_ts, count(*) - count(supplier_id) AS null_keys,
         count(supplier_id) - count(DISTINCT supplier_id) AS repeats
  FROM supplier_extract GROUP BY run_ts
), acc AS (
  SELECT run_ts FROM runs WHERE null_keys = 0 AND repeats = 0
), staged AS (
  SELECT e.supplier_id, e.supplier_name, e.run_ts,
         md5(length(CAST(e.supplier_id AS VARCHAR)) || ':' || CAST(e.supplier_id AS VARCHAR) || '|' ||
             CASE WHEN e.supplier_name IS NULL THEN '~'
                  ELSE length(e.supplier_name) || ':' || e.supplier_name END) AS row_hash
  FROM supplier_extract e JOIN acc USING (run_ts)
), starts AS (
  SELECT * FROM (
    SELECT *, lag(row_hash) OVER (PARTITION BY supplier_id ORDER BY run_ts) AS prev_hash FROM staged
  ) WHERE prev_hash IS NULL OR prev_hash <> row_hash
), history AS (
  SELECT row_number() OVER (ORDER BY run_ts, supplier_id) AS supplier_key, supplier_id,
         upper(replace(supplier_name, 'ß', 'SS')) AS supplier_name, row_hash,
         md5(CAST(supplier_id AS VARCHAR) || '|' || strftime(run_ts, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
         run_ts AS valid_from, lead(run_ts) OVER (PARTITION BY supplier_id ORDER BY run_ts) AS valid_to
  FROM starts
)
SELECT valid_from AS run_ts, 'insert' AS change_type, supplier_key, supplier_id, supplier_name, row_hash, scd_id,
       valid_from AS updated_at, valid_from, NULL::TIMESTAMP AS valid_to, 'Y' AS current_flag
FROM history
UNION ALL
SELECT o.valid_to, 'update', o.supplier_key, o.supplier_id, n.supplier_name, n.row_hash, o.scd_id, o.valid_to,
       o.valid_from, o.valid_to, 'N'
FROM history o JOIN history n ON n.supplier_id = o.supplier_id AND n.valid_from = o.valid_to"""

SUPPLIER_AS_OF_SQL = "WITH" + _SUPPLIER_HISTORY_CTE + """
SELECT supplier_id, supplier_key, supplier_name FROM history
WHERE valid_from <= TIMESTAMP '2024-02-01 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2024-02-01 00:00:00' < valid_to)"""

SUPPLIER_ENDED_KEYS_SQL = "WITH" + _SUPPLIER_HISTORY_CTE + """
SELECT supplier_id, arg_max(supplier_key, valid_from) AS last_key, arg_max(valid_to, valid_from) AS closed_at
FROM history GROUP BY supplier_id HAVING count(*) = count(valid_to)"""

SUPPLIER_GAPS_SQL = "WITH" + _SUPPLIER_HISTORY_CTE + """
SELECT supplier_id, gap_start, valid_from AS gap_end FROM (
  SELECT supplier_id, valid_from, lag(valid_to) OVER (PARTITION BY supplier_id ORDER BY valid_from) AS gap_start
  FROM history) WHERE gap_start < valid_from"""

SUPPLIER_VERSION_COUNTS_SQL = "WITH" + _SUPPLIER_HISTORY_CTE + """
SELECT versions, count(*) AS suppliers FROM (
  SELECT supplier_id, count(*) AS versions FROM history GROUP BY supplier_id) GROUP BY versions"""

_SUPPLIER_DIM_CTE = _SUPPLIER_HISTORY_CTE + """, dim_rows AS (
  SELECT supplier_key, supplier_id, supplier_name, updated_at, valid_from,
         coalesce(valid_to - INTERVAL 1 MILLISECOND, TIMESTAMP '9999-12-31 23:59:59.999') AS valid_to, current_flag
  FROM history
), base_history AS (
  SELECT supplier_key, supplier_id, supplier_name, updated_at, valid_from,
         CASE WHEN valid_to <= TIMESTAMP '2024-01-22 00:00:00' THEN valid_to END AS valid_to
  FROM history WHERE valid_from <= TIMESTAMP '2024-01-22 00:00:00'
), base_dim AS (
  SELECT supplier_key, supplier_id, supplier_name, updated_at, valid_from,
         coalesce(valid_to - INTERVAL 1 MILLISECOND, TIMESTAMP '9999-12-31 23:59:59.999') AS valid_to,
         CASE WHEN valid_to IS NULL THEN 'Y' ELSE 'N' END AS current_flag
  FROM base_history
  UNION ALL
  SELECT 0, 0, 'N/A', run_ts, run_ts, TIMESTAMP '9999-12-31 23:59:59.999', 'Y'
  FROM acc WHERE r = 1 AND run_ts <= TIMESTAMP '2024-01-22 00:00:00'
), mark AS (
  SELECT max(coalesce(nullif(valid_to, TIMESTAMP '9999-12-31 23:59:59.999'), valid_from)) AS m
  FROM base_dim WHERE supplier_key <> 0
), delta AS (
  SELECT d.* FROM dim_rows d JOIN history h USING (supplier_key), mark
  WHERE coalesce(h.valid_to, h.valid_from) > mark.m
)"""

SUPPLIER_DIMENSION_SQL = "WITH" + _SUPPLIER_DIM_CTE + """
SELECT * FROM dim_rows
UNION ALL
SELECT 0, 0, 'N/A', run_ts, run_ts, TIMESTAMP '9999-12-31 23:59:59.999', 'Y' FROM acc WHERE r = 1"""
SUPPLIER_HIGH_WATER_MARK_SQL = "WITH" + _SUPPLIER_DIM_CTE + "\nSELECT m AS high_water_mark FROM mark"
SUPPLIER_DIMENSION_DELTA_SQL = "WITH" + _SUPPLIER_DIM_CTE + "\nSELECT * FROM delta"
SUPPLIER_DIMENSION_UPSERT_SQL = "WITH" + _SUPPLIER_DIM_CTE + """
SELECT * FROM base_dim WHERE supplier_key NOT IN (SELECT supplier_key FROM delta)
UNION ALL SELECT * FROM delta"""
SUPPLIER_CURRENT_ROWS_SQL = "WITH" + _SUPPLIER_DIM_CTE + """
SELECT supplier_key, supplier_id, supplier_name, valid_from FROM dim_rows WHERE current_flag = 'Y'"""

SUPPLIER_SOURCE_SCAN_SQL = """
SELECT supplier_id, supplier_name, run_ts FROM supplier_extract
WHERE run_ts = (SELECT max(run_ts) FROM supplier_extract)"""
SUPPLIER_CHECK_UNIQUE_SQL = """
SELECT run_ts, supplier_id, count(*) AS row_count FROM supplier_extract
WHERE supplier_id IS NOT NULL GROUP BY run_ts, supplier_id HAVING count(*) > 1"""
SUPPLIER_CHECK_NOT_NULL_SQL = """
SELECT supplier_id, supplier_name, run_ts FROM supplier_extract WHERE supplier_id IS NULL"""
