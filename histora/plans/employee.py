"""Employee history from weekly full extracts, from the imported history, and by
the source's own change times.

``employee_extract`` holds every weekly run (``employee_id``, first and last
name, an untracked ``department``, the source's ``updated_at`` and
``run_ts``). ``employee_history`` is the history imported from the previous
system. Each function takes the folder holding the source tables and returns
a DataFrame; histories are built in the shared folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histora.functions.fingerprint import row_hash32
from histora.functions.numbering import dense_number, max_key
from histora.operators import dimension as dim_ops
from histora.operators.checks import check_primary_key, history_violations
from histora.operators.compare_runs import consecutive_pairs, differs
from histora.operators.stage import normalize, stage
from histora.plans.builds import built, table_path
from histora.plans.dimension_job import DimensionStore
from histora.plans.migration import imported_types, seed_from_import
from histora.plans.snapshot import run_snapshot, staged_types
from histora.plans.store import HistoryStore, history_schema
from histora.session import new_workspace
from histora.sources.extracts import accepted_runs, first_accepted, latest_run, run_rows
from histora.sources.tables import EMPLOYEE_EXTRACT, EMPLOYEE_HISTORY, read_declared
from histora.spec import ScdSpec

NAMES = ("employee_first_name", "employee_last_name")
EMPLOYEE = ScdSpec(key=("employee_id",), tracked=NAMES, surrogate_key="employee_key", upper=NAMES)
EMPLOYEE_BY_TIME = ScdSpec(
    key=("employee_id",), tracked=NAMES, surrogate_key="employee_key", upper=NAMES,
    effective_time="updated_at",
)
EMPLOYEE_IMPORTED = ScdSpec(
    key=("employee_id",), tracked=NAMES, surrogate_key="employee_key", upper=NAMES, compare="values",
)

# Start of the unknown member of dimensions built from the imported history.
IMPORT_BUILT_AT = dt.datetime(2024, 1, 1)
# Overrides shown by the unknown-member example (names matched ignoring case).
UNKNOWN_OVERRIDES = {"Employee_First_Name": "UNKNOWN", "EMPLOYEE_LAST_NAME": "NOT KNOWN"}

HISTORY_COLUMNS = [
    "employee_key", "employee_id", "employee_first_name", "employee_last_name",
    "row_hash", "scd_id", "updated_at", "valid_from", "valid_to", "current_flag",
]
IMPORTED_COLUMNS = [
    "employee_key", "employee_id", "employee_first_name", "employee_last_name",
    "updated_at", "valid_from", "valid_to", "current_flag",
]
DIM_COLUMNS = IMPORTED_COLUMNS


def employee_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_declared(spark, table_path(source_dir, "employee_extract"), EMPLOYEE_EXTRACT)


def imported_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_declared(spark, table_path(source_dir, "employee_history"), EMPLOYEE_HISTORY)


def _first_accepted(extract: DataFrame):
    return first_accepted(extract, EMPLOYEE.key)


# ------------------------------------------------------------ staging
def _current(spark, source_dir) -> DataFrame:
    return latest_run(employee_extract(spark, source_dir))


def stage_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest run: the key and both names upper-cased (never trimmed)."""
    return normalize(_current(spark, source_dir), "employee_id", NAMES)


def stage_row_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest run: the fingerprint of the key and the raw names."""
    return stage(_current(spark, source_dir), EMPLOYEE).select("employee_id", "row_hash")


def stage_row_hash_parity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest run: Spark's 32-bit ``hash`` of the key and raw names, for parity
    with histories fingerprinted that way."""
    return _current(spark, source_dir).select(
        "employee_id", row_hash32("employee_id", *NAMES).alias("row_hash")
    )


def version_stamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows of the first accepted run stamped as new open versions."""
    from histora.operators.changes import open_versions_after, classify

    extract = employee_extract(spark, source_dir)
    first = _first_accepted(extract)
    run = run_rows(extract, first) if first is not None else extract.limit(0)
    staged = stage(run, EMPLOYEE)
    spec = ScdSpec(key=EMPLOYEE.key, tracked=NAMES, upper=NAMES)
    empty = spark.createDataFrame([], history_schema(spec, staged_types(extract, spec)))
    stamped = open_versions_after(classify(staged, empty, spec, first or dt.datetime.min), spec)
    return stamped.select(*HISTORY_COLUMNS[1:])


def surrogate_key_initial(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense keys 1..n in employee_id order for the first accepted run."""
    extract = employee_extract(spark, source_dir)
    first = _first_accepted(extract)
    run = run_rows(extract, first) if first is not None else extract.limit(0)
    return dense_number(run.select("employee_id"), ["employee_id"], "employee_key")


# ------------------------------------------------------------ histories
class EmployeeBuild:
    def __init__(self, store: HistoryStore):
        self.store = store


def build_employee(spark: SparkSession, source_dir: str, fresh: bool = False) -> EmployeeBuild:
    """History tracking both names after every accepted run."""

    def make(root):
        extract = employee_extract(spark, source_dir)
        store = HistoryStore(spark, f"{root}/history", EMPLOYEE, staged_types(extract, EMPLOYEE), source="employee")
        run_snapshot(spark, extract, EMPLOYEE, "", store=store)
        return EmployeeBuild(store)

    return built(spark, "employee", [table_path(source_dir, "employee_extract")], make, fresh, EMPLOYEE)


def build_employee_dimension(spark: SparkSession, source_dir: str, fresh: bool = False) -> DimensionStore:
    """The employee dimension, refreshed after every accepted run of the history."""

    def make(root):
        store = build_employee(spark, source_dir, fresh=fresh).store
        dims = DimensionStore(spark, root, EMPLOYEE, history=store.history)
        return dims.follow(store)

    return built(spark, "employee_dimension", [table_path(source_dir, "employee_extract")], make, fresh, EMPLOYEE)


def employee_history_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee history rebuilt from every accepted run in one pass; equal to
    the history kept run by run."""
    from histora.operators.backfill import history_from_extracts

    extract = employee_extract(spark, source_dir)
    runs = accepted_runs(extract, EMPLOYEE.key)
    return history_from_extracts(extract, EMPLOYEE, runs).select(*HISTORY_COLUMNS)


def employee_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every employee version after all accepted weekly runs."""
    return build_employee(spark, source_dir).store.history().select(*HISTORY_COLUMNS)


def employee_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The employee dimension after the last accepted run, refreshed run by run."""
    return build_employee_dimension(spark, source_dir).version().select(*DIM_COLUMNS)


def build_by_time(spark: SparkSession, source_dir: str, fresh: bool = False) -> HistoryStore:
    """History whose versions start at the source's ``updated_at``."""

    def make(root):
        extract = employee_extract(spark, source_dir)
        return run_snapshot(spark, extract, EMPLOYEE_BY_TIME, root)

    return built(spark, "employee_by_time", [table_path(source_dir, "employee_extract")], make, fresh, EMPLOYEE_BY_TIME)


def employee_snapshot_by_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_by_time(spark, source_dir).history().select(*HISTORY_COLUMNS)


def changed_by_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run after the first, keys whose ``updated_at`` moved past their open version's start."""
    return (
        build_by_time(spark, source_dir)
        .change_sets()
        .where(F.col("change_type") == "update")
        .select(
            "run_ts",
            "employee_id",
            F.col("valid_from").alias("old_valid_from"),
            F.col("valid_to").alias("new_valid_from"),
        )
    )


def employee_snapshot_add_tracked_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """History where ``department`` becomes tracked from the first run that has values."""

    def make(root):
        extract = employee_extract(spark, source_dir)
        first_with = (
            extract.where(F.col("department").isNotNull())
            .agg(F.min("run_ts").alias("m"))
            .first()["m"]
        )
        wider = EMPLOYEE.with_tracked(NAMES + ("department",))

        def spec_for_run(run_ts):
            return wider if first_with is not None and run_ts >= first_with else EMPLOYEE

        return run_snapshot(
            spark, extract, EMPLOYEE, root,
            spec_for_run=spec_for_run,
        )

    store = built(spark, "employee_department", [table_path(source_dir, "employee_extract")], make, settings=EMPLOYEE)
    history = store.history()
    if "department" not in history.columns:
        history = history.withColumn("department", F.lit(None).cast("string"))
    return history.select(*HISTORY_COLUMNS, "department")


# --------------------------------------------------- run-to-run changes
def _pairs(spark, source_dir, cols):
    extract = employee_extract(spark, source_dir)
    runs = accepted_runs(extract, EMPLOYEE.key)
    return consecutive_pairs(extract, runs, EMPLOYEE.key, cols)


def changed_listed_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys whose raw names differ from the previous accepted run."""
    return _pairs(spark, source_dir, NAMES).where(differs(NAMES)).select("run_ts", "employee_id")


def changed_all_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys whose row differs in any column (``run_ts`` aside) from the previous accepted run."""
    cols = NAMES + ("department", "updated_at")
    return _pairs(spark, source_dir, cols).where(differs(cols)).select("run_ts", "employee_id")


def hash_change_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name changes between consecutive accepted runs that Spark's 32-bit ``hash``
    would have missed: the fingerprints differ but the 32-bit hashes are equal
    (moving a value between NULL and another field, or a true collision)."""
    pairs = _pairs(spark, source_dir, NAMES)
    new32 = row_hash32("employee_id", *["new_" + c for c in NAMES])
    old32 = row_hash32("employee_id", *["old_" + c for c in NAMES])
    return pairs.where(differs(NAMES) & (new32 == old32)).select(
        "run_ts",
        "employee_id",
        *["old_" + c for c in NAMES],
        *["new_" + c for c in NAMES],
        new32.alias("hash32"),
    )


# ------------------------------------------------------ imported history
def distinct_imported(spark, source_dir) -> DataFrame:
    return imported_history(spark, source_dir).distinct()


def surrogate_key_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest surrogate key ever used in the imported history (0 if empty)."""
    hist = imported_history(spark, source_dir)
    return hist.agg(F.coalesce(F.max("employee_key"), F.lit(0)).cast("long").alias("max_key"))


def check_primary_key_imported(spark: SparkSession, source_dir: str) -> DataFrame:
    """Imported surrogate keys that are NULL or repeated, with row counts."""
    return check_primary_key(imported_history(spark, source_dir), "employee_key")


def history_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Broken version chains in the imported history."""
    return history_violations(imported_history(spark, source_dir), "employee_id", "employee_key")


def history_open_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct imported versions whose end is NULL, whatever their flag."""
    return distinct_imported(spark, source_dir).where(F.col("valid_to").isNull())


def current_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Imported versions with the flag recomputed from the end."""
    from histora.functions.timestamps import flag_from_end

    return distinct_imported(spark, source_dir).select(
        "employee_key", "employee_id", "valid_from", "valid_to",
        flag_from_end("valid_to").alias("current_flag"),
    )


def dimension_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Imported versions projected onto the dimension's business columns."""
    return dim_ops.business_columns(distinct_imported(spark, source_dir), EMPLOYEE)


def dimension_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Imported versions with inclusive ends and the far-future sentinel."""
    hist = distinct_imported(spark, source_dir)
    return hist.select("employee_key", *dim_ops.validity_columns(hist, EMPLOYEE))


def dimension_full_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee dimension built in full from the imported history, written and
    its surrogate key checked."""
    dims = DimensionStore(spark, new_workspace(spark, "employee-full-build"), EMPLOYEE, built_at=IMPORT_BUILT_AT)
    dims.refresh(distinct_imported(spark, source_dir), IMPORT_BUILT_AT)
    return dims.version().select(*DIM_COLUMNS)


def unknown_member(spark: SparkSession, source_dir: str, overrides: dict | None = None) -> DataFrame:
    """The unknown-member row typed by the imported history's dimension."""
    rows = dim_ops.dimension_rows(imported_history(spark, source_dir), EMPLOYEE)
    return dim_ops.unknown_member(rows.schema, spark, EMPLOYEE, IMPORT_BUILT_AT, overrides).select(
        *DIM_COLUMNS
    )


def unknown_member_overrides(spark: SparkSession, source_dir: str) -> DataFrame:
    return unknown_member(spark, source_dir, UNKNOWN_OVERRIDES)


# ------------------------------------------------------------ migration
class ReservedKey(ValueError):
    """A history row uses surrogate key 0, which belongs to the unknown member."""


def continue_imported(spark: SparkSession, source_dir: str, root: str) -> HistoryStore:
    """Keep the imported history, continued by every accepted weekly run, under ``root``."""
    extract = employee_extract(spark, source_dir)
    imported = imported_history(spark, source_dir)
    store = HistoryStore(spark, f"{root}/history", EMPLOYEE_IMPORTED, imported_types(imported, EMPLOYEE_IMPORTED))
    seed_from_import(spark, store, imported)
    return run_snapshot(spark, extract, EMPLOYEE_IMPORTED, "", store=store)


def build_migration(spark: SparkSession, source_dir: str, fresh: bool = False) -> HistoryStore:
    """Imported history continued by every accepted weekly run."""
    inputs = [table_path(source_dir, "employee_extract"), table_path(source_dir, "employee_history")]
    return built(
        spark, "employee_migration", inputs, lambda root: continue_imported(spark, source_dir, root), fresh, EMPLOYEE_IMPORTED
    )


def dimension_of_imported(spark: SparkSession, store: HistoryStore, root: str) -> DimensionStore:
    """Publish the continued history: the unknown member is stamped with its first accepted run."""
    if store.history().where(F.col("employee_key") == dim_ops.UNKNOWN_KEY).limit(1).count():
        raise ReservedKey("a history version uses surrogate key 0")
    runs = store.applied_runs()
    return DimensionStore(spark, root, EMPLOYEE_IMPORTED, built_at=runs[0] if runs else None, history=store.history)


def build_migration_dimension(spark: SparkSession, source_dir: str, fresh: bool = False) -> DimensionStore:
    """Dimension over the continued history: full build at the first accepted
    run (the unknown member stamped with it), incremental afterwards."""

    def make(root):
        store = build_migration(spark, source_dir, fresh=fresh)
        return dimension_of_imported(spark, store, root).follow(store)

    inputs = [table_path(source_dir, "employee_extract"), table_path(source_dir, "employee_history")]
    return built(spark, "employee_migration_dimension", inputs, make, fresh, EMPLOYEE_IMPORTED)


def employee_history_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Imported history continued with every accepted weekly run."""
    return build_migration(spark, source_dir).history().select(*IMPORTED_COLUMNS)


def history_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Imported history after applying only the first accepted run."""
    store = build_migration(spark, source_dir)
    runs = store.applied_runs()
    return store.history(upto=runs[0] if runs else None).select(*IMPORTED_COLUMNS)


def surrogate_key_continue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys of the first accepted run's new versions, after the imported maximum."""
    store = build_migration(spark, source_dir)
    runs = store.applied_runs()
    first = runs[0] if runs else dt.datetime.min
    return (
        store.change_sets(upto=first)
        .where(F.col("change_type") == "insert")
        .select("employee_id", "employee_key")
    )


def employee_dimension_from_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee dimension over the continued imported history."""
    return build_migration_dimension(spark, source_dir).version().select(*DIM_COLUMNS)


# ------------------------------------------------------- reference SQL
# Reference SQL (DuckDB dialect, views named after the source tables),
# derived in one pass and independent of the run-by-run merge. DuckDB's
# upper() keeps 'ß', so it is replaced first.
def _enc(col: str) -> str:
    return f"CASE WHEN {col} IS NULL THEN '~' ELSE length({col}) || ':' || {col} END"


def _up(col: str) -> str:
    return f"upper(replace({col}, 'ß', 'SS'))"


_EMP_HASH = (
    "md5(length(CAST(e.employee_id AS VARCHAR)) || ':' || CAST(e.employee_id AS VARCHAR) || '|' || "
    + _enc("e.employee_first_name") + " || '|' || " + _enc("e.employee_last_name") + ")"
)
_EMP_HASH4 = _EMP_HASH[:-1] + " || '|' || " + _enc("e.department") + ")"
_SCD_ID = "md5(CAST({id} AS VARCHAR) || '|' || strftime({ts}, '%Y-%m-%d %H:%M:%S.%f'))"

_EMP_ACC_CTE = """
e_runs AS (
  SELECT run_ts, count(*) - count(employee_id) AS null_keys,
         count(employee_id) - count(DISTINCT employee_id) AS repeats
  FROM employee_extract GROUP BY run_ts
), e_acc AS (
  SELECT run_ts, row_number() OVER (ORDER BY run_ts) AS r
  FROM e_runs WHERE null_keys = 0 AND repeats = 0
)"""

_EMP_HISTORY_CTE = _EMP_ACC_CTE + """, e_staged AS (
  SELECT e.employee_id, e.employee_first_name, e.employee_last_name, a.r, """ + _EMP_HASH + """ AS row_hash
  FROM employee_extract e JOIN e_acc a USING (run_ts)
), e_marked AS (
  SELECT *, CASE WHEN lag(r) OVER w = r - 1 AND lag(row_hash) OVER w = row_hash THEN 0 ELSE 1 END AS is_start
  FROM e_staged WINDOW w AS (PARTITION BY employee_id ORDER BY r)
), e_grouped AS (
  SELECT *, sum(is_start) OVER (PARTITION BY employee_id ORDER BY r) AS g FROM e_marked
), e_versions AS (
  SELECT employee_id, min(r) AS r0, max(r) AS r1, arg_min(employee_first_name, r) AS f,
         arg_min(employee_last_name, r) AS l, arg_min(row_hash, r) AS row_hash
  FROM e_grouped GROUP BY employee_id, g
), e_history AS (
  SELECT row_number() OVER (ORDER BY a0.run_ts, v.employee_id) AS employee_key, v.employee_id,
         """ + _up("v.f") + """ AS employee_first_name, """ + _up("v.l") + """ AS employee_last_name,
         v.row_hash, """ + _SCD_ID.format(id="v.employee_id", ts="a0.run_ts") + """ AS scd_id,
         a0.run_ts AS updated_at, a0.run_ts AS valid_from, a1.run_ts AS valid_to,
         CASE WHEN a1.run_ts IS NULL THEN 'Y' ELSE 'N' END AS current_flag
  FROM e_versions v JOIN e_acc a0 ON a0.r = v.r0 LEFT JOIN e_acc a1 ON a1.r = v.r1 + 1
)"""

_UNKNOWN_EMPLOYEE = """
SELECT 0, 0, 'N/A', 'N/A', TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-01-01 00:00:00',
       TIMESTAMP '9999-12-31 23:59:59.999', 'Y'"""
_INCLUSIVE_END = "coalesce(valid_to - INTERVAL 1 MILLISECOND, TIMESTAMP '9999-12-31 23:59:59.999')"

EMPLOYEE_HISTORY_SQL = "WITH" + _EMP_HISTORY_CTE + "\nSELECT * FROM e_history"
EMPLOYEE_DIMENSION_SQL = "WITH" + _EMP_HISTORY_CTE + """
SELECT employee_key, employee_id, employee_first_name, employee_last_name, updated_at, valid_from,
       """ + _INCLUSIVE_END + """ AS valid_to, current_flag FROM e_history
UNION ALL
SELECT 0, 0, 'N/A', 'N/A', run_ts, run_ts, TIMESTAMP '9999-12-31 23:59:59.999', 'Y' FROM e_acc WHERE r = 1"""

_LATEST_RUN = "(SELECT * FROM employee_extract WHERE run_ts = (SELECT max(run_ts) FROM employee_extract)) e"
EMPLOYEE_STAGE_NORMALIZE_SQL = (
    "SELECT employee_id, " + _up("employee_first_name") + " AS employee_first_name, "
    + _up("employee_last_name") + " AS employee_last_name FROM " + _LATEST_RUN
)
EMPLOYEE_STAGE_ROW_HASH_SQL = "SELECT employee_id, " + _EMP_HASH + " AS row_hash FROM " + _LATEST_RUN
EMPLOYEE_VERSION_STAMP_SQL = "WITH" + _EMP_ACC_CTE + """
SELECT e.employee_id, """ + _up("e.employee_first_name") + """ AS employee_first_name,
       """ + _up("e.employee_last_name") + """ AS employee_last_name, """ + _EMP_HASH + """ AS row_hash,
       """ + _SCD_ID.format(id="e.employee_id", ts="e.run_ts") + """ AS scd_id, e.run_ts AS updated_at,
       e.run_ts AS valid_from, NULL::TIMESTAMP AS valid_to, 'Y' AS current_flag
FROM employee_extract e JOIN e_acc a USING (run_ts) WHERE a.r = 1"""
EMPLOYEE_SURROGATE_KEY_INITIAL_SQL = "WITH" + _EMP_ACC_CTE + """
SELECT employee_id, row_number() OVER (ORDER BY employee_id) AS employee_key
FROM employee_extract e JOIN e_acc a USING (run_ts) WHERE a.r = 1"""

_EMP_PAIRS = "WITH" + _EMP_ACC_CTE + """, pairs AS (
  SELECT n.run_ts, n.employee_id,
         n.employee_first_name AS nf, o.employee_first_name AS of_, n.employee_last_name AS nl,
         o.employee_last_name AS ol, n.department AS nd, o.department AS od, n.updated_at AS nu, o.updated_at AS ou
  FROM employee_extract n JOIN e_acc an ON an.run_ts = n.run_ts
  JOIN e_acc ao ON ao.r = an.r - 1
  JOIN employee_extract o ON o.run_ts = ao.run_ts AND o.employee_id = n.employee_id
)"""
EMPLOYEE_CHANGED_LISTED_SQL = _EMP_PAIRS + """
SELECT run_ts, employee_id FROM pairs WHERE nf IS DISTINCT FROM of_ OR nl IS DISTINCT FROM ol"""
EMPLOYEE_CHANGED_ALL_SQL = _EMP_PAIRS + """
SELECT run_ts, employee_id FROM pairs
WHERE nf IS DISTINCT FROM of_ OR nl IS DISTINCT FROM ol OR nd IS DISTINCT FROM od OR nu IS DISTINCT FROM ou"""

# Timestamp mode: within a streak of consecutive accepted runs, a version starts
# at the streak's first row (at updated_at, else the run time) and wherever
# updated_at passes the running maximum of the streak's earlier starts.
_EMP_BY_TIME_CTE = _EMP_ACC_CTE + """, t_staged AS (
  SELECT e.employee_id, e.employee_first_name, e.employee_last_name, e.updated_at AS eff, a.r, a.run_ts,
         """ + _EMP_HASH + """ AS row_hash, a.r - row_number() OVER (PARTITION BY e.employee_id ORDER BY a.r) AS streak
  FROM employee_extract e JOIN e_acc a USING (run_ts)
), t_numbered AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id, streak ORDER BY r) AS k,
         max(r) OVER (PARTITION BY employee_id, streak) AS last_r FROM t_staged
), t_valued AS (
  SELECT *, CASE WHEN k = 1 THEN coalesce(eff, run_ts) ELSE eff END AS v FROM t_numbered
), t_marked AS (
  SELECT *, max(v) OVER (PARTITION BY employee_id, streak ORDER BY r
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM t_valued
), t_starts AS (
  SELECT * FROM t_marked WHERE k = 1 OR eff > prev_max
), t_history AS (
  SELECT row_number() OVER (ORDER BY s.run_ts, s.employee_id) AS employee_key, s.employee_id,
         """ + _up("s.employee_first_name") + """ AS employee_first_name,
         """ + _up("s.employee_last_name") + """ AS employee_last_name, s.row_hash,
         """ + _SCD_ID.format(id="s.employee_id", ts="s.v") + """ AS scd_id, s.v AS updated_at, s.v AS valid_from,
         coalesce(lead(s.v) OVER (PARTITION BY s.employee_id, s.streak ORDER BY s.r), a1.run_ts) AS valid_to,
         s.run_ts, s.k
  FROM t_starts s LEFT JOIN e_acc a1 ON a1.r = s.last_r + 1
)"""
EMPLOYEE_BY_TIMESTAMP_SQL = "WITH" + _EMP_BY_TIME_CTE + """
SELECT employee_key, employee_id, employee_first_name, employee_last_name, row_hash, scd_id, updated_at,
       valid_from, valid_to, CASE WHEN valid_to IS NULL THEN 'Y' ELSE 'N' END AS current_flag FROM t_history"""
EMPLOYEE_CHANGED_BY_TIMESTAMP_SQL = "WITH" + _EMP_BY_TIME_CTE + """
SELECT run_ts, employee_id, lag(valid_from) OVER (PARTITION BY employee_id ORDER BY employee_key) AS old_valid_from,
       valid_from AS new_valid_from
FROM t_history QUALIFY k > 1"""

# Tracked department: department is NULL before the run it becomes tracked,
# so comparing the raw (first, last, department) triple equals comparing
# fingerprints across the two generations.
EMPLOYEE_ADD_TRACKED_COLUMN_SQL = "WITH" + _EMP_ACC_CTE + """, d_from AS (
  SELECT min(run_ts) AS t FROM employee_extract WHERE department IS NOT NULL
), d_staged AS (
  SELECT e.employee_id, e.employee_first_name AS f, e.employee_last_name AS l, e.department AS d, a.r,
         CASE WHEN e.run_ts >= (SELECT t FROM d_from) THEN """ + _EMP_HASH4 + """ ELSE """ + _EMP_HASH + """ END AS row_hash
  FROM employee_extract e JOIN e_acc a USING (run_ts)
), d_marked AS (
  SELECT *, CASE WHEN lag(r) OVER w = r - 1 AND lag(f) OVER w IS NOT DISTINCT FROM f
                      AND lag(l) OVER w IS NOT DISTINCT FROM l AND lag(d) OVER w IS NOT DISTINCT FROM d
                 THEN 0 ELSE 1 END AS is_start
  FROM d_staged WINDOW w AS (PARTITION BY employee_id ORDER BY r)
), d_grouped AS (
  SELECT *, sum(is_start) OVER (PARTITION BY employee_id ORDER BY r) AS g FROM d_marked
), d_versions AS (
  SELECT employee_id, min(r) AS r0, max(r) AS r1, arg_min(f, r) AS f, arg_min(l, r) AS l, arg_min(d, r) AS d,
         arg_min(row_hash, r) AS row_hash
  FROM d_grouped GROUP BY employee_id, g
)
SELECT row_number() OVER (ORDER BY a0.run_ts, v.employee_id) AS employee_key, v.employee_id,
       """ + _up("v.f") + """ AS employee_first_name, """ + _up("v.l") + """ AS employee_last_name, v.row_hash,
       """ + _SCD_ID.format(id="v.employee_id", ts="a0.run_ts") + """ AS scd_id, a0.run_ts AS updated_at,
       a0.run_ts AS valid_from, a1.run_ts AS valid_to, CASE WHEN a1.run_ts IS NULL THEN 'Y' ELSE 'N' END AS current_flag,
       v.d AS department
FROM d_versions v JOIN e_acc a0 ON a0.r = v.r0 LEFT JOIN e_acc a1 ON a1.r = v.r1 + 1"""

# Imported history.
EMPLOYEE_SURROGATE_KEY_MAX_SQL = "SELECT coalesce(max(employee_key), 0) AS max_key FROM employee_history"
EMPLOYEE_CHECK_PRIMARY_KEY_SQL = """
SELECT employee_key, count(*) AS row_count FROM employee_history GROUP BY employee_key
HAVING employee_key IS NULL OR count(*) > 1"""
EMPLOYEE_INTEGRITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM employee_history),
w AS (
  SELECT *, count(*) FILTER (WHERE valid_to IS NULL) OVER (PARTITION BY employee_id) AS n_open,
         lead(valid_from) OVER (PARTITION BY employee_id ORDER BY valid_from, employee_key) AS next_from
  FROM d
)
SELECT DISTINCT employee_key, employee_id, violation FROM (
  SELECT employee_key, min(employee_id) AS employee_id, 'repeated_row' AS violation
  FROM employee_history GROUP BY employee_key HAVING count(*) > 1
  UNION ALL SELECT employee_key, employee_id, 'several_open' FROM w WHERE valid_to IS NULL AND n_open > 1
  UNION ALL SELECT employee_key, employee_id, 'overlap' FROM w WHERE valid_to > next_from
  UNION ALL SELECT employee_key, employee_id, 'inverted' FROM w WHERE valid_to < valid_from
  UNION ALL SELECT employee_key, employee_id, 'flag_mismatch' FROM w
    WHERE NOT coalesce(CASE WHEN valid_to IS NULL THEN current_flag = 'Y' ELSE current_flag = 'N' END, false)
)"""
EMPLOYEE_OPEN_ROWS_SQL = "SELECT DISTINCT * FROM employee_history WHERE valid_to IS NULL"
EMPLOYEE_CURRENT_FLAG_SQL = """
SELECT DISTINCT employee_key, employee_id, valid_from, valid_to,
       CASE WHEN valid_to IS NULL THEN 'Y' ELSE 'N' END AS current_flag FROM employee_history"""
EMPLOYEE_DIMENSION_COLUMNS_SQL = """
SELECT employee_key, employee_id, employee_first_name, employee_last_name
FROM (SELECT DISTINCT * FROM employee_history)"""
EMPLOYEE_DIMENSION_VALIDITY_SQL = """
SELECT employee_key, updated_at, valid_from, """ + _INCLUSIVE_END + """ AS valid_to, current_flag
FROM (SELECT DISTINCT * FROM employee_history)"""
EMPLOYEE_DIMENSION_FULL_BUILD_SQL = """
SELECT employee_key, employee_id, employee_first_name, employee_last_name, updated_at, valid_from,
       """ + _INCLUSIVE_END + """ AS valid_to, current_flag
FROM (SELECT DISTINCT * FROM employee_history)
UNION ALL""" + _UNKNOWN_EMPLOYEE
EMPLOYEE_UNKNOWN_MEMBER_SQL = _UNKNOWN_EMPLOYEE.strip().replace(
    "SELECT 0, 0, 'N/A', 'N/A',",
    "SELECT 0::BIGINT AS employee_key, 0::BIGINT AS employee_id, 'N/A' AS employee_first_name,"
    " 'N/A' AS employee_last_name,",
)
EMPLOYEE_UNKNOWN_MEMBER_OVERRIDES_SQL = EMPLOYEE_UNKNOWN_MEMBER_SQL.replace(
    "'N/A' AS employee_first_name, 'N/A' AS employee_last_name",
    "'UNKNOWN' AS employee_first_name, 'NOT KNOWN' AS employee_last_name",
)


def _migration_cte(last_run: int | None = None) -> str:
    """Imported history continued with accepted runs 1..last_run (all when None)."""
    upto = "" if last_run is None else f" WHERE r <= {int(last_run)}"
    return _EMP_ACC_CTE + """, m_acc AS (SELECT * FROM e_acc""" + upto + """
), m_legacy AS (SELECT DISTINCT * FROM employee_history
), m_max AS (SELECT coalesce(max(employee_key), 0) AS m FROM employee_history
), m_state AS (
  SELECT employee_id, """ + _up("employee_first_name") + """ AS f, """ + _up("employee_last_name") + """ AS l, 0 AS r
  FROM m_legacy WHERE valid_to IS NULL
  UNION ALL
  SELECT e.employee_id, """ + _up("e.employee_first_name") + """, """ + _up("e.employee_last_name") + """, a.r
  FROM employee_extract e JOIN m_acc a USING (run_ts)
), m_marked AS (
  SELECT *, CASE WHEN lag(r) OVER w = r - 1 AND lag(f) OVER w IS NOT DISTINCT FROM f
                      AND lag(l) OVER w IS NOT DISTINCT FROM l THEN 0 ELSE 1 END AS is_start
  FROM m_state WINDOW w AS (PARTITION BY employee_id ORDER BY r)
), m_grouped AS (
  SELECT *, sum(is_start) OVER (PARTITION BY employee_id ORDER BY r) AS g FROM m_marked
), m_versions AS (
  SELECT employee_id, min(r) AS r0, max(r) AS r1, arg_min(f, r) AS f, arg_min(l, r) AS l
  FROM m_grouped GROUP BY employee_id, g
), m_new AS (
  SELECT (SELECT m FROM m_max) + row_number() OVER (ORDER BY a0.run_ts, v.employee_id) AS employee_key,
         v.employee_id, v.f AS employee_first_name, v.l AS employee_last_name, a0.run_ts AS updated_at,
         a0.run_ts AS valid_from, a1.run_ts AS valid_to, v.r0
  FROM m_versions v JOIN m_acc a0 ON a0.r = v.r0 LEFT JOIN m_acc a1 ON a1.r = v.r1 + 1 WHERE v.r0 > 0
), m_ends AS (
  SELECT v.employee_id, a1.run_ts AS end_ts FROM m_versions v LEFT JOIN m_acc a1 ON a1.r = v.r1 + 1 WHERE v.r0 = 0
), m_history AS (
  SELECT h.employee_key, h.employee_id, h.employee_first_name, h.employee_last_name, h.updated_at, h.valid_from,
         CASE WHEN h.valid_to IS NULL THEN me.end_ts ELSE h.valid_to END AS valid_to
  FROM m_legacy h LEFT JOIN m_ends me ON h.valid_to IS NULL AND me.employee_id = h.employee_id
  UNION ALL
  SELECT employee_key, employee_id, employee_first_name, employee_last_name, updated_at, valid_from, valid_to
  FROM m_new
)"""


_MIGRATION_SELECT = """
SELECT *, CASE WHEN valid_to IS NULL THEN 'Y' ELSE 'N' END AS current_flag FROM m_history"""
EMPLOYEE_MIGRATION_SQL = "WITH" + _migration_cte() + _MIGRATION_SELECT
EMPLOYEE_HISTORY_MERGE_SQL = "WITH" + _migration_cte(1) + _MIGRATION_SELECT
EMPLOYEE_SURROGATE_KEY_CONTINUE_SQL = "WITH" + _migration_cte(1) + """
SELECT employee_id, employee_key FROM m_new WHERE r0 = 1"""
EMPLOYEE_DIMENSION_FROM_MIGRATION_SQL = "WITH" + _migration_cte() + """
SELECT employee_key, employee_id, employee_first_name, employee_last_name, updated_at, valid_from,
       """ + _INCLUSIVE_END + """ AS valid_to, CASE WHEN valid_to IS NULL THEN 'Y' ELSE 'N' END AS current_flag
FROM m_history
UNION ALL""" + _UNKNOWN_EMPLOYEE
