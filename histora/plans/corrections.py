"""Correcting stored histories: a run that came late, broken imported chains, names to erase."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histora.functions.fingerprint import upper_full
from histora.functions.sequence import with_neighbor
from histora.functions.timestamps import flag_from_end, ts_lit
from histora.operators.late_run import fit_late_run
from histora.operators.stage import stage
from histora.plans import employee, supplier
from histora.plans.builds import built, table_path
from histora.plans.dimension_job import DimensionStore
from histora.plans.snapshot import run_snapshot, staged_types
from histora.plans.store import HistoryStore
from histora.session import new_workspace
from histora.sources.extracts import run_rows, verdicts

# The supplier run that arrives after all others.
LATE_RUN = dt.datetime(2024, 1, 22)
# Names of employees whose last version ended before this moment are erased.
ERASE_BEFORE = dt.datetime(2023, 1, 1)
ERASED = "N/A"


# ------------------------------------------------------------- late runs
@dataclass
class Corrected:
    """Folders of the history before the late run, the corrected one, and retired keys."""

    before: HistoryStore
    history: DataFrame
    retired: DataFrame


def build_late_run(spark: SparkSession, source_dir: str, late: dt.datetime = LATE_RUN) -> Corrected:
    """The supplier history without one run, and as it is once that run has been fitted in."""
    spec = supplier.SUPPLIER

    def make(root: str) -> Corrected:
        extract = supplier.supplier_extract(spark, source_dir)
        store = HistoryStore(spark, f"{root}/before", spec, staged_types(extract, spec), source="supplier")
        run_snapshot(spark, extract.where(F.col("run_ts") != ts_lit(late)), spec, "", store=store)
        run = run_rows(extract, late)
        judged = verdicts(run, spec.key)
        if not (judged and judged[0].accepted):  # missing or unfit: the history stays
            return Corrected(store, store.history(), spark.createDataFrame([], "supplier_key long, replaced_by long"))
        following = next((t for t in sorted(store.applied_runs()) if t > late), None)
        history, retired = fit_late_run(store.history(), stage(run, spec), spec, late, following, store.max_key())
        out = new_workspace(spark, "supplier-late-run")
        history.write.parquet(f"{out}/history")
        retired.write.parquet(f"{out}/retired")
        return Corrected(store, spark.read.parquet(f"{out}/history"), spark.read.parquet(f"{out}/retired"))

    return built(spark, "supplier_late_run", [table_path(source_dir, "supplier_extract")], make, settings=(spec, late))


def supplier_history_late_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The supplier history after a missed run was fitted in; facts keep their keys."""
    return build_late_run(spark, source_dir).history


# ---------------------------------------------------------------- repair
def repair_history(history: DataFrame, key: str, surrogate_key: str, names: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Clean version chains, and the removed versions with the reason.

    Copies count once. Versions that end before they last go (``empty``), and of versions with one start
    all but the largest surrogate key (``same_start``). A version that is open or overlaps the
    next one ends where that starts; gaps stay. Names are upper-cased, flags recomputed.
    """
    rows = history.distinct()
    empty = F.coalesce(F.col("valid_to") <= F.col("valid_from"), F.lit(False))
    lasting = rows.where(~empty)
    others = [c for c in rows.columns if c not in (key, "valid_from")]
    newest = F.max_by(F.struct(*others), F.col(surrogate_key)).alias("row")
    kept = lasting.groupBy(key, "valid_from").agg(newest, F.collect_list(surrogate_key).alias("_keys"))
    same_start = kept.where(F.size("_keys") > 1).select(F.explode("_keys").alias(surrogate_key), F.col(f"row.{surrogate_key}").alias("_kept"))
    removed = rows.where(empty).select(surrogate_key, F.lit("empty").alias("reason")).unionByName(
        same_start.where(F.col(surrogate_key) != F.col("_kept")).select(surrogate_key, F.lit("same_start").alias("reason"))
    )
    chained = with_neighbor(kept.select(key, "valid_from", "row.*"), [key], ["valid_from"], ["valid_from"], "_next_", step=1)
    following = F.col("_next_valid_from")
    end = F.when(F.coalesce(following < F.col("valid_to"), following.isNotNull()), following).otherwise(F.col("valid_to"))
    made = {"valid_to": end, "current_flag": flag_from_end(end)} | {c: upper_full(c) for c in names}
    return chained.select(*[made.get(c, F.col(c)).alias(c) for c in history.columns]), removed


def build_repair(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The repaired imported history and the side table of removed versions, both written."""

    def make(_folder: str) -> tuple[DataFrame, DataFrame]:
        out = new_workspace(spark, "employee-repair")
        tables = repair_history(employee.imported_history(spark, source_dir), "employee_id", "employee_key", employee.NAMES)
        for name, df in zip(("history", "removed"), tables, strict=True):
            df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/history"), spark.read.parquet(f"{out}/removed")

    return built(spark, "employee_repair", [table_path(source_dir, "employee_history")], make)


def employee_history_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """The imported employee history as clean version chains."""
    return build_repair(spark, source_dir)[0]


# --------------------------------------------------------------- erasure
@dataclass
class Erasure:
    history: HistoryStore
    dimension: DimensionStore
    log: DataFrame


def departed(history: DataFrame, key: str, before: dt.datetime) -> DataFrame:
    """Business keys all of whose versions ended before a moment."""
    still_here = F.col("valid_to").isNull() | (F.col("valid_to") >= ts_lit(before))
    return history.groupBy(key).agg(F.bool_or(still_here).alias("_here")).where(~F.col("_here")).select(key)


def erase_names(history: DataFrame, gone: DataFrame, key: str, names: tuple[str, ...]) -> DataFrame:
    """The same rows with the names of some business keys overwritten, also where they were NULL."""
    marked = history.join(gone.withColumn("_gone", F.lit(True)), key, "left")
    erased = {c: F.when(F.col("_gone"), F.lit(ERASED)).otherwise(F.col(c)) for c in names}
    return marked.select(*[erased.get(c, F.col(c)).alias(c) for c in history.columns])


def erase_departed(store: HistoryStore, dimension: DimensionStore, root: str, before: dt.datetime, names: tuple[str, ...]) -> Erasure:
    """Replace a stored history and its dimension by ones without the names of departed people.

    The new history knows which runs the old one has judged, so the next run continues it. Tables
    that ``store`` and ``dimension`` have written are emptied; those of an earlier session are
    left for their owner to remove, as are checkpoints (see spark.cleaner.referenceTracking.cleanCheckpoints).
    """
    spark, key, spec = store.spark, store.spec.key[0], store.spec
    history = store.history()
    departed(history, key, before).withColumn("erased_before", ts_lit(before)).write.parquet(f"{root}/erased")
    log = spark.read.parquet(f"{root}/erased")
    erased = erase_names(history, log.select(key), key, names)
    # People with an open version keep their names, so fingerprints that later runs compare stay true.
    hidden = {"row_hash": F.lit(None).cast("string")}
    closed = erased.where(F.col("valid_to").isNotNull()).join(log.select(key, F.lit(True).alias("_gone")), key, "left")
    closed = closed.select(*[F.when(F.col("_gone"), hidden[c]).otherwise(F.col(c)).alias(c) if c in hidden else c for c in erased.columns])
    kept = HistoryStore(spark, f"{root}/history", spec, store.types, store.source)
    kept.seed(closed, erased.where(F.col("valid_to").isNull()), store.max_key())
    kept.adopt_runs(store)
    published = DimensionStore(spark, f"{root}/dimension", spec, built_at=dimension.built_at, history=kept.history)
    if store.last_applied() is not None:
        published.refresh(kept.history(), store.last_applied())
    dimension.empty()
    store.empty()
    return Erasure(kept, published, log)


def build_erasure(spark: SparkSession, source_dir: str) -> Erasure:
    """Keep the continued employee history and its dimension, then erase long-departed names from both."""

    def make(_folder: str) -> Erasure:
        store = employee.continue_imported(spark, source_dir, new_workspace(spark, "employee-named"))
        dimension = employee.dimension_of_imported(spark, store, new_workspace(spark, "employee-named-dimension")).follow(store)
        return erase_departed(store, dimension, new_workspace(spark, "employee-erased"), ERASE_BEFORE, employee.NAMES)

    inputs = [table_path(source_dir, "employee_extract"), table_path(source_dir, "employee_history")]
    return built(spark, "employee_erasure", inputs, make, settings=(employee.EMPLOYEE_IMPORTED, ERASE_BEFORE))


def employee_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """The continued employee history without the names of people who left long ago."""
    return build_erasure(spark, source_dir).history.history().select(*employee.IMPORTED_COLUMNS)


# ------------------------------------------------------- reference SQL
# Reference SQL (DuckDB dialect, views named after the source tables).
_ON_TIME = supplier._SUPPLIER_HISTORY_CTE
_WITHOUT = (
    _ON_TIME.replace("FROM supplier_extract GROUP BY", f"FROM supplier_extract WHERE run_ts <> TIMESTAMP '{LATE_RUN}' GROUP BY")
    .replace("history AS (", "known AS (")
)
SUPPLIER_LATE_RUN_SQL = f"""
WITH on_time AS (WITH {_ON_TIME} SELECT * FROM history), earlier AS (WITH {_WITHOUT} SELECT * FROM known)
SELECT coalesce(e.supplier_key, (SELECT max(supplier_key) FROM earlier) + row_number() OVER (
         PARTITION BY e.supplier_key IS NULL ORDER BY o.valid_from, o.supplier_id)) AS supplier_key, o.* EXCLUDE (supplier_key)
FROM on_time o LEFT JOIN earlier e ON e.supplier_id = o.supplier_id AND e.valid_from = o.valid_from"""

EMPLOYEE_REPAIR_SQL = """
WITH lasting AS (
  SELECT DISTINCT * FROM employee_history WHERE valid_to IS NULL OR valid_to > valid_from
), single AS (
  SELECT * FROM lasting
  QUALIFY row_number() OVER (PARTITION BY employee_id, valid_from ORDER BY employee_key DESC) = 1
), chained AS (
  SELECT *, least(valid_to, lead(valid_from) OVER (PARTITION BY employee_id ORDER BY valid_from)) AS ends FROM single
)
SELECT employee_key, employee_id, """ + employee._up("employee_first_name") + """ AS employee_first_name,
       """ + employee._up("employee_last_name") + """ AS employee_last_name, updated_at, valid_from, ends AS valid_to,
       CASE WHEN ends IS NULL THEN 'Y' ELSE 'N' END AS current_flag
FROM chained"""

EMPLOYEE_ERASURE_SQL = "WITH" + employee._migration_cte() + f""", gone AS (
  SELECT employee_id FROM m_history GROUP BY employee_id
  HAVING count(*) = count(valid_to) AND max(valid_to) < TIMESTAMP '{ERASE_BEFORE}'
)
SELECT employee_key, employee_id,
       CASE WHEN employee_id IN (FROM gone) THEN '{ERASED}' ELSE employee_first_name END AS employee_first_name,
       CASE WHEN employee_id IN (FROM gone) THEN '{ERASED}' ELSE employee_last_name END AS employee_last_name,
       updated_at, valid_from, valid_to, CASE WHEN valid_to IS NULL THEN 'Y' ELSE 'N' END AS current_flag
FROM m_history"""
