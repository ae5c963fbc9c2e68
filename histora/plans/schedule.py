"""A project on a schedule: named histories and dimensions that every start continues.

A ``Project`` is a folder of named tables: for each source a history and the dimension
published from it, and one audit table over all starts. The tables outlive the
session that wrote them: a scheduler opens the project anew for every start, hands it
the source rows of that run, and readers open it by the same names. A start reads its own
run and the open versions, never earlier runs. Repeating a start changes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histora.functions.timestamps import ts_lit
from histora.operators.stage import stage
from histora.plans import employee, supplier
from histora.plans.builds import built, table_path
from histora.plans.dimension_job import DimensionStore
from histora.plans.snapshot import staged_types
from histora.plans.store import APPLIED, REJECTED, HistoryStore, stamp
from histora.sources.extracts import run_rows, verdicts
from histora.spec import ScdSpec

log = logging.getLogger("histora.schedule")

AUDIT = T.StructType(
    [
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("open_rows", T.LongType()),
    ]
)


class Project:
    """The named tables under one folder; ``specs`` says how each source is kept."""

    def __init__(self, spark: SparkSession, path: str, specs: Mapping[str, ScdSpec]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.specs = dict(specs)

    def history(self, name: str, types: dict | None = None) -> HistoryStore:
        """The history of a source; ``types`` are needed until its first start."""
        return HistoryStore(self.spark, f"{self.path}/{name}_history", self.specs[name], types or self._types(name), source=name)

    def dimension(self, name: str, store: HistoryStore | None = None) -> DimensionStore:
        store = store or self.history(name)
        return DimensionStore(self.spark, f"{self.path}/{name}_dimension", self.specs[name], history=store.history)

    def table(self, name: str) -> DataFrame:
        """A table by its name, such as ``supplier_history`` or ``supplier_dimension``."""
        source, kind = name.rsplit("_", 1)
        return self.history(source).history() if kind == "history" else self.dimension(source).version()

    def audit(self) -> DataFrame:
        """One row per start and table: what happened, and how many rows it held then."""
        try:
            return self.spark.read.schema(AUDIT).parquet(f"{self.path}/audit").select(*AUDIT.fieldNames())
        except AnalysisException:
            return self.spark.createDataFrame([], AUDIT)

    def _types(self, name: str) -> dict:
        """Column types of a history that earlier starts have written."""
        return {f.name: f.dataType for f in self.spark.read.parquet(f"{self.path}/{name}_history/runs").schema.fields}

    def start(self, run_ts: dt.datetime, sources: Mapping[str, DataFrame]) -> None:
        """Apply one scheduled run: the rows each source delivered for ``run_ts``.

        A source without rows is left alone. A run with NULL or repeated keys is
        logged and changes nothing. Dimension keys are checked before a refresh counts.
        """
        rows = [row for name, run in sources.items() for row in self._continue(name, run, run_ts)]
        if rows:
            # One file per start, under the start's own name: repeating it replaces the same rows.
            table = self.spark.createDataFrame(rows, AUDIT).coalesce(1)
            table.write.mode("overwrite").parquet(f"{self.path}/audit/start={stamp(run_ts)}")

    def _continue(self, name: str, run: DataFrame, run_ts: dt.datetime) -> list[tuple]:
        spec = self.specs[name]
        store = self.history(name, staged_types(run, spec))
        known = {r["run_ts"]: r for r in store.log()}
        if run_ts not in known:
            judged = verdicts(run.withColumn("run_ts", ts_lit(run_ts)), spec.key)
            if not judged:
                return []
            if judged[0].accepted:
                store.apply_or_reject(stage(run, spec), run_ts)
            else:
                log.warning("%s: rejected run %s: %s", name, run_ts, judged[0].reason)
                store.reject(run_ts, judged[0].reason)
        self.dimension(name, store).follow(store)
        upto = [r for r in store.log() if r["run_ts"] <= run_ts]
        applied = [r for r in upto if r["status"] == APPLIED]
        if upto[-1]["status"] == REJECTED:
            status = "rejected"
        else:
            status = "created" if len(applied) == 1 else "refreshed"
        # Every version has a dense key and none is ever removed, so the log knows the sizes.
        versions, still_open, unknown = (applied[-1]["max_key"], applied[-1]["open_rows"], 1) if applied else (0, 0, 0)
        return [
            (run_ts, f"{name}_history", status, versions, still_open),
            (run_ts, f"{name}_dimension", status, versions + unknown, still_open + unknown),
        ]


SPECS = {"supplier": supplier.SUPPLIER, "employee": employee.EMPLOYEE}


def build_schedule(spark: SparkSession, source_dir: str) -> Project:
    """Start the project once for every run time of either extract, each time as a new session would."""
    extracts = {"supplier": supplier.supplier_extract(spark, source_dir), "employee": employee.employee_extract(spark, source_dir)}

    def make(root: str) -> Project:
        times = extracts["supplier"].select("run_ts").union(extracts["employee"].select("run_ts")).distinct()
        done = {r[0] for r in Project(spark, root, SPECS).audit().select("run_ts").distinct().collect()}
        for run_ts in sorted(r[0] for r in times.collect()):
            if run_ts not in done:
                Project(spark, root, SPECS).start(run_ts, {name: run_rows(df, run_ts) for name, df in extracts.items()})
        return Project(spark, root, SPECS)

    inputs = [table_path(source_dir, f"{name}_extract") for name in SPECS]
    return built(spark, "schedule", inputs, make, settings=SPECS)


def scheduled_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit table after all scheduled starts."""
    return build_schedule(spark, source_dir).audit()


# ------------------------------------------------------- reference SQL
# Reference SQL (DuckDB dialect): sizes of both histories at every run time, from
# the histories derived in one pass.
def _sizes(name: str, history: str, runs: str, accepted: str) -> str:
    return f"""
SELECT s.run_ts, '{name}_' || k.kind AS table_name,
       CASE WHEN a.r IS NULL THEN 'rejected' WHEN a.r = 1 THEN 'created' ELSE 'refreshed' END AS status,
       (SELECT count(*) FROM {history} h WHERE h.valid_from <= s.run_ts) + k.extra * made.n AS row_count,
       (SELECT count(*) FROM {history} h WHERE h.valid_from <= s.run_ts
          AND (h.valid_to IS NULL OR h.valid_to > s.run_ts)) + k.extra * made.n AS open_rows
FROM {runs} s LEFT JOIN {accepted} a USING (run_ts)
CROSS JOIN (VALUES ('history', 0), ('dimension', 1)) k(kind, extra)
CROSS JOIN LATERAL (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END AS n FROM {accepted} b WHERE b.run_ts <= s.run_ts) made"""


SCHEDULED_BUILD_SQL = (
    "WITH" + supplier._SUPPLIER_HISTORY_CTE + "," + employee._EMP_HISTORY_CTE
    + _sizes("supplier", "history", "runs", "acc") + "\nUNION ALL" + _sizes("employee", "e_history", "e_runs", "e_acc")
)
