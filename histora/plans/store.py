"""A history kept as Parquet parts, one accepted run at a time.

Layout under the store's folder::

    open/run=<stamp>/     every open version after that run (rewritten per run)
    closed/run=<stamp>/   versions the run closed (append-only, never rewritten)
    changes/run=<stamp>/  the run's change set (insert / update / delete rows)
    log/run=<stamp>/      one row: status, counts, largest key, paths

A run's parts are written first and its log row last, so the log row is the
commit; the log doubles as the audit table of the history (one row per run,
with its counts). After a stop, runs with a log row are skipped and an interrupted run is
simply recomputed (its parts are overwritten). The history is every committed
closed part plus the latest open part; a new run reads only the open part, so
its cost follows the number of live keys, not the length of the history.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from histora.functions.numbering import dense_number_with_counts
from histora.functions.timestamps import ts_lit
from histora.operators.changes import (
    change_rows,
    classify,
    closed_versions,
    open_versions_after,
)
from histora.spec import SchemaDrift, ScdSpec

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("max_key", T.LongType()),
        T.StructField("inserts", T.LongType()),
        T.StructField("updates", T.LongType()),
        T.StructField("deletes", T.LongType()),
        T.StructField("open_rows", T.LongType()),
        T.StructField("open_path", T.StringType()),
        T.StructField("closed_path", T.StringType()),
        T.StructField("changes_path", T.StringType()),
    ]
)

APPLIED, REJECTED, SEEDED = "applied", "rejected", "seeded"


class StaleRun(RuntimeError):
    """A run that would change the history is not later than the last applied one."""


def stamp(run_ts: dt.datetime) -> str:
    return run_ts.strftime("%Y%m%dT%H%M%S%f")


@dataclass
class RunResult:
    run_ts: dt.datetime
    status: str
    inserts: int = 0
    updates: int = 0
    deletes: int = 0
    open_rows: int = 0
    reason: str | None = None


def history_schema(spec: ScdSpec, types: dict[str, T.DataType]) -> T.StructType:
    fields = []
    if spec.surrogate_key:
        fields.append(T.StructField(spec.surrogate_key, T.LongType()))
    for c in list(spec.key) + list(spec.tracked):
        fields.append(T.StructField(c, types[c]))
    fields += [
        T.StructField("row_hash", T.StringType()),
        T.StructField("scd_id", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
    ]
    if spec.current_flag:
        fields.append(T.StructField(spec.current_flag, T.StringType()))
    return T.StructType(fields)


def change_schema(spec: ScdSpec, types: dict[str, T.DataType]) -> T.StructType:
    base = history_schema(spec, types)
    return T.StructType(
        [T.StructField("run_ts", T.TimestampNTZType()), T.StructField("change_type", T.StringType())]
        + base.fields
    )


class HistoryStore:
    """One history's folder, its run log, and the apply step."""

    def __init__(self, spark: SparkSession, path: str, spec: ScdSpec, types: dict[str, T.DataType], source: str | None = None):
        self.spark = spark
        self.source = source
        self.path = path.rstrip("/")
        self.spec = spec
        self.types = dict(types)
        self._log_cache: list | None = None
        self._written: list[str] = []  # folders of tables that this object has made

    # ----------------------------------------------------------------- log
    def log(self) -> list:
        """Committed log rows in commit order (one small row per run)."""
        if self._log_cache is None:
            try:
                rows = (
                    self.spark.read.schema(LOG_SCHEMA)
                    .parquet(f"{self.path}/log")
                    .select(*LOG_SCHEMA.fieldNames())
                    .collect()
                )
            except AnalysisException:
                rows = []
            self._log_cache = sorted(rows, key=lambda r: r["seq"])
        return self._log_cache

    def _commit(self, run_ts, status, reason=None, counts=(0, 0, 0, 0), max_key=None, paths=(None, None, None)):
        log = self.log()
        seq = (log[-1]["seq"] + 1) if log else 0
        if max_key is None:
            max_key = self.max_key()
        values = (seq, self.source, run_ts, status, reason, int(max_key), *[int(c) for c in counts], *paths)
        label = "seed" if status == SEEDED else stamp(run_ts)
        row = self.spark.range(1).select(
            *[
                (ts_lit(v) if isinstance(v, dt.datetime) else F.lit(v)).cast(f.dataType).alias(f.name)
                for v, f in zip(values, LOG_SCHEMA.fields)
            ]
        )
        row.write.mode("overwrite").parquet(f"{self.path}/log/run={label}")
        # The committed row is known; keep it instead of reading the log again.
        self._log_cache = log + [Row(**dict(zip(LOG_SCHEMA.fieldNames(), values)))]

    def applied(self) -> list:
        return [r for r in self.log() if r["status"] in (APPLIED, SEEDED)]

    def audit(self) -> DataFrame:
        """The run log as a table: one row per judged run, appended at commit.

        Applied runs carry the counts of versions opened (inserts), closed by a
        change (updates) and closed by a deletion (deletes).
        """
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log")
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def applied_runs(self) -> list[dt.datetime]:
        return [r["run_ts"] for r in self.log() if r["status"] == APPLIED]

    def last_applied(self) -> dt.datetime | None:
        runs = [r["run_ts"] for r in self.applied() if r["status"] == APPLIED]
        return max(runs) if runs else None

    def max_key(self) -> int:
        applied = self.applied()
        return int(applied[-1]["max_key"]) if applied else 0

    def has_run(self, run_ts: dt.datetime) -> bool:
        return any(r["run_ts"] == run_ts and r["status"] in (APPLIED, REJECTED) for r in self.log())

    # -------------------------------------------------------------- tables
    def schema(self) -> T.StructType:
        return history_schema(self.spec, self.types)

    def _read(self, paths: list[str], schema: T.StructType) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def open_rows(self) -> DataFrame:
        applied = self.applied()
        paths = [applied[-1]["open_path"]] if applied and applied[-1]["open_path"] else []
        return self._read(paths, self.schema())

    def history(self, upto: dt.datetime | None = None) -> DataFrame:
        """Every version: committed closed parts plus the latest open part.

        With ``upto``, the history as it stood right after that run.
        """
        applied = self.applied()
        if upto is not None:
            applied = [r for r in applied if r["status"] == SEEDED or r["run_ts"] <= upto]
        paths = [r["closed_path"] for r in applied if r["closed_path"]]
        if applied and applied[-1]["open_path"]:
            paths.append(applied[-1]["open_path"])
        return self._read(paths, self.schema()).select(*self.spec.history_columns())

    def change_sets(self, upto: dt.datetime | None = None) -> DataFrame:
        paths = [
            r["changes_path"]
            for r in self.applied()
            if r["changes_path"] and (upto is None or r["run_ts"] <= upto)
        ]
        return self._read(paths, change_schema(self.spec, self.types))

    # ------------------------------------------------------------ seeding
    def seed(self, closed: DataFrame, open_: DataFrame, max_key: int) -> None:
        """Start from an imported history (closed and open versions)."""
        if self.log():
            return
        schema = self.schema()
        cols = schema.fieldNames()
        closed_path, open_path = f"{self.path}/closed/run=seed", f"{self.path}/open/run=seed"
        self._written += [closed_path, open_path]
        closed.select(*[F.col(c).cast(schema[c].dataType) for c in cols]).write.mode(
            "overwrite"
        ).parquet(closed_path)
        open_.select(*[F.col(c).cast(schema[c].dataType) for c in cols]).write.mode(
            "overwrite"
        ).parquet(open_path)
        self._commit(
            None, SEEDED, max_key=max_key, paths=(open_path, closed_path, None)
        )

    def adopt_runs(self, other: "HistoryStore") -> None:
        """After ``seed``: take over the runs another store has judged, so that they are not applied again."""
        open_path = self.applied()[-1]["open_path"]
        for r in other.log():
            if r["run_ts"] is not None:
                self._commit(r["run_ts"], r["status"], r["reason"], (0, 0, 0, r["open_rows"]), r["max_key"], (open_path, None, None))

    def empty(self) -> None:
        """Leave no row in the tables that this object has written; for histories that another one replaces."""
        for path in self._written:
            self.spark.createDataFrame([], self.schema()).write.mode("overwrite").parquet(path)

    # -------------------------------------------------------------- apply
    def check_drift(self, staged: DataFrame) -> None:
        have = {f.name: f.dataType for f in staged.schema.fields}
        for c in list(self.spec.key) + list(self.spec.tracked):
            if c not in have:
                raise SchemaDrift(f"tracked column {c} is missing from the run")
            if c in self.types and have[c] != self.types[c]:
                raise SchemaDrift(
                    f"column {c} changed type from {self.types[c].simpleString()} "
                    f"to {have[c].simpleString()}"
                )

    def reject(self, run_ts: dt.datetime, reason: str) -> RunResult:
        if not self.has_run(run_ts):
            self._commit(run_ts, REJECTED, reason=reason)
        return RunResult(run_ts, REJECTED, reason=reason)

    def apply_or_reject(self, staged: DataFrame, run_ts: dt.datetime) -> RunResult:
        """``apply``, but a run that comes too late is logged as rejected."""
        try:
            return self.apply(staged, run_ts)
        except StaleRun as late:
            return self.reject(run_ts, str(late))

    def apply(self, staged: DataFrame, run_ts: dt.datetime, again: bool = False) -> RunResult:
        """Classify a staged run against the open versions and commit the result.

        A run already in the log is left alone; with ``again`` it is compared once more. A run not later than the last
        applied one is accepted only when it changes nothing (a replay).
        """
        spec = self.spec
        if self.has_run(run_ts) and not again:
            prior = [r for r in self.log() if r["run_ts"] == run_ts and r["status"] in (APPLIED, REJECTED)][-1]
            return RunResult(run_ts, prior["status"], prior["inserts"], prior["updates"], prior["deletes"], prior["open_rows"])
        self.check_drift(staged)
        last = self.last_applied()
        classified = classify(staged, self.open_rows(), spec, run_ts)
        after = self.max_key()
        sk = spec.surrogate_key or "_version_no"
        numbered, counts = dense_number_with_counts(
            classified,
            list(spec.key),
            sk,
            after=after,
            where=F.col("is_insert"),
            counts={
                "inserts": F.col("is_insert"),
                "updates": F.col("is_update"),
                "deletes": F.col("is_delete"),
                "open_rows": F.col("is_kept") | F.col("is_insert"),
            },
        )
        n_ins, n_upd, n_del, n_open = (
            counts["inserts"], counts["updates"], counts["deletes"], counts["open_rows"]
        )
        if last is not None and run_ts <= last:
            if n_ins or n_upd or n_del:
                raise StaleRun(
                    f"run {run_ts} would change the history but is not later than {last}"
                )
            return RunResult(run_ts, "unchanged", open_rows=n_open)
        label = stamp(run_ts)
        changes_path = closed_path = None
        open_path = self.applied()[-1]["open_path"] if self.applied() else None
        if n_ins or n_upd or n_del or open_path is None:
            # One write for the run: change set, closed versions and open
            # versions share a schema and land in part=<name> sub-folders.
            run_path = f"{self.path}/runs/run={label}"
            self._written.append(run_path)
            cs_schema = change_schema(spec, self.types)
            parts = change_rows(numbered, spec, run_ts, self.types).withColumn("part", F.lit("changes"))
            for name, df in (
                ("closed", closed_versions(numbered, spec)),
                ("open", open_versions_after(numbered, spec)),
            ):
                parts = parts.unionByName(
                    df.select(
                        ts_lit(run_ts).alias("run_ts"),
                        F.lit(None).cast("string").alias("change_type"),
                        *df.columns,
                        F.lit(name).alias("part"),
                    )
                )
            parts.select(*cs_schema.fieldNames(), "part").write.mode("overwrite").partitionBy("part").parquet(run_path)
            if n_ins or n_upd or n_del:
                changes_path = f"{run_path}/part=changes"
            if n_upd or n_del:
                closed_path = f"{run_path}/part=closed"
            open_path = f"{run_path}/part=open" if n_open else None
        self._commit(
            run_ts,
            APPLIED,
            counts=(n_ins, n_upd, n_del, n_open),
            max_key=after + n_ins,
            paths=(open_path, closed_path, changes_path),
        )
        return RunResult(run_ts, APPLIED, n_ins, n_upd, n_del, n_open)
