"""A dimension kept next to its history, refreshed after every accepted run.

The first refresh is a full build (every version plus the unknown member);
later ones upsert, by surrogate key, only the versions opened or closed since
the last one, and never delete a row. Each refresh writes
``dim/run=<stamp>/part=open`` (all open rows) and ``part=closed`` (rows closed
by it) and is committed by a log row, so a stopped job resumes and every
earlier version stays readable. The surrogate key of the written parts is
checked to be unique and not NULL before the commit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from histora.operators import dimension as dim_ops
from histora.functions.timestamps import SENTINEL_TEXT, ts_lit
from histora.plans.store import HistoryStore, RunResult, stamp
from histora.spec import ScdSpec

DIM_LOG = T.StructType(
    [
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("mode", T.StringType()),
        T.StructField("mark", T.TimestampNTZType()),
        T.StructField("delta_rows", T.LongType()),
        T.StructField("max_key", T.LongType()),
        T.StructField("mark_after", T.TimestampNTZType()),
        T.StructField("open_path", T.StringType()),
        T.StructField("closed_path", T.StringType()),
    ]
)


class KeyViolation(RuntimeError):
    """A dimension's surrogate key is NULL or repeated."""


def held_open(ended: DataFrame, open_: DataFrame, surrogate_key: str) -> DataFrame:
    """The rows of ``ended`` whose key is among the open rows.

    The join is a merge: a broadcast would take the keys of all open rows through the driver.
    """
    return ended.join(open_.select(surrogate_key).hint("merge"), surrogate_key, "left_semi")


class DimensionStore:
    """Dimension versions kept as immutable closed parts plus one open part.

    A closed dimension row (inclusive end before the sentinel) never changes
    again, so each refresh appends the rows it closes and rewrites only the
    open rows: the cost follows the number of live versions and the delta,
    not the whole history. The dimension after run R is every closed part up
    to R plus R's open part; the unknown member lives in the open part.
    """

    def __init__(self, spark: SparkSession, path: str, spec: ScdSpec, built_at: dt.datetime | None = None, overrides=None, history=None):
        self.spark = spark
        self.history = history
        self.path = path.rstrip("/")
        self.spec = spec
        self.built_at = built_at
        self.overrides = overrides
        self._log = None
        self._schema = None
        self._written: list[str] = []  # folders of tables that this object has made

    def log(self) -> list:
        if self._log is None:
            try:
                rows = self.spark.read.schema(DIM_LOG).parquet(f"{self.path}/dim_log").collect()
            except AnalysisException:
                rows = []
            self._log = sorted(rows, key=lambda r: r["run_ts"])
        return self._log

    def _schema_of(self, path: str) -> T.StructType:
        if self._schema is None:
            self._schema = self.spark.read.parquet(path).schema
        return self._schema

    def version(self, run_ts: dt.datetime | None = None) -> DataFrame:
        """The dimension as it stood after ``run_ts`` (default: the latest)."""
        rows = [r for r in self.log() if run_ts is None or r["run_ts"] <= run_ts]
        if not rows:
            if self.history is None:
                raise LookupError(f"no dimension version at or before {run_ts}")
            # Nothing built yet (no accepted run): an empty dimension.
            return dim_ops.dimension_rows(self.history().limit(0), self.spec)
        paths = [r["closed_path"] for r in rows if r["closed_path"]] + [rows[-1]["open_path"]]
        return self.spark.read.schema(self._schema_of(rows[-1]["open_path"])).parquet(*paths)

    def _commit(self, run_ts, mode, mark, delta_rows, max_key, mark_after, open_path, closed_path) -> None:
        values = (run_ts, mode, mark, int(delta_rows), int(max_key), mark_after, open_path, closed_path)
        row = self.spark.range(1).select(
            *[
                (ts_lit(v) if isinstance(v, dt.datetime) else F.lit(v)).cast(f.dataType).alias(f.name)
                for v, f in zip(values, DIM_LOG.fields)
            ]
        )
        row.write.mode("overwrite").parquet(f"{self.path}/dim_log/run={stamp(run_ts)}")
        self._log = None

    def _check_and_summarise(self, written: DataFrame):
        """One job: surrogate keys unique and not NULL, plus the largest key,
        the high-water mark and the number of closed rows of new parts."""
        sk = self.spec.surrogate_key
        per_key = written.groupBy(sk).agg(
            F.count(F.lit(1)).alias("_n"),
            dim_ops.high_water_mark(written, self.spec).alias("_mark"),
            F.count_if(F.col("part") == "closed").alias("_closed"),
        )
        row = per_key.agg(
            F.count_if(F.col(sk).isNull() | (F.col("_n") > 1)).alias("bad"),
            F.max(sk).alias("top"),
            F.max("_mark").alias("mark"),
            F.sum("_closed").alias("closed"),
        ).first()
        if row["bad"]:
            raise KeyViolation(f"{row['bad']} dimension keys are NULL or repeated")
        return int(row["top"] or 0), row["mark"], int(row["closed"] or 0)

    def refresh(self, history: DataFrame, run_ts: dt.datetime, closed: DataFrame | None = None) -> None:
        """Full build the first time, incremental upsert afterwards.

        A refresh loads the versions with new surrogate keys and those that were
        open in the dimension and are closed now, wherever their times lie.
        ``closed`` holds the versions closed by the run, so that the others need
        not be read; without it they are looked for in the whole history.
        """
        if any(r["run_ts"] == run_ts for r in self.log()):
            return
        sk = self.spec.surrogate_key
        label = stamp(run_ts)
        self._written.append(f"{self.path}/dim/run={label}")
        open_path = f"{self.path}/dim/run={label}/part=open"
        closed_path = f"{self.path}/dim/run={label}/part=closed"
        is_open = F.col("valid_to") == ts_lit(SENTINEL_TEXT)
        if not self.log():
            self.built_at = self.built_at or run_ts
            dim = dim_ops.build_dimension(history, self.spec, self.built_at, self.overrides)
            parts = dim.withColumn("part", F.when(is_open, "open").otherwise("closed"))
            parts.write.mode("overwrite").partitionBy("part").parquet(f"{self.path}/dim/run={label}")
            written = self.spark.read.parquet(f"{self.path}/dim/run={label}")
            top, mark_after, n_closed = self._check_and_summarise(written)
            self._commit(run_ts, "full", None, 0, top, mark_after, open_path, closed_path if n_closed else None)
            return
        last = self.log()[-1]
        columns = self.version().columns
        mark = last["mark_after"]
        known = F.col(sk) <= F.lit(int(last["max_key"]))
        previous_open = self.spark.read.schema(self._schema).parquet(last["open_path"])
        rows = dim_ops.dimension_rows(history, self.spec).select(*columns)
        ended = rows if closed is None else dim_ops.dimension_rows(closed, self.spec).select(*columns)
        ended = held_open(ended.where(known & ~is_open), previous_open, sk).select(*columns)
        opened = rows.where(~known)
        n = opened.count() + ended.count()
        new_open = previous_open.join(ended.select(sk), sk, "left_anti").select(*columns).unionByName(opened.where(is_open))
        appended = ended.unionByName(opened.where(~is_open))
        parts = new_open.withColumn("part", F.lit("open")).unionByName(appended.withColumn("part", F.lit("closed")))
        parts.write.mode("overwrite").partitionBy("part").parquet(f"{self.path}/dim/run={label}")
        written = self.spark.read.schema(T.StructType(list(self._schema.fields)).add("part", T.StringType())).parquet(
            f"{self.path}/dim/run={label}"
        )
        # The refresh keeps every other key as it was; checking the new parts suffices.
        top, mark_new, n_closed = self._check_and_summarise(written)
        top = max(int(last["max_key"]), top)
        marks = [m for m in (mark, mark_new) if m is not None]
        mark_after = max(marks) if marks else None
        self._commit(run_ts, "incremental", mark, n, top, mark_after, open_path, closed_path if n_closed else None)

    def follow(self, store: HistoryStore) -> "DimensionStore":
        """Refresh once after every applied run of ``store`` not yet loaded.

        Each refresh sees the history as it stood right after its run, so
        following a finished history gives the same dimension as refreshing
        while the history was kept, and a stopped job picks up where it was.
        """
        last = self.log()[-1]["run_ts"] if self.log() else None
        for row in store.log():
            if row["status"] != "applied" or (last is not None and row["run_ts"] <= last):
                continue
            self.refresh(store.history(upto=row["run_ts"]), row["run_ts"], self._closed_by(store, row))
        return self

    def empty(self) -> None:
        """Leave no row in the tables that this object has written; for dimensions that another one replaces."""
        schema = self.version().schema
        for path in self._written:
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)

    def after_run(self, store: HistoryStore, result: RunResult) -> None:
        """Hook for ``run_snapshot``: refresh after every accepted run."""
        if result.status == "applied":
            self.refresh(store.history(), result.run_ts, self._closed_by(store, store.applied()[-1]))

    def _closed_by(self, store: HistoryStore, run) -> DataFrame:
        """The history versions that a logged run closed."""
        return self.spark.read.parquet(run["closed_path"]) if run["closed_path"] else store.history().limit(0)
