"""History kept from full extracts that land as a stream of files.

Rows of one extract run may arrive over several micro-batches. A run is
complete once a row of a later run arrives, or when the input ends; only
complete runs are judged and applied, in time order, by the same store as
the batch job, so the final history is identical. Each micro-batch lands its
rows partitioned by run (idempotently, by batch id) and records which runs it
saw; the store's run log makes applying a run exactly-once. A restart picks
up from the streaming checkpoint and the store log.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from histora.functions.timestamps import wall_clock_text
from histora.operators.stage import stage
from histora.plans.store import HistoryStore
from histora.sources.extracts import run_rows, verdicts
from histora.spec import ScdSpec

log = logging.getLogger("histora.streaming")



class ExtractStreamHistory:
    def __init__(self, spark: SparkSession, root: str, spec: ScdSpec, schema: T.StructType, types: dict):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec
        self.schema = schema
        self.store = HistoryStore(spark, f"{self.root}/history", spec, types)

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    def _runs_seen(self) -> list:
        try:
            rows = self.spark.read.parquet(f"{self.root}/seen").select("run_ts").distinct().collect()
        except AnalysisException:
            return []
        return sorted(r["run_ts"] for r in rows)

    def _landed_runs(self, labels: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(T.StructType(self.schema.fields + [T.StructField("run", T.StringType())]))
            .parquet(self.landing)
            .where(F.col("run").isin(*labels))
            .select(*self.schema.fieldNames())
        )

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` body: land the rows, then apply the runs now complete."""
        label = f"batch={int(batch_id):012d}"
        (
            batch.withColumn("run", F.regexp_replace(wall_clock_text("run_ts"), "[^0-9]", ""))
            .write.mode("overwrite")
            .partitionBy("run")
            .parquet(f"{self.landing}/{label}")
        )
        for row in batch.groupBy("run_ts").count().collect():
            if self.store.has_run(row["run_ts"]):
                log.warning("%d rows arrived for run %s, which is already judged; they are not applied", row["count"], row["run_ts"])
        batch.select("run_ts").distinct().write.mode("overwrite").parquet(f"{self.root}/seen/{label}")
        self.apply_complete(final=False)

    def apply_complete(self, final: bool) -> None:
        runs = self._runs_seen()
        if not runs:
            return
        complete = runs if final else runs[:-1]
        pending = [r for r in complete if not self.store.has_run(r)]
        if not pending:
            return
        # Filtering on the run folders prunes partitions before any file is read.
        labels = [r.strftime("%Y%m%d%H%M%S%f") for r in pending]
        landed = self._landed_runs(labels)
        for verdict in verdicts(landed, self.spec.key):
            if self.store.has_run(verdict.run_ts):
                continue
            if not verdict.accepted:
                log.warning("rejected run %s: %s", verdict.run_ts, verdict.reason)
                self.store.reject(verdict.run_ts, verdict.reason)
                continue
            self.store.apply_or_reject(stage(run_rows(landed, verdict.run_ts), self.spec), verdict.run_ts)

    def run(self, source: DataFrame, checkpoint: str, input_complete: bool = False) -> HistoryStore:
        """Drain the stream (available-now trigger).

        With ``input_complete`` the input has ended, so the last run seen is
        complete too and is applied; otherwise it waits for a later run. Rows
        that arrive for a run already judged are logged and change nothing.
        """
        query = (
            source.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if input_complete:
            self.apply_complete(final=True)
        return self.store
