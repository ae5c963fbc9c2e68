"""Reports over histories and the change feed: headcount, reconciliation, restatement, replays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histora.operators import changelog
from histora.operators.known_at import value_now_and_then
from histora.operators.stage import stage
from histora.plans import changes, employee, facts, supplier
from histora.plans.builds import built, table_path
from histora.plans.snapshot import staged_types
from histora.plans.store import HistoryStore
from histora.session import new_workspace
from histora.sources.extracts import accepted_runs, run_rows


# ------------------------------------------------------------- headcount
def _month(time: str) -> Column:
    """Months since year 0 up to the first month start that is not before a time."""
    t = F.col(time)
    whole = F.date_trunc("month", t).cast("timestamp_ntz") == t
    return F.year(t) * 12 + F.month(t) - 1 + F.when(whole, 0).otherwise(1)


def monthly_presence(history: DataFrame, key: str) -> DataFrame:
    """Per calendar month: keys present at its start and end, those that joined and those that left.

    A key is present while any of its versions is valid. Versions are first reduced to the month starts they
    cover, then to one row per key and first month, so that a key with many versions stays small.
    """
    spans = history.select(key, _month("valid_from").alias("first"), _month("valid_to").alias("end")).where("end is null or first < end")
    spans = spans.groupBy(key, "first").agg(F.max(F.coalesce("end", F.lit(2**31 - 1))).alias("end"))
    earlier = F.max("end").over(Window.partitionBy(key).orderBy("first").rowsBetween(Window.unboundedPreceding, -1))
    following = F.lead("first").over(Window.partitionBy(key).orderBy("first"))
    reached = F.max("end").over(Window.partitionBy(key).orderBy("first"))
    marked = spans.select("first", earlier.alias("earlier"), following.alias("following"), reached.alias("reached"))
    # A stay starts where nothing before reaches it, and ends where nothing after continues it.
    joined = marked.where("earlier is null or earlier < first").select(F.col("first").alias("at"), F.lit(1).alias("joiners"), F.lit(0).alias("leavers"))
    left = marked.where("(following is null or following > reached) and reached < 2147483647").select(
        F.col("reached").alias("at"), F.lit(0).alias("joiners"), F.lit(1).alias("leavers")
    )
    # Someone who first counts at the start of month m has joined in month m - 1.
    moves = joined.unionByName(left).groupBy((F.col("at") - 1).alias("m")).agg(F.sum("joiners").alias("joiners"), F.sum("leavers").alias("leavers"))
    low, high = F.min("valid_from"), F.max(F.greatest("valid_from", "valid_to"))
    range_ = history.agg(*[(F.year(t) * 12 + F.month(t) - 1).alias(name) for t, name in ((low, "low"), (high, "high"))])
    months = range_.where("low is not null").select("low", F.explode(F.sequence(F.col("low") - 1, "high")).alias("m"))
    filled = months.join(moves, "m", "left").select("m", "low", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("joiners", "leavers")])
    closing = F.sum(F.col("joiners") - F.col("leavers")).over(Window.orderBy("m"))  # one row for each month
    return filled.withColumn("closing", closing).where("m >= low").select(
        F.make_date((F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)).alias("month"),
        (F.col("closing") - F.col("joiners") + F.col("leavers")).alias("opening"),
        "joiners", "leavers", "closing",
    )


def headcount_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees at the start and end of every month, imported years included."""
    return monthly_presence(employee.build_migration(spark, source_dir).history(), "employee_id")


# -------------------------------------------------- change feed, extracts
def build_feed_comparison(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Every employee at every run time in the feed and in the extract, and counts of how they agree."""

    def make(_folder: str) -> tuple[DataFrame, DataFrame]:
        extract = employee.employee_extract(spark, source_dir)
        times = [r[0] for r in extract.select("run_ts").distinct().collect()]
        valid = changelog.valid_changes(changes.employee_changes(spark, source_dir), "employee_id")
        state = changelog.state_at_cutoffs(valid, "employee_id", times, drop_deleted=False) if times else valid.withColumn("run_ts", F.col("changed_at")).limit(0)
        columns = [*employee.NAMES, "department"]
        fed = state.select("run_ts", "employee_id", "op", *[F.col(c).alias(f"_{c}") for c in columns])
        both = extract.select("run_ts", "employee_id", *columns, F.lit(True).alias("listed")).join(fed, ["run_ts", "employee_id"], "full")

        def equal(names) -> Column:
            return F.bool_or(F.forall(F.array(*[F.col(c).eqNullSafe(F.col(f"_{c}")) for c in names]), lambda same: same))

        per_key = both.groupBy("run_ts", "employee_id").agg(
            F.max("listed").alias("listed"), F.max("op").alias("op"), equal(employee.NAMES).alias("names"), equal(["department"]).alias("department")
        )
        presence = (
            F.when(F.col("listed").isNull(), F.when(F.col("op") != "D", "feed_only"))
            .when(F.col("op").isNull(), "extract_only")
            .when(F.col("op") == "D", "deleted_in_feed")
            .otherwise("both")
        )
        judged = per_key.withColumn("presence", presence).where(F.col("presence").isNotNull())
        in_both = F.col("presence") == "both"
        out = new_workspace(spark, "feed-and-extracts")
        judged.select(
            "run_ts", "employee_id", "presence", F.when(in_both, F.col("names")).alias("names_equal"), F.when(in_both, F.col("department")).alias("department_equal")
        ).write.parquet(f"{out}/rows")
        rows = spark.read.parquet(f"{out}/rows")
        rows.groupBy("run_ts", "presence", "names_equal", "department_equal").agg(F.count("*").alias("employees")).write.parquet(f"{out}/summary")
        return rows, spark.read.parquet(f"{out}/summary")

    inputs = [table_path(source_dir, "employee_changes"), table_path(source_dir, "employee_extract")]
    return built(spark, "feed_and_extracts", inputs, make)


def change_feed_vs_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the state rebuilt from the change feed and the extracts disagree, per run and employee."""
    return build_feed_comparison(spark, source_dir)[0]


# ----------------------------------------------------------- restatement
def receipts_department_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts whose department was another one by what was known when they were loaded."""
    valid = changelog.valid_changes(changes.employee_changes(spark, source_dir), "employee_id")
    known = valid.select(
        F.col("employee_id").alias("key"), F.col("changed_at").alias("at"), F.col("change_id").alias("id"),
        F.col("received_at").alias("arrived"), F.when(F.col("op") != "D", F.col("department")).alias("value"),
    )
    receipts = facts.receipts(spark, source_dir).where(F.col("employee_id").isNotNull())
    asked = receipts.select(F.col("employee_id").alias("key"), F.col("received_ts").alias("at"), F.col("receipt_id").alias("id"), F.col("loaded_at").alias("arrived"))
    differing = value_now_and_then(known, asked).where(~F.col("now").eqNullSafe(F.col("then")))
    restated = differing.select(F.col("id").alias("receipt_id"), F.col("then").alias("department_at_load"), F.col("now").alias("department_now"))
    return receipts.join(restated, "receipt_id").select(
        "receipt_id", "employee_id", "received_ts", "loaded_at", "department_at_load", "department_now", "amount", "currency"
    )


# --------------------------------------------------------------- replays
def table_state(df: DataFrame) -> tuple:
    """Number of rows and sums over hashes of whole rows: equal for equal tables, in whatever order."""
    low, high = F.xxhash64(*df.columns), F.xxhash64(F.lit("again"), *df.columns)
    return tuple(df.agg(F.count("*"), F.sum(low.cast("decimal(38,0)")), F.sum(high.cast("decimal(38,0)"))).first())


def build_replay(spark: SparkSession, source_dir: str) -> tuple[DataFrame, HistoryStore]:
    """Apply every accepted supplier run twice in a row; one logged row for each application."""
    spec = supplier.SUPPLIER

    def make(_folder: str) -> tuple[DataFrame, HistoryStore]:
        extract = supplier.supplier_extract(spark, source_dir)
        root = new_workspace(spark, "supplier-replay")
        store = HistoryStore(spark, f"{root}/history", spec, staged_types(extract, spec), source="supplier")
        before = table_state(store.history())
        schema = "run_ts timestamp_ntz, attempt int, inserts long, updates long, deletes long, versions long, changed boolean"
        spark.createDataFrame([], schema).write.parquet(f"{root}/applications")
        for run_ts in accepted_runs(extract, spec.key):
            for attempt in (1, 2):
                done = store.apply(stage(run_rows(extract, run_ts), spec), run_ts, again=True)
                after = table_state(store.history())
                row = (run_ts, attempt, done.inserts, done.updates, done.deletes, after[0], after != before)
                spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{root}/applications")
                before = after
        return spark.read.schema(schema).parquet(f"{root}/applications"), store

    return built(spark, "supplier_replay", [table_path(source_dir, "supplier_extract")], make, settings=spec)


def history_replay_idempotence(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each of two applications of every accepted supplier run changed."""
    return build_replay(spark, source_dir)[0]


# ------------------------------------------------------- reference SQL
# Reference SQL (DuckDB dialect, views named after the source tables).
HEADCOUNT_SQL = "WITH" + employee._migration_cte() + """, months AS (
  SELECT unnest(generate_series(date_trunc('month', min(valid_from)), date_trunc('month', max(greatest(valid_from, valid_to))),
                                INTERVAL 1 MONTH)) AS s FROM m_history
), present AS (
  SELECT DISTINCT t.s, h.employee_id FROM (SELECT s FROM months UNION SELECT s + INTERVAL 1 MONTH FROM months) t
  JOIN m_history h ON h.valid_from <= t.s AND (h.valid_to IS NULL OR h.valid_to > t.s)
)
SELECT CAST(m.s AS DATE) AS month,
       (SELECT count(*) FROM present p WHERE p.s = m.s) AS opening,
       (SELECT count(*) FROM present p WHERE p.s = m.s + INTERVAL 1 MONTH
          AND p.employee_id NOT IN (SELECT employee_id FROM present q WHERE q.s = m.s)) AS joiners,
       (SELECT count(*) FROM present p WHERE p.s = m.s
          AND p.employee_id NOT IN (SELECT employee_id FROM present q WHERE q.s = m.s + INTERVAL 1 MONTH)) AS leavers,
       (SELECT count(*) FROM present p WHERE p.s = m.s + INTERVAL 1 MONTH) AS closing
FROM months m"""

FEED_VS_EXTRACTS_SQL = "WITH" + changes._APPLICABLE_CTE + """, times AS (SELECT DISTINCT run_ts FROM employee_extract
), state AS (
  SELECT t.run_ts, a.* FROM times t JOIN applicable a ON a.changed_at < t.run_ts
  QUALIFY row_number() OVER (PARTITION BY t.run_ts, a.employee_id ORDER BY a.changed_at DESC, a.change_id DESC) = 1
), judged AS (
  SELECT run_ts, employee_id, bool_or(e.run_ts IS NOT NULL) AS listed, any_value(s.op) AS op,
         bool_or(e.employee_first_name IS NOT DISTINCT FROM s.employee_first_name
                 AND e.employee_last_name IS NOT DISTINCT FROM s.employee_last_name) AS names,
         bool_or(e.department IS NOT DISTINCT FROM s.department) AS dept
  FROM employee_extract e FULL JOIN state s USING (run_ts, employee_id) GROUP BY ALL
), named AS (
  SELECT *, CASE WHEN NOT listed THEN 'feed_only' WHEN op IS NULL THEN 'extract_only'
                 WHEN op = 'D' THEN 'deleted_in_feed' ELSE 'both' END AS presence
  FROM judged WHERE listed OR op <> 'D'
)
SELECT run_ts, employee_id, presence, CASE WHEN presence = 'both' THEN names END AS names_equal,
       CASE WHEN presence = 'both' THEN dept END AS department_equal
FROM named"""

RESTATEMENT_SQL = "WITH" + changes._APPLICABLE_CTE + """, valid AS (
  SELECT * FROM deduped WHERE employee_id IS NOT NULL AND op IN ('I', 'U', 'D')
), rcpt AS (SELECT DISTINCT * FROM receipts WHERE employee_id IS NOT NULL
), told AS (
  SELECT r.receipt_id,
         arg_max(struct_pack(d := CASE WHEN c.op <> 'D' THEN c.department END), (c.changed_at, c.change_id)) AS now,
         arg_max(struct_pack(d := CASE WHEN c.op <> 'D' THEN c.department END), (c.changed_at, c.change_id))
           FILTER (WHERE c.received_at <= r.loaded_at) AS at_load
  FROM rcpt r JOIN valid c ON c.employee_id = r.employee_id AND c.changed_at <= r.received_ts GROUP BY r.receipt_id
)
SELECT r.receipt_id, r.employee_id, r.received_ts, r.loaded_at, t.at_load.d AS department_at_load, t.now.d AS department_now,
       r.amount, r.currency
FROM rcpt r JOIN told t USING (receipt_id) WHERE t.at_load.d IS DISTINCT FROM t.now.d"""

REPLAY_SQL = "WITH" + supplier._SUPPLIER_CHANGES_CTE + """, counts AS (
  SELECT a.run_ts, count(*) FILTER (WHERE change_type = 'insert') AS inserts, count(*) FILTER (WHERE change_type = 'update') AS updates,
         count(*) FILTER (WHERE change_type = 'delete') AS deletes, count(change_type) AS n
  FROM acc a LEFT JOIN changes c USING (run_ts) GROUP BY a.run_ts
)
SELECT run_ts, attempt, inserts * first AS inserts, updates * first AS updates, deletes * first AS deletes,
       (SELECT count(*) FROM history h WHERE h.valid_from <= c.run_ts) AS versions, first = 1 AND n > 0 AS changed
FROM counts c CROSS JOIN (VALUES (1, 1), (2, 0)) t(attempt, first)"""
