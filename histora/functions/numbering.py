"""Dense, reproducible sequence numbers without a single-partition window.

``row_number() over (order by k)`` moves every row into one task. Here the
rows are range-partitioned on the order columns and sorted inside each
partition, then written as a reliable checkpoint so that partition contents
cannot move between the two passes. One small aggregate counts the rows to be
numbered per partition (one row per partition reaches the driver); their
prefix sums become a literal array, and each row's number is its partition's
offset plus its position inside the partition. Numbers are dense, follow the
order columns exactly, and do not depend on how the input was split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histora.session import ensure_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id() = partition << 33 | position


def max_key(df: DataFrame, col: str) -> int:
    """Largest value of ``col`` over all rows, 0 when there are none."""
    row = df.agg(F.max(F.col(col).cast("long")).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def dense_number(
    df: DataFrame,
    order_cols: Sequence[str],
    name: str,
    after: int = 0,
    where: Column | None = None,
) -> DataFrame:
    """Add ``name`` = after + 1, after + 2, ... in ``order_cols`` order (see below)."""
    return dense_number_with_counts(df, order_cols, name, after, where)[0]


def dense_number_with_counts(
    df: DataFrame,
    order_cols: Sequence[str],
    name: str,
    after: int = 0,
    where: Column | None = None,
    counts: dict[str, Column] | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Number rows densely and count conditions in the same pass.

    ``name`` = after + 1, after + 2, ... in ``order_cols`` order. With ``where``, only the rows satisfying it are numbered (the others get
    NULL there); the order columns must then identify those rows uniquely or
    ties are broken arbitrarily. ``counts`` maps names to boolean columns
    whose true rows are counted over the whole input. Returns the checkpointed
    DataFrame (range-partitioned and sorted on ``order_cols``) and the counts.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    selected = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    flagged = df.withColumn("_numbered", selected)
    ranged = (
        flagged.repartitionByRange(*order_cols)
        .sortWithinPartitions(F.col("_numbered").desc(), *order_cols)
        .checkpoint(eager=True)
    )
    pid = F.spark_partition_id()
    extra = dict(counts or {})
    aggs = [F.count_if(F.col("_numbered")).alias("_n")]
    aggs += [F.count_if(F.coalesce(c, F.lit(False))).alias(k) for k, c in extra.items()]
    per_part = ranged.groupBy(pid.alias("p")).agg(*aggs).collect()
    totals = {k: sum(int(r[k]) for r in per_part) for k in extra}
    counts = {int(r["p"]): int(r["_n"]) for r in per_part if r["_n"]}
    n_parts = max(counts) + 1 if counts else 0
    offsets, running = [], int(after)
    for p in range(n_parts):
        offsets.append(running)
        running += int(counts.get(p, 0))
    position = F.monotonically_increasing_id() - F.shiftleft(
        pid.cast("long"), _POSITION_BITS
    )
    if offsets:
        table = F.array(*[F.lit(o).cast("long") for o in offsets])
        base = F.try_element_at(table, pid + 1)
    else:
        base = F.lit(int(after)).cast("long")
    number = F.when(F.col("_numbered"), base + position + F.lit(1)).cast("long")
    return ranged.withColumn(name, number).drop("_numbered"), totals
