"""Point-in-time surrogate key lookup: which version was valid when a fact happened.

A fact row with business key ``id`` and business time ``ts`` gets the key of
the version with that id and ``valid_from <= ts < valid_to`` (open versions
never end), or the unknown member's key 0. Where versions overlap, the one
with the latest start (then the largest key) wins.

The join is an equi-join on the business key with the interval as an extra
condition. Facts are usually skewed (a few suppliers deliver most goods), so:

* when the version table is proven small (counted against a row limit), it is
  broadcast and the facts are never shuffled for the join;
* otherwise the hot keys are found with one pre-aggregated count, their facts
  are spread over ``salt_buckets`` salt values and their versions copied into
  every bucket, so no single task receives a hot key's facts.

Facts are moved once for all large version tables that share a business key, and
the choice among overlapping versions is made where they were joined. Facts are
expected to be unique on ``fact_key``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histora.operators.dimension import UNKNOWN_KEY
from histora.session import ensure_checkpoint_dir

# Version tables with at most this many rows are broadcast to the lookup.
BROADCAST_VERSIONS = 2_000_000
# A key with more than this share of the facts is salted.
HOT_SHARE = 0.01
SALT_BUCKETS = 32


def _hot_keys(facts: DataFrame, id_col: str, share: float) -> list:
    ensure_checkpoint_dir(facts.sparkSession)
    # The counts give the total too, so the facts are read once for both.
    counts = facts.groupBy(id_col).count().checkpoint()
    total = counts.agg(F.sum("count")).first()[0] or 0
    hot = counts.where(F.col(id_col).isNotNull() & (F.col("count") > max(int(total * share), 1)))
    return [r[0] for r in hot.select(id_col).collect()]


@dataclass(frozen=True)
class Side:
    """One dimension to look up: facts' ``id_col`` against a history's versions."""

    versions: DataFrame
    id_col: str
    version_id_col: str
    surrogate_key: str
    out_col: str


def _join_versions(facts: DataFrame, side: Side, i: int, ts_col: str, hot: list | None, salt_buckets: int) -> DataFrame:
    """Left join with a side's versions; ``hot`` is None when they are to be broadcast."""
    v = _versions(side, i)
    in_interval = (F.col(f"_vfrom{i}") <= F.col(ts_col)) & (
        F.col(f"_vto{i}").isNull() | (F.col(ts_col) < F.col(f"_vto{i}"))
    )
    same_id = F.col(side.id_col) == F.col(f"_vid{i}")
    if hot is None:
        return facts.join(F.broadcast(v), same_id & in_interval, "left")
    v_hot = F.col(f"_vid{i}").isin(hot) if hot else F.lit(False)
    salts = F.when(v_hot, F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    salted = v.withColumn(f"_vsalt{i}", F.explode(salts))
    return facts.join(salted, same_id & (F.col("_salt") == F.col(f"_vsalt{i}")) & in_interval, "left")


def _versions(side: Side, i: int) -> DataFrame:
    return side.versions.select(
        F.col(side.version_id_col).alias(f"_vid{i}"),
        F.col(side.surrogate_key).alias(f"_vsk{i}"),
        F.col("valid_from").alias(f"_vfrom{i}"),
        F.col("valid_to").alias(f"_vto{i}"),
    )


def _salt(id_col: str, fact_key: str, hot: list, salt_buckets: int):
    is_hot = F.col(id_col).isin(hot) if hot else F.lit(False)
    # NULL ids never match; spreading them by fact key keeps them off one task.
    spread = F.col(id_col).isNull() | F.coalesce(is_hot, F.lit(False))
    return F.when(spread, F.pmod(F.xxhash64(F.col(fact_key)), F.lit(salt_buckets)).cast("int")).otherwise(0)


def lookup_keys(
    facts: DataFrame,
    sides: list[Side],
    fact_key: str,
    ts_col: str,
    broadcast_rows: int = BROADCAST_VERSIONS,
    salt_buckets: int = SALT_BUCKETS,
    hot_share: float = HOT_SHARE,
) -> DataFrame:
    """Add one surrogate key column per side, valid at ``ts_col``, else 0.

    All sides are joined first and the winners are picked in one aggregation.
    """
    joined, together = facts, [fact_key]
    large: dict[str, list[int]] = {}
    for i, side in enumerate(sides):
        if side.versions.count() <= broadcast_rows:
            joined = _join_versions(joined, side, i, ts_col, None, salt_buckets)
        else:
            large.setdefault(side.id_col, []).append(i)
    for id_col, places in large.items():
        hot = _hot_keys(facts, id_col, hot_share)
        joined = joined.withColumn("_salt", _salt(id_col, fact_key, hot, salt_buckets))
        for i in places:
            joined = _join_versions(joined, sides[i], i, ts_col, hot, salt_buckets)
        # A fact's rows are together already where these two are, so grouping by them too moves nothing.
        together = [id_col, "_salt", fact_key]
    fact_cols = [c for c in facts.columns if c not in together]
    picks = []
    for i, side in enumerate(sides):
        best = F.max_by(F.col(f"_vsk{i}"), F.struct(F.col(f"_vfrom{i}"), F.col(f"_vsk{i}")))
        picks.append(F.coalesce(best, F.lit(UNKNOWN_KEY)).cast("long").alias(side.out_col))
    picked = joined.groupBy(*together).agg(*[F.first(c).alias(c) for c in fact_cols], *picks)
    return picked.select(fact_key, *[c for c in facts.columns if c != fact_key], *[side.out_col for side in sides])


def miss_reasons(
    looked_up: DataFrame,
    versions: DataFrame,
    fact_key: str,
    id_col: str,
    key_col: str,
    side: str,
    version_id_col: str,
    broadcast_rows: int = BROADCAST_VERSIONS,
) -> DataFrame:
    """Why facts fell back to the unknown member: NULL id, unknown id, or no
    version valid at the fact's time.

    NULL ids are answered without a join (they would all meet in one task);
    the distinct known ids are broadcast when counted under the limit.
    """
    misses = looked_up.where(F.col(key_col) == UNKNOWN_KEY).select(fact_key, id_col)
    null_ids = misses.where(F.col(id_col).isNull()).select(
        fact_key, F.lit(side).alias("side"), F.lit("null_id").alias("reason")
    )
    known = versions.select(F.col(version_id_col).alias("_known")).distinct()
    if known.count() <= broadcast_rows:
        known = F.broadcast(known)
    with_id = misses.where(F.col(id_col).isNotNull()).join(known, F.col(id_col) == F.col("_known"), "left")
    return null_ids.unionByName(
        with_id.select(
            fact_key,
            F.lit(side).alias("side"),
            F.when(F.col("_known").isNull(), "unknown_id").otherwise("no_version_at_time").alias("reason"),
        )
    )
