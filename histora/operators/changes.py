"""Classifying one extract run against the open versions of a history.

One full outer join on the business key covers the three questions the
classic formulation answers with three joins (new or changed keys to insert,
changed keys to close, missing keys to close). Each joined row carries both
sides, so the change set, the versions closed by the run and the new set of
open versions all come out of one materialised result.

For every key:

=============  ==========  ========  =========================================
open version?  in run?     changed?  outcome
=============  ==========  ========  =========================================
no             yes         n/a       insert: a new open version
yes            yes         no        nothing; stays open
yes            yes         yes       update (close the old one) and insert
yes            no          n/a       delete (close it), when ``close_missing``
=============  ==========  ========  =========================================
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histora.functions.fingerprint import version_id
from histora.functions.timestamps import ts_lit
from histora.spec import ScdSpec

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def open_rows(history: DataFrame) -> DataFrame:
    """Versions whose end is NULL, whatever their flag says."""
    return history.where(F.col("valid_to").isNull())


def _changed(spec: ScdSpec, run_ts: Column) -> Column:
    if spec.effective_time:
        return F.col("n__effective").isNotNull() & (F.col("n__effective") > F.col("o_valid_from"))
    if spec.compare == "values":
        same = F.lit(True)
        for c in spec.tracked:
            same = same & F.upper(F.col("o_" + c)).eqNullSafe(F.col("n_" + c))
        return ~same
    same = F.col("n_row_hash") == F.col("o_row_hash")
    for i in range(len(spec.earlier_tracked)):
        same = same | (F.col(f"n__hash_{i}") == F.col("o_row_hash"))
    return ~F.coalesce(same, F.lit(False))


def classify(staged: DataFrame, open_: DataFrame, spec: ScdSpec, run_ts: dt.datetime) -> DataFrame:
    """Join a staged run with the open versions and tag every key.

    Output: the key, ``n_*`` (run side), ``o_*`` (open-version side) and the
    booleans ``is_insert``, ``is_update``, ``is_delete``, ``is_kept`` plus
    ``start`` (start of the new version) and ``close_at`` (end of the old one).
    """
    key = list(spec.key)
    T_ = ts_lit(run_ts)
    new_side = staged.select(
        *key,
        *[F.col(c).alias("n_" + c) for c in staged.columns if c not in key],
        F.lit(True).alias("_in_run"),
    )
    keep_old = [spec.surrogate_key] if spec.surrogate_key else []
    keep_old += list(spec.tracked) + ["row_hash", "scd_id", "updated_at", "valid_from"]
    old_side = open_.select(
        *key,
        *[F.col(c).alias("o_" + c) for c in keep_old],
        F.lit(True).alias("_is_open"),
    )
    joined = new_side.join(old_side, key, "full_outer")
    in_run = F.coalesce(F.col("_in_run"), F.lit(False))
    is_open = F.coalesce(F.col("_is_open"), F.lit(False))
    changed = is_open & in_run & _changed(spec, T_)
    if spec.effective_time:
        start = F.when(changed, F.col("n__effective")).otherwise(
            F.coalesce(F.col("n__effective"), T_)
        )
        close_at = F.when(in_run, F.col("n__effective")).otherwise(T_)
    else:
        start = T_
        close_at = T_
    delete = is_open & ~in_run & F.lit(bool(spec.close_missing))
    # One projection (not a chain of withColumn calls) keeps plan analysis to one pass.
    kept = [c for c in joined.columns if c not in ("_in_run", "_is_open")]
    return joined.select(
        *kept,
        changed.alias("is_update"),
        (in_run & (~is_open | changed)).alias("is_insert"),
        delete.alias("is_delete"),
        (is_open & ~changed & ~delete).alias("is_kept"),
        F.when(in_run, start).alias("start"),
        F.when(changed | delete, close_at).alias("close_at"),
    )


def _flag(spec: ScdSpec, value: str | None):
    return [F.lit(value).alias(spec.current_flag)] if spec.current_flag else []


def change_rows(classified: DataFrame, spec: ScdSpec, run_ts: dt.datetime, key_types: dict) -> DataFrame:
    """The change set: 0-2 tagged rows per key, emitted with one ``inline``."""
    key = list(spec.key)
    T_ = ts_lit(run_ts)
    sk = spec.surrogate_key

    def record(kind, cond, sk_col, tracked_from, hash_col, scd, upd, vfrom, vto, flag):
        fields = [T_.alias("run_ts"), F.when(cond, F.lit(kind)).alias("change_type")]
        if sk:
            fields.append(sk_col.cast("long").alias(sk))
        fields += [F.col(k).alias(k) for k in key]
        for c in spec.tracked:
            src = F.col(tracked_from + c) if tracked_from else F.lit(None).cast(key_types[c])
            fields.append(src.alias(c))
        fields += [
            hash_col.cast("string").alias("row_hash"),
            scd.alias("scd_id"),
            upd.alias("updated_at"),
            vfrom.alias("valid_from"),
            vto.alias("valid_to"),
        ]
        if spec.current_flag:
            fields.append(F.lit(flag).alias(spec.current_flag))
        return F.struct(*fields)

    null_ts = F.lit(None).cast(T.TimestampNTZType())
    sk_new = F.col(sk) if sk else None
    sk_old = F.col("o_" + sk) if sk else None
    ins = record(
        INSERT, F.col("is_insert"), sk_new, "n_", F.col("n_row_hash"),
        version_id(key, F.col("start")), F.col("start"), F.col("start"), null_ts, "Y",
    )
    upd = record(
        UPDATE, F.col("is_update"), sk_old, "n_", F.col("n_row_hash"),
        F.col("o_scd_id"), T_, F.col("o_valid_from"), F.col("close_at"), "N",
    )
    dele = record(
        DELETE, F.col("is_delete"), sk_old, None, F.lit(None).cast("string"),
        F.col("o_scd_id"), T_, F.col("o_valid_from"), F.col("close_at"), "N",
    )
    entries = F.filter(F.array(ins, upd, dele), lambda r: r["change_type"].isNotNull())
    return classified.where(F.col("is_insert") | F.col("is_update") | F.col("is_delete")).select(
        F.inline(entries)
    )


def closed_versions(classified: DataFrame, spec: ScdSpec) -> DataFrame:
    """Open versions the run closes: old values, new end, flag 'N'."""
    sk = [F.col("o_" + spec.surrogate_key).alias(spec.surrogate_key)] if spec.surrogate_key else []
    return classified.where(F.col("is_update") | F.col("is_delete")).select(
        *sk,
        *spec.key,
        *[F.col("o_" + c).alias(c) for c in spec.tracked],
        F.col("o_row_hash").alias("row_hash"),
        F.col("o_scd_id").alias("scd_id"),
        F.col("o_updated_at").alias("updated_at"),
        F.col("o_valid_from").alias("valid_from"),
        F.col("close_at").alias("valid_to"),
        *_flag(spec, "N"),
    )


def open_versions_after(classified: DataFrame, spec: ScdSpec) -> DataFrame:
    """Open versions after the run: kept ones as they were, plus the inserted ones."""
    key = list(spec.key)
    kept = F.col("is_kept")

    def pick(new, old):
        return F.when(kept, F.col(old)).otherwise(new if isinstance(new, Column) else F.col(new))

    sk = []
    if spec.surrogate_key:
        s = spec.surrogate_key
        sk = [pick(F.col(s), "o_" + s).cast("long").alias(s)]
    return classified.where(kept | F.col("is_insert")).select(
        *sk,
        *key,
        *[pick("n_" + c, "o_" + c).alias(c) for c in spec.tracked],
        pick(F.col("n_row_hash").cast("string"), "o_row_hash").alias("row_hash"),
        pick(version_id(key, F.col("start")), "o_scd_id").alias("scd_id"),
        pick(F.col("start"), "o_updated_at").alias("updated_at"),
        pick(F.col("start"), "o_valid_from").alias("valid_from"),
        F.lit(None).cast(T.TimestampNTZType()).alias("valid_to"),
        *_flag(spec, "Y"),
    )
