"""Dimensions: history presented for joining facts.

A dimension row is a history version without its fingerprint and version id,
with an inclusive end (history end minus 1 ms, or the far-future sentinel
while open). A full build adds one unknown member (surrogate key 0) that facts
without a matching version point to. Later refreshes load only the versions
opened or closed after the dimension's high-water mark and upsert them by
surrogate key; no row is ever deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histora.functions.timestamps import SENTINEL_TEXT, inclusive_end, ts_lit
from histora.spec import ScdSpec

# Columns that exist only for keeping history; dimensions do not show them.
TECHNICAL_COLUMNS = ("row_hash", "scd_id")
AUDIT_COLUMNS = ("updated_at", "valid_from", "valid_to")
UNKNOWN_KEY = 0


def drop_columns(df: DataFrame, names) -> DataFrame:
    """Drop columns by name, ignoring case."""
    lowered = {n.lower() for n in names}
    return df.select(*[c for c in df.columns if c.lower() not in lowered])


def business_columns(df: DataFrame, spec: ScdSpec) -> DataFrame:
    """History minus every technical and audit column (flag included)."""
    drop = list(TECHNICAL_COLUMNS) + list(AUDIT_COLUMNS)
    if spec.current_flag:
        drop.append(spec.current_flag)
    return drop_columns(df, drop)


def validity_columns(history: DataFrame, spec: ScdSpec) -> list[Column]:
    cols = [
        F.col("updated_at"),
        F.col("valid_from"),
        inclusive_end("valid_to").alias("valid_to"),
    ]
    if spec.current_flag:
        cols.append(F.col(spec.current_flag))
    return cols


def dimension_rows(history: DataFrame, spec: ScdSpec) -> DataFrame:
    """Every history version shaped as a dimension row (no unknown member)."""
    if not spec.surrogate_key:
        raise ValueError("a dimension needs a surrogate key")
    business = [c for c in business_columns(history, spec).columns]
    return history.select(*business, *validity_columns(history, spec))


def _default_for(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("N/A")
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.lit(0).cast(dtype)
    return F.lit(None).cast(dtype)


def unknown_member(
    dimension_schema: T.StructType,
    spark,
    spec: ScdSpec,
    built_at: dt.datetime,
    overrides: dict | None = None,
) -> DataFrame:
    """The one row that stands for 'no matching version'.

    Business columns get a default by type: 'N/A' for strings, 0 for int and
    bigint, a typed NULL otherwise. ``overrides`` (names matched ignoring case)
    replace defaults with a value cast to the column's type, or a Column.
    Audit columns are not overridable.
    """
    audit = {c.lower() for c in AUDIT_COLUMNS}
    if spec.current_flag:
        audit.add(spec.current_flag.lower())
    wanted = {k.lower(): v for k, v in (overrides or {}).items()}
    bad = set(wanted) & audit
    if bad:
        raise ValueError(f"audit columns cannot be overridden: {sorted(bad)}")
    names = {f.name.lower() for f in dimension_schema.fields}
    unknown = set(wanted) - names
    if unknown:
        raise ValueError(f"no such dimension columns: {sorted(unknown)}")
    cols = []
    for f in dimension_schema.fields:
        name = f.name.lower()
        if name == "valid_to":
            value = ts_lit(SENTINEL_TEXT)
        elif name in ("updated_at", "valid_from"):
            value = ts_lit(built_at)
        elif spec.current_flag and name == spec.current_flag.lower():
            value = F.lit("Y")
        elif name in wanted:
            v = wanted[name]
            value = (v if isinstance(v, Column) else F.lit(v)).cast(f.dataType)
        else:
            value = _default_for(f.dataType)
        cols.append(value.cast(f.dataType).alias(f.name))
    return spark.range(1).select(*cols)


def build_dimension(
    history: DataFrame, spec: ScdSpec, built_at: dt.datetime, overrides: dict | None = None
) -> DataFrame:
    """Full build: every version plus the unknown member."""
    rows = dimension_rows(history, spec)
    return rows.unionByName(
        unknown_member(rows.schema, history.sparkSession, spec, built_at, overrides)
    )


def high_water_mark(dimension: DataFrame, spec: ScdSpec) -> Column:
    """Aggregate: latest end held, or latest start where the end is the sentinel.

    The unknown member is left out, so an empty dimension gives NULL.
    """
    end = F.nullif(F.col("valid_to"), ts_lit(SENTINEL_TEXT))
    return F.max(
        F.when(F.col(spec.surrogate_key) != UNKNOWN_KEY, F.coalesce(end, F.col("valid_from")))
    )


def mark_of(dimension: DataFrame, spec: ScdSpec):
    return dimension.agg(high_water_mark(dimension, spec).alias("m")).first()["m"]


def delta_rows(history: DataFrame, spec: ScdSpec, mark: dt.datetime | None) -> DataFrame:
    """History versions opened or closed after ``mark``, as dimension rows.

    Written as ``end > mark OR (end IS NULL AND start > mark)`` so that both
    predicates reach the Parquet scan; ``coalesce(end, start) > mark`` would not.
    """
    if mark is None:
        return dimension_rows(history, spec)
    m = ts_lit(mark)
    changed = (F.col("valid_to") > m) | (F.col("valid_to").isNull() & (F.col("valid_from") > m))
    return dimension_rows(history.where(changed), spec)


def upsert(dimension: DataFrame, delta: DataFrame, spec: ScdSpec, broadcast_limit: int | None = None) -> DataFrame:
    """Replace rows by surrogate key and add new ones; nothing is removed.

    With ``broadcast_limit``, the delta's keys are broadcast to the anti join
    when the caller has counted at most that many of them.
    """
    sk = spec.surrogate_key
    keys = delta.select(sk)
    if broadcast_limit is not None:
        keys = F.broadcast(keys)
    return dimension.join(keys, sk, "left_anti").unionByName(delta.select(*dimension.columns))


def current_rows(dimension: DataFrame, spec: ScdSpec) -> DataFrame:
    """Rows flagged current, without the unknown member."""
    return dimension.where(
        (F.col(spec.current_flag) == "Y") & (F.col(spec.surrogate_key) != UNKNOWN_KEY)
    )
