"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histora.session import ensure_checkpoint_dir

BROADCAST_ROWS = 200_000
_BUCKETS = 1_000_000
_trim = getattr(ctypes.pythonapi, "malloc_trim", None)  # only some C libraries have it


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when the (materialised, narrow) side has at most ``rows`` rows.

    A larger side is returned as it is, so that the join shuffles both sides.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def hash_sample(df: DataFrame, by: Column, rows: int) -> DataFrame:
    """About ``rows`` rows, chosen by a hash of ``by``; all when there are fewer.

    The choice depends on the rows alone, not on their order or partitions.
    Only for fitting models.
    """
    total = df.count()
    if total <= rows:
        return df
    share = int(_BUCKETS * rows / total)
    return df.where(F.pmod(F.xxhash64(by, F.lit(17)), F.lit(_BUCKETS)) < share)


def hash_sample_each(df: DataFrame, group: str, by: Column, rows: int) -> DataFrame:
    """``hash_sample`` of about ``rows`` rows for each value of ``group``, of which there are few."""
    share = df.groupBy(group).agg((F.lit(_BUCKETS * rows) / F.count("*")).alias("_share"))
    drawn = F.pmod(F.xxhash64(by, F.lit(17)), F.lit(_BUCKETS)) < F.col("_share")
    return df.join(F.broadcast(share), group).where(drawn).drop("_share")


def strings(column: pa.Array) -> list[str]:
    """A column of texts as strings, nulls as empty texts."""
    return [t or "" for t in column.to_pylist()]


def texts_of(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    """The strings of a batch's text column."""
    return strings(batch.column(name))


def release_memory() -> None:
    """Give free memory back to the machine: a Python worker lives on after its task, beside others."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def small_batches[T: (pa.RecordBatch, pa.Array)](batches: Iterator[T], rows: int = 512) -> Iterator[T]:
    """Cut Arrow batches or columns, so that Python objects are made for few rows at a time.

    After the last one, free memory goes back to the machine.
    """
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
    release_memory()
