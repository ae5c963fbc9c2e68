"""Exact duplicates by two-pass Bloom filtering.

The first pass hashes every text and counts, in a fixed-size table of slots,
which slots were hit at least twice. The second pass looks every hash up: a
text with a slot that was hit once is certainly unique and passes straight
through. Only texts that may be repeated are shuffled and grouped.

The slot table has a fixed upper size. Beyond its capacity more unique texts
are shuffled; the result is the same.

Defined results: a null text counts as empty; texts are equal when they are
identical after each run of blanks, tabs and line ends became one space. Of
equal texts the row with the smallest id stays; a row without an id stays only
if no equal text has one. Repeated rows (same id and text) are one document.
An empty table gives an empty table. Other columns are carried along.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histora.llm.common import broadcast_if_small, materialise

MAX_SLOTS = 1 << 28
MIN_SLOTS = 1 << 16
SLOTS_PER_ROW = 16
PROBES = 3
BUILD_TASKS = 64
_CHUNK = 1 << 13  # bytes of the slot table that are merged in one group


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with its white space normalised, as lower-case hex."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " "), 256)


def _slots(hashes: np.ndarray, size: int) -> list[np.ndarray]:
    """One slot in each of the equal segments of a table with ``size`` slots."""
    segment = size // 4
    bits = hashes.astype(np.uint64)
    out = []
    for probe in range(PROBES):
        bits = (bits ^ (bits >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        out.append(((bits >> np.uint64(20)) & np.uint64(segment - 1)).astype(np.int64) + probe * segment)
    return out


def _repeated_slots(hashes: DataFrame, size: int) -> np.ndarray:
    """Packed bits of the slots that rows of ``hashes`` (column h) hit at least twice."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros(size, dtype=np.uint8)
        for batch in batches:
            for slots in _slots(batch.column("h").to_numpy(zero_copy_only=False), size):
                found, times = np.unique(slots, return_counts=True)
                hits[found] = np.minimum(hits[found] + np.minimum(times, 2), 2)
        once, twice = np.packbits(hits >= 1), np.packbits(hits >= 2)
        starts = [s for s in range(0, len(once), _CHUNK) if once[s : s + _CHUNK].any()]
        yield pa.RecordBatch.from_pydict(
            {
                "chunk": pa.array([s // _CHUNK for s in starts], pa.int32()),
                "once": pa.array([once[s : s + _CHUNK].tobytes() for s in starts], pa.binary()),
                "twice": pa.array([twice[s : s + _CHUNK].tobytes() for s in starts], pa.binary()),
            }
        )

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        once = np.zeros(_CHUNK, dtype=np.uint8)
        twice = np.zeros(_CHUNK, dtype=np.uint8)
        for one, two in zip(parts["once"], parts["twice"], strict=True):
            one, two = np.frombuffer(one, np.uint8), np.frombuffer(two, np.uint8)
            twice[: len(two)] |= two | (one & once[: len(one)])
            once[: len(one)] |= one
        return pd.DataFrame({"chunk": [parts["chunk"].iloc[0]], "bits": [twice.tobytes()]})

    chunks = (
        hashes.select("h")
        .coalesce(BUILD_TASKS)
        .mapInArrow(build, "chunk int, once binary, twice binary")
        .groupBy("chunk")
        .applyInPandas(merge, "chunk int, bits binary")
    )
    table = np.zeros(max(size // 8, _CHUNK), dtype=np.uint8)
    for row in chunks.toLocalIterator():  # at most MAX_SLOTS / 8 bytes in all
        table[row["chunk"] * _CHUNK : (row["chunk"] + 1) * _CHUNK] = np.frombuffer(row["bits"], np.uint8)
    return table


def repeat_test(digests: DataFrame, digest: str = "digest") -> Callable[[Column], Column]:
    """A test that is true for every repeated digest and for few others.

    ``digests`` is read twice, so it should be materialised.
    """
    hashes = digests.select(F.xxhash64(digest).alias("h"))
    size = MIN_SLOTS
    rows = hashes.count()
    while size < min(rows * SLOTS_PER_ROW, MAX_SLOTS):
        size *= 2
    table = digests.sparkSession.sparkContext.broadcast(_repeated_slots(hashes, size))

    @F.pandas_udf(T.BooleanType())
    def maybe_repeated(hashes: pd.Series) -> pd.Series:
        bits, found = table.value, np.ones(len(hashes), dtype=bool)
        for slots in _slots(hashes.to_numpy(), size):
            found &= (bits[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1 == 1
        return pd.Series(found)

    return lambda column: maybe_repeated(F.xxhash64(column))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the id of the document that stays of each group of equal texts.
    """
    digests = materialise(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")))
    flagged = materialise(digests.withColumn("again", repeat_test(digests)(F.col("digest"))))
    once = flagged.where(~F.col("again")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"
    )
    again = flagged.where("again").groupBy("digest", "id").agg(F.lit(True).alias("again"))
    groups = materialise(again.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size")))
    copies = again.select("digest", "id").join(broadcast_if_small(groups), "digest")
    return once.unionByName(copies).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without copies of a text, with all their columns."""
    digest = text_digest(F.col(text_col))
    test = repeat_test(materialise(docs.select(digest.alias("digest"))))
    plain = [f.name for f in docs.schema.fields if not isinstance(f.dataType, (T.MapType, T.VariantType))]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.struct(F.col(id_col).isNull(), F.col(id_col), F.xxhash64(*[F.col(f"`{c}`") for c in plain])).alias("rank"),
        digest.alias("digest"),
    ).withColumn("again", test(F.col("digest")))
    first = rows.where("again").groupBy("digest").agg(F.min_by("row", "rank").alias("row"))
    return rows.where(~F.col("again")).select("row").unionByName(first.select("row")).select("row.*")
