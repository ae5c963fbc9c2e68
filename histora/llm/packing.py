"""Pack tokenised documents into training sequences: concatenate and cut.

The first pass tokenises every document and writes the ids, with each
document's place inside its partition, to the shared checkpoint folder. Prefix
sums over the partitions' token totals (one number per partition) give every
document its place in one long concatenation. The second pass cuts that
concatenation into fixed windows; a document that crosses a window's border
gives one piece on each side. Only the very last sequence is not full.

Defined results: a null or empty text is the separator alone; repeated rows
are packed each time; a document longer than a window gives as many pieces as
it needs; an empty table gives no pieces. Columns besides the id and the text
are not read.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histora.llm.common import materialise, small_batches
from histora.llm.tokens import MAX_WORDS, WordEncoder

LENGTH = 1024
SEPARATOR = 0


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenise(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, separator: int, words: int = MAX_WORDS) -> DataFrame:
    """id, ids (little-endian unsigned 32-bit), n, part and start within part."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(tokenizer)
        encoder.words.most = words
        part, start = TaskContext.get().partitionId(), 0
        end = pa.scalar(np.array([separator], dtype=encoder.dtype).tobytes(), pa.binary())
        with encoder.words:
            for batch in small_batches(batches, 1024):
                ids = pc.binary_join_element_wise(encoder.encode_column(batch.column("text")), end, b"")
                n = pc.binary_length(ids).to_numpy().astype(np.int64) // encoder.dtype.itemsize
                starts = start + np.cumsum(n) - n
                start += int(n.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), ids, pa.array(n), pa.array(starts), pa.array([part] * len(ids), pa.int32()), pa.array([encoder.dtype.itemsize] * len(ids), pa.int32())],
                    ["id", "ids", "n", "start", "part", "width"],
                )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(encode, f"id {kind}, ids binary, n long, start long, part int, width int")


def pack(
    docs: DataFrame,
    tokenizer: str | None = None,
    length: int = LENGTH,
    separator: int = SEPARATOR,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = MAX_WORDS,
) -> DataFrame:
    """One row per piece: id, start, length, doc_tokens, sequence_id, offset, ids.

    ``start`` is the piece's place in its document, ``offset`` its place in the
    sequence, ``ids`` its token ids as little-endian unsigned 32-bit numbers.
    Each Python worker keeps the ids of about ``words`` words: more take less time and more memory.
    """
    tokens = materialise(tokenise(docs, tokenizer or default_tokenizer(), id_col, text_col, separator, words))
    totals = sorted((r["part"], r["n"]) for r in tokens.groupBy("part").agg(F.sum("n").alias("n")).collect())
    ends = np.cumsum([n for _, n in totals], dtype=np.int64)
    before = [(part, int(end) - n) for (part, n), end in zip(totals, ends, strict=True)]
    places = docs.sparkSession.createDataFrame(before, "part int, before long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 256):
            rows: list[list] = [[] for _ in range(6)]
            sources = []
            columns = (batch.column(c).to_pylist() for c in ("ids", "n", "first", "width"))
            for row, (ids, n, first, width) in enumerate(zip(*columns, strict=True)):
                ids = np.frombuffer(ids, dtype=f"<u{width}").astype("<u4").tobytes()
                at = 0
                while at < n:
                    sequence, offset = divmod(first + at, length)
                    size = min(length - offset, n - at)
                    for column, value in zip(rows, (at, size, n, sequence, offset, ids[4 * at : 4 * (at + size)]), strict=True):
                        column.append(value)
                    sources.append(row)
                    at += size
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(sources, pa.int64())), *[pa.array(c, pa.int64()) for c in rows[:5]], pa.array(rows[5], pa.binary())],
                ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    kind = tokens.schema["id"].dataType.simpleString()
    placed = tokens.join(F.broadcast(places), "part").select("id", "ids", "n", (F.col("before") + F.col("start")).alias("first"), "width")
    return placed.mapInArrow(
        cut, f"id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    ).withColumnRenamed("id", id_col)
