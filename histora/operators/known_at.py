"""The latest change before a moment, among all changes and among those known by then.

Changes and questions (facts with a business time and a load time) of a key are read together in
time order. Every key has a short list of changes that can still be an answer: a change that
happened earlier and arrived no earlier than a later one never is. The last change on the list
is the latest of all; the latest one known at a load time is found from the end.

Rows are range-partitioned by key and time, so a key with a third of all rows is spread over many
tasks. Only a partition's last key can go on in the next one; its list is handed on.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histora.session import ensure_checkpoint_dir

_ROW = ["key", "at", "asks", "id", "arrived", "value"]
_PENDING = "part int, first long, last long, whole boolean, arrived array<long>, value array<string>"


class _Pending:
    """The changes of the current key that can still be an answer, in time order."""

    def __init__(self, key: int | None = None, arrived: list[int] | None = None, values: list[str | None] | None = None) -> None:
        self.key, self.arrived, self.values = key, list(arrived or ()), list(values or ())

    def add(self, key: int, arrived: int, value: str | None) -> None:
        if key != self.key:
            self.key, self.arrived, self.values = key, [], []
        while self.arrived and self.arrived[-1] >= arrived:
            self.arrived.pop()
            self.values.pop()
        self.arrived.append(arrived)
        self.values.append(value)

    def known(self, key: int, by: int) -> str | None:
        """The latest change that had arrived by then."""
        if key == self.key:
            for arrived, value in zip(reversed(self.arrived), reversed(self.values)):
                if arrived <= by:
                    return value
        return None


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*[batch.column(name).to_pylist() for name in _ROW], strict=True)


def value_now_and_then(changes: DataFrame, asked: DataFrame) -> DataFrame:
    """(id, now, then) for every row of ``asked`` (key, at, id, arrived).

    ``now`` is the value of the key's latest row of ``changes`` (key, at, id, arrived, value) that is not
    later than ``at``, by time, then id; ``then`` considers only changes that arrived no later than the asking
    row. Keys and ids are long, times timestamps, values strings; none but values may be NULL.
    """
    spark = changes.sparkSession
    ensure_checkpoint_dir(spark)
    columns = ["key", F.unix_micros(F.col("at").cast("timestamp")).alias("at"), "asks", "id", F.unix_micros(F.col("arrived").cast("timestamp")).alias("arrived"), "value"]
    events = changes.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)).withColumn("value", F.lit(None).cast("string")))
    order = ["key", "at", "asks", "id"]  # changes come before questions of the same time
    ranged = events.select(*columns).repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    placed = ranged.select(F.spark_partition_id().alias("part"), *_ROW)

    def last_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, part, first, last = _Pending(), None, None, None
        for batch in batches:
            if part is None and batch.num_rows:
                part, first = batch.column("part")[0].as_py(), batch.column("key")[0].as_py()
            for key, _, asks, _, arrived, value in _rows(batch):
                last = key
                if not asks:
                    pending.add(key, arrived, value)
        if part is not None:
            own = pending.key == last
            row = {"part": part, "first": first, "last": last, "whole": first == last, "arrived": pending.arrived if own else [], "value": pending.values if own else []}
            types = [pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], list(row))

    handed: dict[int, tuple] = {}  # for every partition, what its first key brings along
    pending = _Pending()
    for end in sorted(placed.mapInArrow(last_lists, _PENDING).collect(), key=lambda r: r["part"]):
        if pending.key == end["first"]:
            handed[end["part"]] = (pending.key, pending.arrived, pending.values)
        after = _Pending(*handed[end["part"]]) if end["whole"] and end["part"] in handed else _Pending(end["last"])
        for arrived, value in zip(end["arrived"], end["value"], strict=True):
            after.add(end["last"], arrived, value)
        pending = after

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = None
        for batch in batches:
            if pending is None and batch.num_rows:
                pending = _Pending(*handed.get(batch.column("part")[0].as_py(), ()))
            out: list[tuple] = []
            for key, _, asks, number, arrived, value in _rows(batch):
                if asks:
                    out.append((number, pending.values[-1] if key == pending.key and pending.values else None, pending.known(key, arrived)))
                else:
                    pending.add(key, arrived, value)
            types = [pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], ["id", "now", "then"])

    return placed.mapInArrow(answer, "id long, now string, then string")
