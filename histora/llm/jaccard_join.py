"""Near-duplicate documents: an exact Jaccard join of shingle sets.

Documents link when their sets of five-word shingles have a Jaccard similarity
of 0.8 or more. The shingles of a document are hashed into groups, and the
numbers of shingles per group make a point. Two sets cannot share more than the
sum over the groups of the smaller of both counts, so points are searched with a
tree of bounding boxes under that bound, and only surviving pairs are verified
on the full sets.

The search runs where two documents can meet at all. In any common order of
shingles, linked documents share one of their first n - ceil(0.8 n) + 1, so each
document goes to the places of those shingles. Shingles that many documents
share come last in the order, which keeps common passages from bringing
unrelated documents together. The order only affects speed. A pair counts at the
first place that both share: what follows it in both sets must still be enough
for a link, and places where both came from a common place are passed over.

Documents that are mostly copies of another are linked to it first, by their
smallest hashes. What then lies in one component is not compared again, so a
large group of copies never gives all its pairs.

Defined results: a null text and one without words have no shingles and link
with nothing; a shorter text than five words is one shingle; repeated rows and
equal sets are joined; if one id has several texts, their groups are joined. An
empty table gives an empty table. Columns besides the id and the text are
carried along only by ``drop_near_copies``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histora.llm.blocks import deal_blocks
from histora.llm.common import broadcast_if_small, materialise, small_batches, texts_of
from histora.llm.graph import components
from histora.llm.shingles import shingle_sets

PERCENT = 80
GROUPS = 64  # at least; a power of two
SHINGLES_PER_POINT = 512
PIVOTS = 4
COMMON = 64
COMMON_HASHES = 500_000
COUNT_ROWS = 1 << 21
LEAF = 32
BLOCK_ROWS = 8192
EARLIER = 8  # places before the present one that each row brings along
PLACES_BROADCAST_ROWS = 1_000_000


def needed(sizes: np.ndarray, other: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Smallest intersection that links two sets of these sizes."""
    return -(-(percent * (sizes + other)) // (100 + percent))


def groups_for(size: int) -> int:
    """Number of groups for a set: the more shingles, the more groups tell sets apart."""
    return GROUPS << max(0, (size - 1) // SHINGLES_PER_POINT).bit_length()


def fold(point: np.ndarray, groups: int) -> np.ndarray:
    """The point of the same set with fewer groups."""
    return point.reshape(-1, groups).sum(axis=0)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))


def _common_hashes(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of shingles that many documents share.

    Counted over all documents. A shingle that is rare within every large run of
    rows may be missing, and so may the least frequent beyond ``COMMON_HASHES``;
    both only cost speed.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0

        def flush() -> pa.RecordBatch:
            hashes, times = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_counts=True)
            often = times >= 4
            return pa.RecordBatch.from_arrays([pa.array(hashes[often].view(np.int64)), pa.array(times[often])], ["hash", "n"])

        for batch in small_batches(batches):
            held += shingle_sets(texts_of(batch))
            size += sum(len(h) for h in held[-batch.num_rows :])
            if size >= COUNT_ROWS:
                yield flush()
                held, size = [], 0
        yield flush()

    counted = texts.select("text").mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    top = counted.where(F.col("n") >= COMMON).orderBy(F.col("n").desc(), "hash").limit(COMMON_HASHES).select("hash").toArrow()
    return np.sort(top.column("hash").to_numpy().view(np.uint64))


def _describe(texts: DataFrame, percent: int) -> DataFrame:
    """id, n, rare (shingles that few documents share), same (a digest of the set), pivots, first (shingles to meet at), point and row (a number of its own)."""
    common = texts.sparkSession.sparkContext.broadcast(_common_hashes(texts))  # at most COMMON_HASHES

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = common.value
        salts = np.random.default_rng(5).integers(1, 1 << 63, PIVOTS, dtype=np.uint64) | np.uint64(1)
        for batch in small_batches(batches):
            rows: list[list] = [[] for _ in range(6)]
            for found in shingle_sets(texts_of(batch)):
                n = len(found)
                pivots = (found * salts[:, None]).min(axis=1).view(np.int64) if n else found.view(np.int64)
                at = np.searchsorted(often, found)
                late = often[np.minimum(at, len(often) - 1)] == found if len(often) else np.zeros(n, bool)
                ordered = np.concatenate([found[~late], found[late]])
                first = ordered[: n - -(-percent * n // 100) + 1].view(np.int64) if n else found.view(np.int64)
                groups = groups_for(n)
                counts = np.bincount((found >> np.uint64(20)).astype(np.int64) % groups, minlength=groups)
                values = (n, int((~late).sum()), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), pivots, first, counts.astype("<u2").tobytes())
                for column, value in zip(rows, values, strict=True):
                    column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[pa.array(r, k) for r, k in zip(rows, kinds, strict=True)]], ["id", "n", "rare", "same", "pivots", "first", "point"]
            )

    fields = "id long, n long, rare long, same binary, pivots array<long>, first array<long>, point binary"
    return materialise(texts.mapInArrow(describe, fields).withColumn("row", F.monotonically_increasing_id()))


def _verify(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    wanted = materialise(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [s.tobytes() for s in shingle_sets(texts_of(batch))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.binary())], ["id", "found"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            linked = []
            for left, right in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist(), strict=True):
                left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                both = np.sort(np.concatenate([left, right]))
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked))

    near = materialise(texts.join(broadcast_if_small(wanted), "id", "left_semi").mapInArrow(sets, "id long, found binary"))
    sided = pairs.join(near.select(F.col("id").alias("a"), F.col("found").alias("left")), "a")
    sided = sided.join(near.select(F.col("id").alias("b"), F.col("found").alias("right")), "b")
    return materialise(sided.select("a", "b", "left", "right").mapInArrow(judge, "a long, b long"))


def _pivot_pairs(sets: DataFrame) -> DataFrame:
    """Each document with the most typical one that shares a smallest hash with it.

    The original of many copies has fewer shingles of its own than any copy, so
    copies that differ from each other still meet at their original.
    """
    rank = F.struct("rare", "id").alias("rank")
    slots = sets.select("id", rank, F.posexplode("pivots").alias("slot", "value"))
    lowest = slots.groupBy("slot", "value").agg(F.min("rank").alias("low"), F.max("rank").alias("high"))
    lowest = materialise(lowest.where("low < high").drop("high"))
    met = slots.join(broadcast_if_small(lowest), ["slot", "value"]).groupBy("id").agg(F.min("low").alias("low"))
    return materialise(met.where("low.id <> id").select(F.col("id").alias("a"), F.col("low.id").alias("b")))


def search(
    sizes: np.ndarray, points: np.ndarray, groups: np.ndarray, sides: np.ndarray, rest: np.ndarray, earlier: np.ndarray, percent: int = PERCENT
) -> np.ndarray:
    """Index pairs (i < j) that the bound lets pass, from different ``groups``.

    The points are sorted by size and packed into leaves with bounding boxes.
    ``sides`` is 0 for rows of the left block, 1 for the right, 2 for both; two
    rows of the same side other than 2 do not meet. ``rest`` counts each row's
    shingles from this place on, and ``earlier`` has its last places before it,
    filled up with numbers that no other row has.
    """
    order = np.argsort(sizes, kind="stable")
    sizes, points, groups, sides, rest, earlier = (v[order] for v in (sizes, points, groups, sides, rest, earlier))
    starts = np.arange(0, len(sizes), LEAF)
    highest = np.maximum.reduceat(points, starts, axis=0)
    least, most = sizes[starts], sizes[np.minimum(starts + LEAF, len(sizes)) - 1]
    only = np.minimum.reduceat(groups, starts) == np.maximum.reduceat(groups, starts)
    found = []
    for leaf, start in enumerate(starts):
        boxes = np.arange(leaf, len(starts))
        fits = 100 * most[leaf] >= percent * least[boxes]
        fits &= ~(only[leaf] & only[boxes] & (groups[start] == groups[starts[boxes]]))
        boxes = boxes[fits]
        bound = np.minimum(highest[leaf], highest[boxes]).sum(axis=1)
        boxes = boxes[bound >= needed(least[leaf], least[boxes], percent)]
        if not len(boxes):
            continue
        other = (starts[boxes][:, None] + np.arange(LEAF)).ravel()
        other = other[other < len(sizes)]
        own = np.arange(start, min(start + LEAF, len(sizes)))
        for part in np.array_split(other, -(-len(other) // 1024)):
            meet = (part > own[:, None]) & (groups[part] != groups[own][:, None])
            meet &= (sides[part] != sides[own][:, None]) | (sides[part] == 2)
            a, b = np.nonzero(meet & (100 * sizes[own][:, None] >= percent * sizes[part]))
            a, b = own[a], part[b]
            enough = np.minimum(rest[a], rest[b]) >= needed(sizes[a], sizes[b], percent)
            a, b = a[enough], b[enough]
            passed = np.minimum(points[a], points[b]).sum(axis=1) >= needed(sizes[a], sizes[b], percent)
            a, b = a[passed], b[passed]
            first = ~(earlier[a][:, :, None] == earlier[b][:, None, :]).any(axis=(1, 2))
            found.append(np.column_stack([a[first], b[first]]))
    pairs = np.concatenate([np.zeros((0, 2), np.int64), *found])
    return order[pairs]


def _filled(before: pa.ChunkedArray, place: np.ndarray) -> np.ndarray:
    """Lists of earlier places as rows of equal length, filled up with a number of the row's own."""
    rows = np.repeat((place ^ np.arange(1, len(place) + 1))[:, None], EARLIER, axis=1)
    rows[np.arange(EARLIER) < pc.list_value_length(before).to_numpy()[:, None]] = pc.list_flatten(before).to_numpy()
    return rows


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) from different components that share a place and pass the bound.

    Near copies meet at many places; of places with the same visitors the first is searched.
    Visitors are told apart by ``row``, since one id may have several texts.
    ``sets`` has row, id, n, first, point and component, and each row once.
    """
    places = sets.select("row", "component", F.posexplode("first").alias("position", "place"))
    busy = places.groupBy("place").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    busy = materialise(busy.where("low < high").select("place"))
    meeting = materialise(places.select("row", "place", "position").join(broadcast_if_small(busy, PLACES_BROADCAST_ROWS), "place"))
    who = [F.bit_xor(F.xxhash64("row", F.lit(salt))).alias(f"who{salt}") for salt in (1, 2)]
    met = meeting.groupBy("place").agg(F.count("*").alias("members"), F.sum("position").alias("order"), *who)
    once = materialise(met.groupBy("members", "who1", "who2").agg(F.min_by("place", "order").alias("place")).select("place", "members"))
    dealt = deal_blocks(meeting.join(broadcast_if_small(once), "place"), F.col("members"), F.col("row"), BLOCK_ROWS)
    rows = dealt.join(sets.select("row", "id", "n", "component", "point", "first"), "row")
    before = F.slice("first", F.greatest(F.lit(1), F.col("position") + 1 - EARLIER), F.least(F.lit(EARLIER), F.col("position")))
    key = ["place", "left", "right"]
    rows = rows.select(*key, "block", "id", "n", "component", (F.col("n") - F.col("position")).alias("rest"), "point", before.alias("before"))
    rows = rows.repartition(*key).sortWithinPartitions(*key)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def meet(table: pa.Table) -> pa.RecordBatch:
            place, left, right, block, ids, n, component, rest = (table.column(i).to_numpy() for i in range(8))
            fine = [np.frombuffer(p, "<u2").astype(np.int32) for p in table.column("point").to_pylist()]
            points = np.array([fold(p, GROUPS) for p in fine])
            earlier = _filled(table.column("before"), place)
            change = (place[1:] != place[:-1]) | (left[1:] != left[:-1]) | (right[1:] != right[:-1])
            borders = np.flatnonzero(np.concatenate([[True], change, [True]]))
            sides = np.where(left == right, 2, (block == right).astype(np.int64))
            pairs = []
            for start, end in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
                if end - start > 1:
                    group = (v[start:end] for v in (n, points, component, sides, rest, earlier))
                    pairs.append(start + search(*group, percent))
            pairs = np.concatenate([np.zeros((0, 2), np.int64), *pairs])
            bound = np.zeros(len(pairs), dtype=np.int64)
            for row, (i, j) in enumerate(pairs.tolist()):
                groups = min(len(fine[i]), len(fine[j]))
                bound[row] = np.minimum(fold(fine[i], groups), fold(fine[j], groups)).sum()
            found = ids[pairs[bound >= needed(n[pairs[:, 0]], n[pairs[:, 1]], percent)]]
            found = np.unique(np.sort(found, axis=1), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 1]), pa.array(found[:, 0])], ["a", "b"])

        for batch in batches:  # a group may go on in the next batch
            if not batch.num_rows:
                continue
            keys = [batch.column(i).to_numpy() for i in range(3)]
            cut = np.flatnonzero(np.any([k != k[-1] for k in keys], axis=0))
            cut = int(cut[-1]) + 1 if len(cut) else 0
            if held and (cut or any(held[-1].column(i)[-1] != batch.column(i)[0] for i in range(3))):
                yield meet(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif cut:
                yield meet(pa.Table.from_batches([batch.slice(0, cut)]))
            held.append(batch.slice(cut))
        if held:
            yield meet(pa.Table.from_batches(held))

    return materialise(rows.mapInArrow(compare, "a long, b long").distinct())


def near_copies(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_shingles and component_id, the smallest id reachable by links."""
    texts = _texts(docs, id_col, text_col)
    described = _describe(texts, percent)
    filled = described.where("n > 0 AND id IS NOT NULL")
    equal = filled.groupBy("same").agg(F.min("id").alias("kept"), F.min_by("row", "id").alias("stays"), F.count("*").alias("times"))
    equal = materialise(equal.where("times > 1").drop("times"))
    copies = filled.select("row", "id", "same").join(broadcast_if_small(equal), "same").where("row <> stays")
    copies = materialise(copies.select("row", F.col("id").alias("copy"), "kept"))
    sets = filled.join(broadcast_if_small(copies.select("row")), "row", "left_anti")  # each set of shingles once
    known = _verify(_pivot_pairs(sets), texts, percent)
    reached = broadcast_if_small(components(known))
    joined = sets.join(reached, sets["id"] == reached["node"], "left")
    joined = joined.select("row", "id", "n", "first", "point", F.coalesce("component", "id").alias("component"))
    links = known.unionByName(_verify(_candidates(joined, percent), texts, percent))
    equals = copies.where("copy <> kept").select(F.col("copy").alias("a"), F.col("kept").alias("b")).distinct()
    final = components(links.unionByName(equals))
    labelled = described.select("id", "n").join(broadcast_if_small(final), F.col("id") == F.col("node"), "left")
    return labelled.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when one document of each component is kept."""
    found = near_copies(docs, percent, id_col, text_col)
    gone = materialise(found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct())
    return docs.join(broadcast_if_small(gone), id_col, "left_anti").select([f"`{c}`" for c in docs.columns])
