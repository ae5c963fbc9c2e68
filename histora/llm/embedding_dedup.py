"""Near-duplicate vectors: spherical k-means cells and blocked cosine products.

Unit vectors are assigned to the nearest of a set of centres. The two vectors of a
linked pair may lie on both sides of a border between cells, but both are near the
point halfway between them, which lies in one cell. So a vector is sent to every
cell that is within half the largest distance of a pair; no linked pair is missed,
and one that meets in several cells counts in the first of them. The vectors of a
cell are compared in blocks of bounded size. Of each group of linked vectors the one
with the smallest id is kept.

More cells mean smaller ones, but also more vectors near a border: in many
dimensions, vectors without clusters lie near most borders. The number of cells
is the one that sends the fewest rows, judged on a sample.

Defined results: vectors that are null, empty or zero, or that hold a null or
non-finite component, and vectors without a label, link with nothing. Vectors of
different length never link. Equal vectors with equal labels are compared once;
repeated rows are vectors of their own. An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histora.llm.blocks import deal_blocks
from histora.llm.common import broadcast_if_small, hash_sample, materialise, small_batches
from histora.llm.graph import components, star_forest

SIMILARITY = 0.98
CELLS = (8, 32, 128, 512, 2048)
TRAINING_ROWS = 20_000
TRIAL_ROWS = 2000
BLOCK_ROWS = 16_384
PRODUCT_ROWS = 1024
ROUNDS = 10


def unit_vector(values: list[float] | None) -> bytes | None:
    """The vector scaled to length one, as packed doubles; None if it can link with nothing."""
    if not values or None in values:
        return None
    vector = np.array(values, dtype=np.float64)
    largest = np.abs(vector).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    vector /= largest
    return (vector / np.sqrt(vector @ vector)).tobytes()


def unit_rows(packed: list[bytes], dtype: str) -> np.ndarray:
    """Packed vectors of one length as rows of length one, in double precision."""
    rows = np.frombuffer(b"".join(packed), dtype).reshape(len(packed), -1).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, count: int, rounds: int = ROUNDS) -> np.ndarray:
    """Spherical k-means: ``count`` unit centres of unit vectors."""
    chosen = np.random.default_rng(7).permutation(len(sample))[:count]
    centres = sample[chosen].copy()
    for _ in range(rounds):
        home = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def cells_of(vectors: np.ndarray, centres: np.ndarray, similarity: float) -> np.ndarray:
    """A mask of the cells that may hold the point halfway between a vector and a linked one.

    That point is at most half the chord sqrt(2 - 2 s) away. If its cell is c', it is on
    that side of the plane between c' and the vector's own centre c, so the vector is
    at most that far away from the plane.
    """
    near = vectors @ centres.T
    home = np.argmax(near, axis=1)
    gap = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))[home]
    reach = np.sqrt(max(2 - 2 * similarity, 0)) / 2 + 1e-9
    mask = near[np.arange(len(home)), home][:, None] - near <= reach * gap + 1e-12
    mask[np.arange(len(home)), home] = True
    return mask


def choose_centres(sample: np.ndarray, rows: float, similarity: float) -> np.ndarray:
    """Centres for labels of about ``rows`` vectors: as many as make the fewest rows to send."""
    best, fewest = sample[:1], np.inf
    for count in CELLS:
        centres = fit_centres(sample, min(count, len(sample)))
        copies = cells_of(sample[:TRIAL_ROWS], centres, similarity).sum(axis=1).mean()
        blocks = np.ceil(rows * copies / len(centres) / BLOCK_ROWS)
        if copies * blocks < fewest:
            best, fewest = centres, copies * blocks
        if blocks <= 1 or len(centres) < count:
            break
    return best


def _centres(vectors: DataFrame, dtype: str, similarity: float) -> dict[int, np.ndarray]:
    """Centres by vector length, fitted on a sample of bounded size."""
    labels = vectors.groupBy("label").agg(F.count("*").cast("double").alias("n"))
    met = labels.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0]  # rows with a vector's label, on average
    sample = hash_sample(vectors, F.col("node"), TRAINING_ROWS).select("packed").collect()
    by_size: dict[int, list[bytes]] = {}
    for row in sample:
        by_size.setdefault(len(row["packed"]), []).append(row["packed"])
    return {
        size: choose_centres(unit_rows(found, dtype), met * len(found) / len(sample), similarity) for size, found in by_size.items()
    }


def linked_pairs(own: np.ndarray, other: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``own`` and ``other`` of the pairs with at least that cosine.

    Single precision finds the rows and columns worth a product in double precision.
    """
    slack = 1e-6 + own.shape[1] * 2.0**-22
    likely = own.astype(np.float32) @ other.astype(np.float32).T >= similarity - slack
    rows, columns = np.flatnonzero(likely.any(axis=1)), np.flatnonzero(likely.any(axis=0))
    a, b = np.nonzero(own[rows] @ other[columns].T >= similarity)
    return rows[a], columns[b]


def _met_before(own: np.ndarray, other: np.ndarray, a: np.ndarray, b: np.ndarray, cell: int) -> np.ndarray:
    """Whether each pair (a, b) also shares a cell before ``cell``; rows hold bit masks of cells."""
    whole, rest = divmod(cell, 8)
    before = np.zeros(own.shape[1], np.uint8)
    before[:whole] = 255
    if rest:
        before[whole] = 256 - (1 << (8 - rest))
    used = np.flatnonzero((own & before).any(axis=0))
    met = np.zeros(len(a), bool)
    for byte in used:
        met |= (own[a, byte] & other[b, byte] & before[byte]) != 0
    return met


def link_vectors(
    vectors: DataFrame, similarity: float = SIMILARITY, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """One row per vector: id, n_links, component_id and kept."""
    single = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    dtype = "float32" if single else "float64"  # vectors travel as they came, without loss

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2048):
            vectors = batch.column("vector").to_pylist()
            units = [unit_vector(v) for v in vectors]
            packed = [None if u is None else np.array(v, dtype).tobytes() for u, v in zip(units, vectors, strict=True)]
            columns = [batch.column("id"), batch.column("label"), pa.array(units, pa.binary()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "unit", "packed"])

    source = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    units = source.mapInArrow(prepare, "id long, label string, unit binary, packed binary")
    usable = F.col("label").isNotNull() & F.col("unit").isNotNull()
    same = F.when(usable, F.sha2(F.concat(F.col("unit"), F.encode("label", "utf-8")), 256))
    units = materialise(units.withColumn("same", same).drop("unit"))
    distinct = materialise(
        units.where("same IS NOT NULL")
        .groupBy("same")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.min("label").alias("label"), F.min("packed").alias("packed"))
    )
    centres = units.sparkSession.sparkContext.broadcast(_centres(distinct, dtype, similarity))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1024):
            size = np.array([len(v) for v in batch.column("packed").to_pylist()])
            for width in np.unique(size):
                rows = np.flatnonzero(size == width)
                part = batch.take(pa.array(rows))
                unit = unit_rows(part.column("packed").to_pylist(), dtype)
                grid = centres.value.get(int(width), unit[:1] * 0)
                mask = cells_of(unit, grid, similarity)
                near = pa.array([np.flatnonzero(m) for m in mask], pa.list_(pa.int32()))
                bits = pa.array([m.tobytes() for m in np.packbits(mask, axis=1)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(np.full(len(rows), width), pa.int32()), near, bits],
                    ["node", "copies", "label", "packed", "width", "near", "cells"],
                )

    fields = "node long, copies long, label string, packed binary, width int, near array<int>, cells binary"
    placed = materialise(distinct.select("node", "copies", "label", "packed").mapInArrow(assign, fields))
    sent = placed.withColumn("cell", F.explode("near")).drop("near")
    sizes = materialise(sent.groupBy("label", "width", "cell").agg(F.count("*").alias("members")))
    dealt = deal_blocks(sent.join(broadcast_if_small(sizes), ["label", "width", "cell"]), F.col("members"), F.col("node"), BLOCK_ROWS)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        first, second, cell = (int(group[c].iloc[0]) for c in ("left", "right", "cell"))
        sides = [group[group["block"] == block] for block in dict.fromkeys((first, second))]
        nodes, copies = ([side[c].to_numpy() for side in sides] for c in ("node", "copies"))
        units = [unit_rows(side["packed"].tolist(), dtype) if len(side) else None for side in sides]
        masks = [np.frombuffer(b"".join(side["cells"]), np.uint8).reshape(len(side), -1) if len(side) else None for side in sides]
        links = [np.zeros(len(side), np.int64) for side in sides]
        stars: list[tuple[int, int]] = []
        for i in range(0, len(sides[0]), PRODUCT_ROWS):
            for j in range(i if first == second else 0, len(sides[-1]), PRODUCT_ROWS):
                a, b = linked_pairs(units[0][i : i + PRODUCT_ROWS], units[-1][j : j + PRODUCT_ROWS], similarity)
                a, b = a + i, b + j
                new = (nodes[0][a] != nodes[-1][b]) & ((first != second) | (a < b))
                a, b = a[new], b[new]
                new = ~_met_before(masks[0], masks[-1], a, b, cell)
                a, b = a[new], b[new]
                np.add.at(links[0], a, copies[-1][b])
                np.add.at(links[-1], b, copies[0][a])
                stars += star_forest(zip(nodes[0][a].tolist(), nodes[-1][b].tolist(), strict=True))
        lowest = dict(star_forest(stars))
        found = [(n, k) for side, count in zip(nodes, links, strict=True) for n, k in zip(side[count > 0].tolist(), count[count > 0].tolist(), strict=True)]
        return pd.DataFrame({"node": [n for n, _ in found], "links": [k for _, k in found], "star": [lowest.get(n, n) for n, _ in found]})

    compared = materialise(
        dealt.drop("members").groupBy("label", "width", "cell", "left", "right").applyInPandas(compare, "node long, links long, star long")
    )
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    reached = components(compared.select(F.col("node").alias("a"), F.col("star").alias("b")))
    found = materialise(
        distinct.select("same", "node", "copies")
        .join(links, "node", "left")
        .join(reached, "node", "left")
        .select(
            "same",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    joined = units.select("id", "same").join(broadcast_if_small(found), "same", "left")
    component = F.coalesce("component_id", "id")
    return joined.select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
