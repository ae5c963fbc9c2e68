"""Exact copies, near copies and near-duplicate vectors against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from histora.llm import embedding_dedup
from histora.llm.embedding_dedup import cells_of, fit_centres, link_vectors
from histora.llm.exact_dedup import drop_copies, mark_copies
from histora.llm.graph import components
from histora.llm.jaccard_join import drop_near_copies, near_copies


def test_exact_copies(docs, no_docs):
    found = {r["doc_id"]: r for r in mark_copies(docs).collect()}
    assert len(found) == 11
    assert (found[2]["keep_id"], found[2]["group_size"], found[2]["kept"]) == (1, 2, False)
    assert found[5]["keep_id"] == 4 and found[6]["keep_id"] == 6  # blanks alone are not an empty text
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4, 6, 7, 8, 9, 10, 11]
    assert mark_copies(no_docs).count() == drop_copies(no_docs).count() == 0


def test_near_copies(docs, no_docs):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies(docs).collect()}
    assert found[1] == (56, 1) and found[3] == (56, 1) and found[2] == (56, 1)
    assert [found[i] for i in (4, 5, 6)] == [(0, 4), (0, 5), (0, 6)]
    assert found[7] == found[8] == (1, 7)
    assert found[10][1] == 9
    assert {r["doc_id"] for r in drop_near_copies(docs).collect()} == {1, 4, 5, 6, 7, 9, 11}
    assert near_copies(no_docs).count() == 0


def test_near_copies_of_repeated_rows_equal_brute_force(spark):
    """Chains of overlapping made-up texts, all stored twice; some ids have a second text."""
    rows = [(10 * c + i, " ".join(f"c{c}w{w}" for w in range(5 * i, 5 * i + 64))) for c in range(12) for i in range(6)]
    rows += [(10 * c, rows[6 * c + 9][1]) for c in range(0, 10, 4)]  # equal to a text of the next chain
    rows += [(10 * c + 5, rows[6 * c + 15][1] + " end") for c in range(1, 9, 4)]
    sets = [(i, {tuple(words[k : k + 5]) for k in range(len(words) - 4)}) for i, words in ((i, t.split()) for i, t in rows)]
    group = {i: i for i, _ in rows}
    for i, left in sets:
        for j, right in sets:
            if group[i] != group[j] and 100 * len(left & right) >= 80 * len(left | right):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = near_copies(spark.createDataFrame(rows * 2, "doc_id long, text string").repartition(3)).collect()
    assert len(found) == 2 * len(rows)
    assert {(r["doc_id"], r["component_id"]) for r in found} == set(group.items())


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    links = spark.createDataFrame([*chain, *[(7, i) for i in range(8, 60)], (3, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links.repartition(8)).collect()}
    assert found == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(8, 60)}


def test_linked_vectors_equal_brute_force(spark):
    chance = random.Random(4)
    rows = []
    for i in range(60):
        base = [chance.gauss(0, 1) for _ in range(8)]
        rows += [(3 * i + j, [x + chance.gauss(0, 0.08) for x in base], i % 3) for j in range(3)]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [math.nan] * 8, 1), (903, [None, 1.0], 1), (904, rows[0][1], None), (905, [2 * x for x in rows[0][1]], 0)]
    found = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))

    usable = [*rows, odd[-1]]
    for i, vector, label in usable:
        links = [j for j, other, same in usable if j != i and same == label and cosine(vector, other) >= 0.98]
        assert found[i]["n_links"] == len(links)
        assert all(found[j]["component_id"] == found[i]["component_id"] for j in links)
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(900, 905))


def test_linked_vectors_share_a_cell_and_lie_in_few():
    """Made-up vectors without clusters, the hardest case: many lie near a border."""
    chance = np.random.default_rng(3)
    vectors = chance.normal(size=(4000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    aside = chance.normal(size=vectors.shape)
    aside -= (aside * vectors).sum(axis=1, keepdims=True) * vectors
    linked = 0.9801 * vectors + math.sqrt(1 - 0.9801**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    centres = fit_centres(vectors, 64)
    cells, others = (np.asarray(cells_of(v, centres, 0.98)) for v in (vectors, linked))
    assert (cells & others).any(axis=1).all()
    assert cells.sum(axis=1).mean() < 10


def test_links_over_many_cells_and_blocks_count_once(spark, monkeypatch):
    """Made-up vectors in pairs and larger groups, compared a few at a time."""
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 50)
    monkeypatch.setattr(embedding_dedup, "CELLS", (16,))
    chance = np.random.default_rng(5)
    base = np.repeat(chance.normal(size=(150, 16)), 4, axis=0)
    vectors = (base + chance.normal(size=base.shape) * 0.12).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    found = {r["vec_id"]: r["n_links"] for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    units = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    wanted = (units @ units.T >= 0.98).sum(axis=1) - 1
    assert wanted.sum() > 100 and found == dict(enumerate(wanted.tolist()))


def test_columns_with_helper_names_are_carried(docs):
    named = docs.select("doc_id", "text", F.lit(1).alias("digest"), F.lit(2).alias("row"), F.lit(3).alias("again"), F.lit(4).alias("id"), F.lit(5).alias("_gone"))
    assert drop_copies(named).columns == named.columns
    assert drop_near_copies(named).columns == named.columns
