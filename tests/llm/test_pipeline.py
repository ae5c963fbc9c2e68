"""The corpus pipeline, from documents to packed sequences."""

from __future__ import annotations

from itertools import pairwise

import corpus_pipeline
from histora.llm.packing import LENGTH


def test_pipeline_packs_whole_documents_into_full_sequences(spark, small):
    documents = spark.read.parquet(f"{small}/documents.parquet")
    ids = {r["doc_id"] for r in documents.select("doc_id").collect()}
    pieces = corpus_pipeline.run(spark, small).drop("ids").collect()
    kept = {p["doc_id"] for p in pieces}
    assert kept < ids
    assert len(kept) > len(ids) / 2

    placed = sorted((p["sequence_id"] * LENGTH + p["offset"], p["length"]) for p in pieces)
    assert placed[0][0] == 0
    assert all(at + length == after for (at, length), (after, _) in pairwise(placed))
    whole = {p["doc_id"]: p["doc_tokens"] for p in pieces}
    assert sum(p["length"] for p in pieces) == sum(whole.values())
