"""Ready-made corpus jobs over a folder of tables.

Each takes (spark, folder) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histora.llm import embedding_dedup, exact_dedup, jaccard_join, language_id, line_dedup, main_text, packing, phrases, quality, sentencepiece_codec
from histora.llm import personal_data as personal_data_finder
from histora.llm.common import table


def fold(folds: int) -> Column:
    """Number of the fold a document belongs to, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into pieces of full training sequences."""
    pieces = packing.pack(table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is never learned from."""
    docs = table(spark, folder, "documents")
    held_out = fold(4) == 2
    model = language_id.fit_languages(docs.where(~held_out).select(F.col("doc_id").alias("id"), "text", "lang"))
    found = language_id.identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every web page without the boilerplate lines of its site."""
    pages = table(spark, folder, "pages").select(
        "page_id", line_dedup.host_of(F.col("url")).alias("host"), line_dedup.lines_of_html(F.col("html")).alias("text")
    )
    return line_dedup.drop_boilerplate(pages, "host", "text")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_dedup.mark_copies(table(spark, folder, "documents"))


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """The quality model of a folder; a fifth of the labels is never learned from."""
    labels = table(spark, folder, "labels").where(fold(5) != 0).select("doc_id", "quality")
    labels = labels.dropDuplicates(["doc_id"])
    texts = table(spark, folder, "documents").select("doc_id", "text")
    return quality.fit_quality(texts.join(labels, "doc_id").withColumnRenamed("doc_id", "id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    scored = quality.score_quality(table(spark, folder, "documents"), quality_model(spark, folder))
    return scored.select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    )


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its near duplicates' number and the one that is kept."""
    return embedding_dedup.link_vectors(table(spark, folder, "embeddings"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, checked by a second library and by decoding."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece_codec.encode_documents(table(spark, folder, "documents"), model)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest one that its chain of near copies reaches."""
    return jaccard_join.near_copies(table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all places."""
    docs = table(spark, folder, "documents")
    found = personal_data_finder.find_personal_data(docs, personal_data_finder.fit_tagger(docs))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in personal_data_finder.KINDS],
        F.sha2(places(F.filter("spans", lambda s: s["by_rule"])), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page as plain text."""
    found = main_text.extract_main_text(table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return phrases.collocations(table(spark, folder, "documents").select("text", "lang"))
