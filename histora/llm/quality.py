"""Text quality by compression.

Two zstandard dictionaries are built, one from good and one from bad labelled
texts. A text resembles the side whose dictionary compresses it better: the
difference of its two compressed sizes, divided by their sum, is turned into a
probability by a logistic curve fitted on labelled texts that the dictionaries
have not seen. The share of the text that compression leaves is its second
input, since bare repetition compresses well with either dictionary.

Texts are compressed whole, in blocks, so that the dictionaries count as much
at the end of a long text as at its start.

Defined results: a null text counts as empty and an empty one gets the score of
a text without evidence; repeated rows get equal scores; an empty table gives
an empty table. Labels other than 0 and 1 are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histora.llm.common import hash_sample, small_batches, strings, texts_of

BLOCK = 4096
DICTIONARY_BYTES = 1 << 16
LEVEL = 3
TRAINING_ROWS = 3000
TRAINING_CHARS = 20_000
THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the weights of the logistic curve."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float]

    def scorer(self) -> Scorer:
        return Scorer(self.good, self.bad)


class Scorer:
    """Measures texts with a pair of dictionaries."""

    def __init__(self, good: bytes, bad: bytes) -> None:
        self.pair = []
        for content in (good, bad):
            words = zstandard.ZstdCompressionDict(content)
            words.precompute_compress(level=LEVEL)
            self.pair.append(zstandard.ZstdCompressor(dict_data=words, write_checksum=False, write_dict_id=False))

    def features(self, text: str) -> tuple[float, float]:
        """Difference of the compressed sizes over their sum; their mean over the text's size."""
        data = text.encode("utf-8", "replace")
        if not data:
            return 0.0, 0.5
        blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
        good, bad = (sum(len(side.compress(b)) for b in blocks) for side in self.pair)
        return (bad - good) / (bad + good), (good + bad) / 2 / len(data)


def _inputs(features: list[tuple[float, float]]) -> np.ndarray:
    found = np.array(features, dtype=float).reshape(-1, 2)
    return np.column_stack([np.ones(len(found)), found[:, 0] * 10, found[:, 1]])


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return w


def _dictionary(texts: list[str]) -> bytes:
    """A dictionary from samples of one block each; their plain text if there are too few."""
    blocks = [b[i : i + BLOCK] for b in (t.encode("utf-8", "replace") for t in texts) for i in range(0, len(b), BLOCK)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(blocks)[:DICTIONARY_BYTES] or b" " * 8


def fit_quality(labelled: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on (id, text, quality) rows: about ``rows`` of each label.

    Of a text over 20,000 characters one stretch of that length is taken, from anywhere in it.
    """
    stretches = F.ceil(F.length("text") / TRAINING_CHARS)
    start = F.pmod(F.xxhash64("id"), stretches) * TRAINING_CHARS + 1
    usable = labelled.where(F.length("text") > 0).withColumn("text", F.substring("text", start.cast("int"), F.lit(TRAINING_CHARS)))
    sides = {}
    for label in (0, 1):
        sample = hash_sample(usable.where(F.col("quality") == label), F.col("id"), rows)
        sides[label] = [r["text"] for r in sorted(sample.select("id", "text").collect())]
    good, bad = (_dictionary(sides[label][::2]) for label in (1, 0))
    scorer = Scorer(good, bad)
    held = [(scorer.features(t), label) for label in (0, 1) for t in sides[label][1::2]]
    if len({label for _, label in held}) < 2:
        return QualityModel(good, bad, (0.0, 1.0, 0.0))
    weights = _logistic(_inputs([f for f, _ in held]), np.array([label for _, label in held], dtype=float))
    return QualityModel(good, bad, tuple(float(w) for w in weights))


def _scores(scorer: Scorer, weights: np.ndarray, texts: list[str]) -> np.ndarray:
    z = _inputs([scorer.features(t) for t in texts]) @ weights
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and score, the probability that a text is good."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, weights = model.scorer(), np.array(model.weights)
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(_scores(scorer, weights, texts_of(batch)))], ["id", "score"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer, weights = model.scorer(), np.array(model.weights)
        for column in small_batches(texts):
            yield pa.array(_scores(scorer, weights, strings(column)))

    return docs.where(score(F.col(text_col)) >= threshold)
