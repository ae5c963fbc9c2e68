"""Language identification with whole words first and character n-grams after.

Per language, the model holds the log frequency of common words and of
character n-grams (with ``^`` and ``$`` at a word's ends). A known word is scored
by its word frequencies. An unseen word is scored by its longest n-grams; for
the parts that those do not cover it falls back to shorter ones, down to single
characters. A text's score for a language is the sum over its words.

Defined results: a null text or one without a letter is ``und`` with score 0;
ties go to the alphabetically first language; repeated rows get equal results; a
model fitted on no rows answers ``und``. An empty table gives an empty table.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histora.llm.common import hash_sample_each, materialise, small_batches, texts_of

UNKNOWN = "und"
TRAINING_ROWS = 6000
MODEL_WORDS = 60_000
LONGEST = 4
MAX_KNOWN = 300_000
_WORD = re.compile(r"[^\W\d_]+")  # also takes signs such as ½ and ², which are no letters


def count_words(text: str) -> Counter[str]:
    """The words of a text in lower case: runs of letters, as in training."""
    words = Counter(_WORD.findall(text.lower()))
    for word in [w for w in words if not w.isalpha()]:
        times = words.pop(word)
        for part in "".join(c if c.isalpha() else " " for c in word).split():
            words[part] += times
    return words


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word with marked ends; single characters have no marks."""
    marked = word if size == 1 else f"^{word}$"
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language: of words, and of n-grams by size."""

    languages: tuple[str, ...]
    words: dict[str, np.ndarray]
    grams: dict[int, dict[str, np.ndarray]]

    def word_score(self, word: str) -> np.ndarray:
        """Log-likelihood of a word under each language."""
        known = self.words.get(word)
        if known is not None:
            return known
        total, start, marked = np.zeros(len(self.languages)), 0, f"^{word}$"
        while start < len(marked):
            for size in range(LONGEST, 0, -1):
                known = self.grams[size].get(marked[start : start + size])
                if known is not None:
                    total = total + known
                    break
            start += size
        return total


def _log_shares(counts: list[dict[str, int]]) -> dict[str, np.ndarray]:
    """Smoothed log frequencies by language, less their mean over the languages.

    An unseen key gets the same floor in every language, so that one with few
    texts does not win by words that it lacks.
    """
    keys = list(dict.fromkeys(key for found in counts for key in found))
    table = np.array([[found.get(key, 0) for found in counts] for key in keys], dtype=float).reshape(len(keys), len(counts))
    totals = table.sum(axis=0) + 1
    logs = np.log(table / totals + 0.5 / totals.max(initial=1))
    return dict(zip(keys, logs - logs.mean(axis=1, keepdims=True), strict=True))


def fit_languages(labelled: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on (id, text, lang) rows: the whole texts of about ``rows`` of each language.

    The model keeps the ``MODEL_WORDS`` most frequent words of each language;
    n-grams are counted over the same words.
    """
    sample = hash_sample_each(labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()), "lang", F.col("id"), rows)
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)).alias("word")
    counted = sample.select("lang", word).groupBy("lang", "word").agg(F.count("*").alias("n"))
    counted = materialise(counted)
    languages = tuple(sorted(r["lang"] for r in counted.select("lang").distinct().collect()))
    by_language: dict[str, dict[str, int]] = {}
    for lang in languages:
        own = counted.where(F.col("lang") == lang).select("word", "n")
        by_language[lang] = dict(map(tuple, own.orderBy(F.col("n").desc(), "word").limit(MODEL_WORDS).collect()))
    parts = {
        size: [Counter(g for w in by_language[lang] for g in grams(w, size)) for lang in languages]
        for size in range(1, LONGEST + 1)
    }
    return LanguageModel(
        languages,
        _log_shares([by_language[lang] for lang in languages]),
        {size: _log_shares(counts) for size, counts in parts.items()},
    )


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, lang_pred and score (the winner's share of the probability, 0 to 1)."""
    broadcast = docs.sparkSession.sparkContext.broadcast(model)  # bounded by MODEL_WORDS a language

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast.value
        known: dict[str, int] = {}
        scores = np.zeros((MAX_KNOWN, len(model.languages)))
        for batch in small_batches(batches):
            langs, shares = [], []
            for text in texts_of(batch):
                words = count_words(text)
                if not words or not model.languages:
                    langs.append(UNKNOWN)
                    shares.append(0.0)
                    continue
                new = [word for word in words if word not in known]
                if len(known) + len(new) > len(scores):
                    known, new = {}, list(words)
                    scores = np.zeros((max(MAX_KNOWN, len(new)), len(model.languages)))
                for word in new:
                    scores[len(known)] = model.word_score(word)
                    known[word] = len(known)
                times = np.fromiter(words.values(), dtype=float, count=len(words))
                total = times @ scores[np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))]
                share = np.exp(total - total.max())
                best = int(np.argmax(total))
                langs.append(model.languages[best])
                shares.append(float(share[best] / share.sum()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(langs, pa.string()), pa.array(shares, pa.float64())], ["id", "lang_pred", "score"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
