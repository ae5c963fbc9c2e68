"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run is a stretch of consecutive words with smallest period q (words q apart are
equal), at least 12 words and two periods long, that no neighbouring word extends.

Every word of a run occurs twice in it at least. So a word that occurs only once
within the segment it stands in cuts the segment in two; the pieces have counts
of their own, and are cut again until nothing changes. Pieces shorter than the
shortest run are dropped. Ordinary prose is gone after a few rounds. What survives
is scanned: around the middle of every piece, then of its halves and so on, all
lags are tried at once for words that agree to both sides.

All texts of a batch are worked on together, as one array of word numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from histora.llm.common import small_batches

SHORTEST = 12  # words
CHUNK = 1 << 20  # bytes of text worked on at a time
RUN = ("start", "length", "period")


def _pieces(alive: np.ndarray, piece: np.ndarray, least: int) -> np.ndarray:
    """Number the stretches of living words within each piece; -1 for words outside and in short stretches."""
    change = np.ones(len(alive), dtype=bool)
    change[1:] = (alive[1:] != alive[:-1]) | (piece[1:] != piece[:-1])
    number = np.cumsum(change) - 1
    long_enough = np.bincount(number) >= least
    return np.where(alive & long_enough[number], number, -1)


def split_by_frequency(words: np.ndarray, piece: np.ndarray, least: int = SHORTEST) -> np.ndarray:
    """The piece of every word after all cuts; -1 for words that no run can hold."""
    piece = _pieces(piece >= 0, piece, least)
    while len(at := np.flatnonzero(piece >= 0)):
        pair = piece[at].astype(np.int64) * (int(words.max()) + 1) + words[at]
        _, inverse, counts = np.unique(pair, return_inverse=True, return_counts=True)
        rare = counts[inverse] < 2
        if not rare.any():
            break
        alive = piece >= 0
        alive[at[rare]] = False
        piece = _pieces(alive, piece, least)
    return piece


class _Agreement:
    """How many words agree from two places on, for many pairs of places at once.

    Level k numbers all stretches of 2 ** k words, so that equal ones have equal numbers.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.levels = [words]
        while 2 * (size := 1 << (len(self.levels) - 1)) <= len(words):
            last = self.levels[-1].astype(np.int64)
            self.levels.append(np.unique(last[:-size] * (int(last.max()) + 1) + last[size:], return_inverse=True)[1].astype(np.int32))

    def forward(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Words equal at left, left + 1, ... and right, right + 1, ...; left < right."""
        found = np.zeros(len(left), dtype=np.int64)
        for k in reversed(range(len(self.levels))):
            level = self.levels[k]
            inside = right + found < len(level)
            a, b = np.where(inside, left + found, 0), np.where(inside, right + found, 0)
            found += (inside & (level[a] == level[b])).astype(np.int64) << k
        return found

    def backward(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Words equal at left - 1, left - 2, ... and right - 1, right - 2, ...; left < right."""
        found = np.zeros(len(left), dtype=np.int64)
        for k in reversed(range(len(self.levels))):
            level = self.levels[k]
            start = left - found - (1 << k)
            inside = start >= 0
            a, b = np.where(inside, start, 0), np.where(inside, right - found - (1 << k), 0)
            found += (inside & (level[a] == level[b])).astype(np.int64) << k
        return found


def _lags(low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places one lag apart of which one is a middle, for every lag that fits into [low, high)."""
    for room, side in ((high - middle, 0), (middle - low + 1, 1)):
        room = np.maximum(room - 1, 0)
        lag = np.arange(room.sum()) - np.repeat(np.cumsum(room) - room, room) + 1
        centre = np.repeat(middle, room)
        yield (centre, centre + lag) if side == 0 else (centre - lag, centre)


def scan_lags(words: np.ndarray, piece: np.ndarray, least: int = SHORTEST) -> np.ndarray:
    """Rows (start, length, period) of all runs in the pieces, in order of start and period."""
    at = np.flatnonzero(piece >= 0)
    if not len(at):
        return np.zeros((0, 3), dtype=np.int64)
    # The pieces one after another, each followed by a number of its own, so that no run crosses a border.
    ends = np.flatnonzero(np.append(piece[at][1:] != piece[at][:-1], True)) + 1
    kept = np.unique(words[at], return_inverse=True)[1]
    line = np.insert(kept, ends, kept.max() + 1 + np.arange(len(ends))).astype(np.int32)
    origin = np.insert(at, ends, -1)
    high = ends + np.arange(len(ends))
    low = np.concatenate([[0], high[:-1] + 1])
    agree = _Agreement(line)
    found = []
    while len(low):
        middle = (low + high) // 2
        for left, right in _lags(low, middle, high):
            before, after = agree.backward(left, right), agree.forward(left, right)
            lag = right - left
            length = before + after + lag
            run = length >= np.maximum(2 * lag, least)
            found.append(np.stack([origin[(left - before)[run]], length[run], lag[run]], axis=1))
        low, high = np.concatenate([low, middle]), np.concatenate([middle, high])
        large = high - low >= least
        low, high = low[large], high[large]
    runs = np.unique(np.concatenate(found), axis=0)
    # The same stretch also has every multiple of its smallest period, which comes first.
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_texts(texts: list[list[bytes]], least: int = SHORTEST) -> list[np.ndarray]:
    """Runs (start, length, period) of each list of words; starts count from the list's first word."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    numbers: dict[bytes, int] = {}
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for t in texts for w in t), dtype=np.int64, count=int(sizes.sum()))
    text = np.repeat(np.arange(len(texts)), sizes)
    runs = scan_lags(words, split_by_frequency(words, text, least), least)
    borders = np.concatenate([[0], np.cumsum(sizes)])
    cuts = np.searchsorted(runs[:, 0], borders)
    return [runs[a:b] - [start, 0, 0] for a, b, start in zip(cuts[:-1], cuts[1:], borders[:-1], strict=True)]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by single blanks, of every run only the first period."""
    if not len(runs):
        return b" ".join(words)
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0)])


def _groups(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    """The words of the texts, a bounded amount of text at a time (or one long text)."""
    held, size = [], 0
    for text in texts:
        held.append((text or b"").split())  # on blanks, tabs and line ends
        size += len(text or b"")
        if size >= CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


def mark_word_runs(docs: DataFrame, text: str = "text", least: int = SHORTEST) -> DataFrame:
    """Add ``runs`` (start, length and period, by start, then period), ``n_words`` and ``collapsed``.

    ``collapsed`` is the text with only the first period of every run. Null and
    empty texts have no words, no runs and an empty collapsed text; rows repeat
    as they are. Other columns are kept, but for ones with these three names.
    """
    others = [c for c in docs.columns if c not in ("runs", "n_words", "collapsed")]
    kept = docs.select([f"`{c}`" for c in others])
    run = T.StructType([T.StructField(name, T.LongType()) for name in RUN])
    added = {"runs": T.ArrayType(run), "n_words": T.LongType(), "collapsed": T.StringType()}
    schema = T.StructType([*kept.schema, *(T.StructField(name, kind) for name, kind in added.items())])
    at = others.index(text)
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in RUN]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            runs, counts, collapsed = [], [], []
            for group in _groups(batch.column(at).cast(pa.binary()).to_pylist()):
                for words, found in zip(group, runs_of_texts(group, least), strict=True):
                    runs.append([dict(zip(RUN, run, strict=True)) for run in found.tolist()])
                    counts.append(len(words))
                    collapsed.append(collapse(words, found))
            new = [pa.array(runs, run_type), pa.array(counts, pa.int64()), pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], schema.names)

    return kept.mapInArrow(work, schema)
