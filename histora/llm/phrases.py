"""Phrases of two to five words that belong together, counted exactly over a whole corpus.

Every place in a text where two frequent words meet starts a pointer to the words
that follow (five at most, up to the first rare word or the end of the piece of text).
Pointers are dealt to tasks by their leading words, so that all places of a phrase
meet. There a three-way quicksort by one word after another sorts them: pointers equal
to the pivot in their first k words are a phrase, and their number is its count.
Parts that are smaller than the least count hold no frequent phrase and are abandoned.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histora.llm.common import broadcast_if_small, materialise, release_memory

LONGEST = 5  # words
LEAST = 100  # places
TOP = 2000
CHUNK = 1 << 23  # bytes of text worked on at a time
HELD = 500_000  # distinct words a task holds before it passes their counts on
HOT = 200  # a word is hot when it makes up more than one in so many
FREQUENT = 4_000_000  # frequent words known to every task (8 bytes each); with more, none are told apart
PLACES = 1_000_000  # words of the corpus for each group of pointers that is sorted on its own
_BORDER = b"\xff"  # no UTF-8 text holds this byte
_TABLE = bytes(b + 32 if 65 <= b <= 90 else 255 if b in b".,;:!?" or 10 <= b <= 13 else b for b in range(256))


def _words(texts: list[bytes]) -> list[bytes]:
    """The words of some texts in lower case; a border stands between pieces."""
    data = b"\n".join(texts).translate(_TABLE)
    return data.replace(_BORDER, b" \xff ").split()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts of one language, a bounded amount at a time (or one long text)."""
    held: dict[str, list[bytes]] = {}
    sizes: Counter[str] = Counter()
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            held.setdefault(lang, []).append(text.as_py())
            sizes[lang] += len(held[lang][-1]) + 1
            if sum(sizes.values()) >= CHUNK:
                largest = max(sizes, key=lambda k: (sizes[k], k))
                del sizes[largest]
                yield largest, held.pop(largest)
    yield from held.items()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter[bytes]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while counts:
            lang, found = counts.popitem()
            words = pa.array(found.keys(), pa.binary(), size=len(found)).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(found)), words, pa.array(found.values(), pa.int64(), size=len(found))], ["lang", "word", "n"])

    for lang, texts in _chunks(batches):
        found = counts.setdefault(lang, Counter())
        found.update(_words(texts))
        found.pop(_BORDER, None)
        if sum(map(len, counts.values())) >= HELD:
            del found
            yield from flush()
    yield from flush()
    release_memory()


def _code(lang: str, word: bytes) -> int:
    """The same number as Spark's ``xxhash64(lang, word)``."""
    return xxhash.xxh64_intdigest(word, xxhash.xxh64_intdigest(lang.encode(), 42))


def _mix(columns: list[np.ndarray]) -> np.ndarray:
    total = np.zeros(len(columns[0]), dtype=np.uint64)
    for column in columns:
        total = (total ^ column) * np.uint64(0xBF58476D1CE4E5B9)
        total ^= total >> np.uint64(31)
    return total


def ranks_of(codes: np.ndarray, ranked: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The place of each code in ``ranked``, from 1; 0 for others. ``order`` sorts ``ranked``."""
    if not len(ranked):
        return np.zeros_like(codes)
    at = order[np.minimum(np.searchsorted(ranked, codes, sorter=order), len(ranked) - 1)]
    return np.where(ranked[at] == codes, at + 1, 0).astype(np.uint64)


def pointers(codes: np.ndarray, hot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of up to five words for every place where two frequent words meet, and by how many words each is dealt.

    ``codes`` is 0 at borders and rare words. A row is dealt by its words up to the
    first that is not hot (two at least), so no task gets more rows than one such word
    has places. Shorter phrases of hot words alone would then be scattered: they are added as rows of their own.
    """
    rows = np.zeros((LONGEST, len(codes)), dtype=codes.dtype)
    rows[0] = codes
    for k in range(1, LONGEST):
        rows[k, :-k] = np.where(rows[k - 1, :-k] > 0, codes[k:], 0)
    rows = rows[:, rows[1] > 0]
    is_hot = np.isin(rows, hot)
    length = (rows > 0).sum(axis=0)
    leading = np.minimum(np.cumprod(is_hot, axis=0, dtype=np.int8).sum(axis=0) + 1, length)
    leading = np.maximum(leading, 2)
    parts, dealt = [rows], [leading]
    for k in range(2, LONGEST):
        short = rows[:, leading > k].copy()
        short[k:] = 0
        parts.append(short)
        dealt.append(np.full(short.shape[1], k))
    return np.concatenate(parts, axis=1), np.concatenate(dealt)


def merge_equal(rows: np.ndarray, dealt: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows, and how often each occurs."""
    _, first, inverse, counts = np.unique(_mix(list(rows)), return_index=True, return_inverse=True, return_counts=True)
    odd = (rows != rows[:, first[inverse]]).any(axis=0)  # other words with the same hash stay apart
    if odd.any():
        counts = counts - np.bincount(inverse[odd], minlength=len(first))
        first, counts = np.concatenate([first, np.flatnonzero(odd)]), np.concatenate([counts, np.ones(odd.sum(), dtype=counts.dtype)])
    return rows[:, first], dealt[first], counts


def sort_pointers(rows: np.ndarray, dealt: np.ndarray, counts: np.ndarray, least: int) -> list[tuple[list[int], int]]:
    """(words, count) of every phrase with ``least`` places or more, by multikey three-way quicksort.

    All parts are split in step: each round picks a pivot for every part and deals its
    pointers to smaller, equal and larger. Equal ones go on with the next word.
    """
    pointer = np.arange(rows.shape[1])
    part = np.zeros(len(pointer), dtype=np.int64)
    depth = np.zeros(len(pointer), dtype=np.int64)  # words that all pointers of the part share
    found = []
    chance = np.random.default_rng(5)  # decides the order of work, not the result
    while len(pointer):
        start = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        size = np.diff(np.append(start, len(part)))
        word = rows[depth, pointer]
        pivot = np.repeat(word[start + chance.integers(0, size)], size)
        side = (word >= pivot).astype(np.int64) + (word > pivot)
        part = np.repeat(np.arange(len(start)), size) * 3 + side
        order = np.argsort(part, kind="stable")
        pointer, part, side, depth, word = pointer[order], part[order], side[order], depth[order], word[order]
        depth = depth + (side == 1)
        new = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        size = np.diff(np.append(new, len(part)))
        whole = np.where((side == 1) & (dealt[pointer] > depth), 0, counts[pointer])  # scattered ones are counted elsewhere
        phrase = (side[new] == 1) & (depth[new] >= 2) & (word[new] > 0)
        total = np.add.reduceat(whole, new)
        for at, n in zip(new[phrase & (total >= least)], total[phrase & (total >= least)], strict=True):
            found.append((rows[: depth[at], pointer[at]].astype(np.int64).tolist(), int(n)))
        # Go on with parts that can still hold a frequent phrase.
        alive = np.repeat(np.add.reduceat(counts[pointer], new) >= least, size) & ~((side == 1) & ((word == 0) | (depth == LONGEST)))
        pointer, part, depth = pointer[alive], part[alive], depth[alive]
    return found


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def frequent_words(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """(lang, word, f, n, code): words with ``least`` places or more, and the number of all words of the language."""
    counts = _texts(docs).mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("f"))
    counts = materialise(counts)
    totals = counts.groupBy("lang").agg(F.sum("f").alias("n"))
    return materialise(counts.where(F.col("f") >= least).join(totals, "lang").withColumn("code", F.xxhash64("lang", "word")))


def frequent_phrases(docs: DataFrame, words: DataFrame, least: int = LEAST, known: int = FREQUENT) -> DataFrame:
    """(codes, f): all phrases of two to five words with ``least`` places or more.

    Up to ``known`` frequent words are sent to every task, where all others end a phrase
    early, and pointers hold the words' ranks. With more of them every word may go on, at
    the price of a larger shuffle.
    """
    total = words.groupBy("lang").agg(F.first("n").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    groups = int(total // PLACES) + 1
    context = docs.sparkSession.sparkContext

    def codes_of(chosen: DataFrame) -> np.ndarray:
        """The words' codes, most frequent first."""
        return np.array([r[0] for r in chosen.orderBy(F.desc("f"), "code").select("code").collect()], dtype=np.int64).astype(np.uint64)

    hot_words = codes_of(words.where(F.col("f") > total / HOT))  # at most HOT of them
    ranked = codes_of(words) if words.count() <= known else None
    if ranked is not None:
        hot_words = np.arange(1, len(hot_words) + 1, dtype=np.uint64)
    hot, frequent = context.broadcast(hot_words), context.broadcast(ranked)

    def numbered(lang: str, texts: list[bytes], order: np.ndarray | None) -> np.ndarray:
        """The words' codes or ranks, without the words themselves."""
        found = _words(texts)
        texts.clear()
        distinct = list(set(found))
        own = np.fromiter((_code(lang, word) for word in distinct), dtype=np.uint64, count=len(distinct))
        if order is not None:
            own = ranks_of(own, frequent.value, order)
        numbers = dict(zip(distinct, own.tolist(), strict=True))
        numbers[_BORDER] = 0
        kind = np.uint64 if order is None or len(order) >= 1 << 32 else np.uint32
        return np.fromiter(map(numbers.__getitem__, found), dtype=kind, count=len(found))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = None if frequent.value is None else np.argsort(frequent.value)
        for lang, texts in _chunks(batches):
            codes = numbered(lang, texts, order)
            rows, dealt, counts = merge_equal(*pointers(codes, hot.value.astype(codes.dtype)))
            leading = [np.where(k < dealt, rows[k], 0) for k in range(LONGEST)]
            group = (_mix(leading) % np.uint64(groups)).astype(np.int64)
            by_group = np.lexsort((rows[1], rows[0], group))
            rows, dealt, counts, group = rows[:, by_group], dealt[by_group], counts[by_group], group[by_group]
            start = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, dtype=np.int64)
            end = np.append(start[1:], len(group))
            whole = np.concatenate([rows, [dealt.astype(np.uint64)], [counts.astype(np.uint64)]])
            blocks = [_packed(np.ascontiguousarray(whole[:, a:b])) for a, b in zip(start, end)]
            yield pa.RecordBatch.from_arrays([pa.array(group[start]), pa.array(blocks, pa.binary())], ["group", "block"])
            del codes, rows, dealt, counts, leading, group, by_group, whole, blocks
        release_memory()

    def phrases_of(blocks: pa.ChunkedArray) -> list[tuple[list[int], int]]:
        together = np.concatenate([_unpacked(b.as_buffer(), LONGEST + 2) for b in blocks], axis=1)
        return sort_pointers(together[:LONGEST], together[LONGEST].astype(np.int64), together[LONGEST + 1].astype(np.int64), least)

    def count(table: pa.Table) -> pa.Table:
        found = phrases_of(table.column("block"))
        release_memory()
        if frequent.value is not None:
            back = frequent.value.astype(np.int64)
            found = [(back[np.array(ranks) - 1].tolist(), n) for ranks, n in found]
        return pa.table({"codes": pa.array([f[0] for f in found], pa.list_(pa.int64())), "f": pa.array([f[1] for f in found], pa.int64())})

    return _texts(docs).mapInArrow(deal, "group long, block binary").groupBy("group").applyInArrow(count, "codes array<long>, f long")


def _packed(numbers: np.ndarray) -> bytes:
    """Rows of 64-bit numbers with all first bytes together, then all second ones: small numbers compress to little."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1, 8).transpose(0, 2, 1)).tobytes()


def _unpacked(data: pa.Buffer, rows: int) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(rows, 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint64)[:, :, 0]


def _exact(*factors: Column) -> Column:
    product = factors[0].cast("decimal(38,0)")
    for factor in factors[1:]:
        product = (product * factor).cast("decimal(38,0)")
    return product


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP, known: int = FREQUENT) -> DataFrame:
    """The ``top`` phrases of every language: lang, rank, phrase, a, l, r, n, score.

    A phrase with ``a`` places is scored at its weakest cut into a first part (``l``
    places) and a rest (``r``): 1000 * a * n / (l * r), rounded down, with ``n`` words
    in the language. A phrase that lies in a longer one with as many places is left
    out. A-Z count as lower case; null texts are empty, a null language is ``und``,
    repeated rows count each time. No words, no rows.
    """
    words = frequent_words(docs, least)
    phrases = materialise(frequent_phrases(docs, words, least, known))
    counts = phrases.unionByName(words.select(F.array("code").alias("codes"), "f"))
    size = F.size("codes")

    # Weakest cut.
    cuts = phrases.select("codes", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.slice("codes", F.lit(1), F.col("k"))).withColumn("right", F.slice("codes", F.col("k") + 1, size - F.col("k")))
    cuts = cuts.join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right")
    language = words.select(F.col("code").alias("first"), "lang", "n")
    cuts = cuts.withColumn("first", F.col("codes")[0]).join(language, "first")
    cuts = cuts.withColumn("above", _exact(F.lit(1000), F.col("a"), F.col("n"))).withColumn("below", _exact(F.col("l"), F.col("r")))
    weakest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("codes", "a", "lang", "n").agg(weakest.alias("cut"))

    # Phrases that a longer one stands for.
    inner = phrases.where(size > 2).select("codes", "f", F.explode(F.sequence(F.lit(2), size - 1)).alias("width"))
    inner = inner.select("f", "codes", "width", F.explode(F.sequence(F.lit(1), size - F.col("width") + 1)).alias("start"))
    longer = inner.groupBy(F.slice("codes", F.col("start"), F.col("width")).alias("codes")).agg(F.max("f").alias("longer"))
    kept = scored.join(longer, "codes", "left").where(F.col("longer").isNull() | (F.col("longer") < F.col("a")))

    # Back to words, and the best of each language.
    spelled = kept.select("codes", F.posexplode("codes").alias("at", "code")).join(broadcast_if_small(words.select("code", "word")), "code")
    spelled = spelled.groupBy("codes").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    named = kept.join(spelled, "codes").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = named.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order)))
    ranked = first.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
