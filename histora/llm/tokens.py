"""Fast exact encoding with byte-level BPE vocabularies of the tokenizers library.

Such a vocabulary never joins a word to the single space-led word after it, so
a text's ids are those of its words one after another. Words repeat, so every
worker keeps the ids of the words it has met and asks the library only for the new
ones of a whole batch, many in one text. A worker that gets no further texts for some seconds forgets
its words, so that the steps after encoding have that memory. Texts that hold one
of the vocabulary's special tokens are encoded by the library as they are.
"""

from __future__ import annotations

import re
from array import array
from itertools import pairwise
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from histora.llm.common import release_memory

MAX_WORDS = 1_000_000
IDLE_SECONDS = 4.0
CHUNK = 4096
JOINED = 128  # in longer texts the library takes more time for each word
BLANK = "\u0120"  # how byte-level vocabularies write a blank
_BORDER = re.compile(r"(?<=\S)(?= \S)")
# Signs after a letter; not the apostrophe, which can belong to the letters that follow.
_ENDS = re.compile(r"(.*[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f])([!-&(-/:-@\[-`{-~]+)")
_shared: dict[str, WordEncoder] = {}


class RecentWords:
    """What is known of words; keeps those met lately, at most about ``most``.

    A task looks words up inside a ``with`` block. They stay for the worker's next
    task if it comes within ``IDLE_SECONDS``.
    """

    def __init__(self, most: int = MAX_WORDS) -> None:
        self.most = most
        self.known: dict[str, object] = {}
        self.earlier: dict[str, object] = {}
        self.end: Timer | None = None

    def __enter__(self) -> RecentWords:
        if self.end:
            self.end.cancel()
            self.end.join()  # it may be forgetting them just now
        return self

    def __exit__(self, *error: object) -> None:
        self.end = Timer(IDLE_SECONDS, self.forget)
        self.end.daemon = True
        self.end.start()

    def forget(self) -> None:
        self.known, self.earlier = {}, {}
        release_memory()

    def missing(self, words: set[str]) -> list[str]:
        """The words nothing is known of. All others can be looked up until the next call."""
        new = words.difference(self.known)
        if len(self.known) + len(new) > self.most // 2:
            self.earlier, self.known, new = self.known, {}, words
        self.known.update({w: self.earlier[w] for w in new if w in self.earlier})
        return [w for w in new if w not in self.earlier]


class WordEncoder:
    """Encodes texts to packed token ids."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        vocabulary = self.tokenizer.get_vocab()
        self.starts_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.starts_word[[i for token, i in vocabulary.items() if token[0] == BLANK]] = True
        self.words = RecentWords()
        rules = self.tokenizer.pre_tokenizer
        self.parted = rules is not None and len(rules.pre_tokenize_str("a.)\na")) == 4  # signs and line ends have their own ids

    @classmethod
    def shared(cls, path: str) -> WordEncoder:
        """One encoder for all tasks of a Python worker."""
        if path not in _shared:
            _shared[path] = cls(path)
        return _shared[path]

    def _ids(self, texts: list[str]) -> list[bytes]:
        ids = []
        for start in range(0, len(texts), CHUNK):  # the library's results take far more memory than the ids
            found = self.tokenizer.encode_batch_fast(texts[start : start + CHUNK], add_special_tokens=False)
            ids += [array(self.dtype.char, got.ids).tobytes() for got in found]
        return ids

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of words, each with the blank before it, from a few long texts: one result a word takes twice the time."""
        ids = []
        for start in range(0, len(words), JOINED):
            some = ["", *words[start : start + JOINED]]
            found = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, dtype=self.dtype)
            starts = np.flatnonzero(self.starts_word[found])
            if len(starts) != len(some) - 1:  # a vocabulary that joins words, or marks them otherwise
                ids += self._ids([" " + word for word in some[1:]])
                continue
            data, ends = found.tobytes(), [*(starts * self.dtype.itemsize).tolist(), found.nbytes]
            ids += [data[a:b] for a, b in pairwise(ends)]
        return ids

    def _parts(self, word: str) -> tuple[str, ...]:
        """Words whose ids, one after another, are those of ``word``: its lines, and the signs at their ends."""
        if "\n" not in word:
            ended = _ENDS.fullmatch(word)
            return (ended[1], " " + ended[2]) if ended else (word,)
        first, *lines = word.split("\n")
        if not all(line and line == line.strip() for line in (first.removeprefix(" "), *lines)):
            return (word,)
        parts = self._parts(first)
        for line in lines:
            parts += (" \n", *self._parts(" " + line))
        return parts

    def _learn(self, words: set[str]) -> None:
        """Make sure that the ids of ``words`` are known."""
        cut = {}
        if self.parted:
            cut = {word: parts for word in words if not word.isalpha() and len(parts := self._parts(word)) > 1}
        joined, alone = [], []
        for word in self.words.missing(words.union(*cut.values())):
            if word not in cut:
                (alone if " " in word or word[-1].isspace() else joined).append(word)
        known = self.words.known
        known.update(zip(joined, self._word_ids(joined), strict=True))
        known.update(zip(alone, self._ids([w[1:] if w[0] == " " else " " + w for w in alone]), strict=True))
        known.update({word: b"".join(map(known.__getitem__, parts)) for word, parts in cut.items()})

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian numbers of ``dtype``."""
        return self.encode_column(pa.array(texts, pa.string())).to_pylist()

    def encode_column(self, texts: pa.Array) -> pa.Array:
        """``encode`` for a column of texts; a null is an empty text."""
        texts = texts.fill_null("")
        parts = pc.split_pattern(texts, " ")
        at = parts.offsets.to_numpy()
        sizes = np.diff(at)
        # A text's first word is marked by a blank; all others have one before them in the text.
        first = np.zeros(at[-1], dtype=bool)
        first[at[:-1]] = True
        marked = pc.binary_join_element_wise("", parts.values.take(pa.array(at[:-1])), " ")
        words = pc.replace_with_mask(parts.values, pa.array(first), marked).dictionary_encode()
        names, codes = words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy()
        ids = list(map(self.words.known.get, names))
        new = {w for w, known in zip(names, ids, strict=True) if known is None}
        odd = {w for w in new if len(w.strip()) < len(w) - (w[:1] == " ") or not w.strip()}

        special = np.zeros(len(texts), dtype=bool)
        for token in self.special:
            special |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        blanks = np.zeros(len(texts), dtype=bool)
        if odd:  # several blanks in a row belong together
            blanks = np.logical_or.reduceat(np.array([w in odd for w in names])[codes], at[:-1]) & ~special
        pieces = []
        for text in texts.filter(pa.array(blanks)).to_pylist():
            start, *rest = _BORDER.split(text)
            pieces.append([" " + start, *[piece[1:] for piece in rest]])
        self._learn((new - odd).union(*pieces))
        known = self.words.known

        plain = ~(special | blanks)
        ids = [known.get(w, b"") if i is None else i for w, i in zip(names, ids, strict=True)]
        found = pa.array(ids, pa.binary()).take(pa.array(codes[np.repeat(plain, sizes)]))
        # The ids of a text's words lie one after another already.
        borders = np.frombuffer(found.buffers()[1], dtype=np.int32)[np.cumsum([0, *sizes[plain]])]
        result = pa.Array.from_buffers(pa.binary(), len(borders) - 1, [None, pa.py_buffer(borders), found.buffers()[2]])
        if plain.all():
            return result
        others = [b"".join(map(known.__getitem__, words)) for words in pieces] + self._ids(texts.filter(pa.array(special)).to_pylist())
        order = np.argsort(np.concatenate([np.flatnonzero(rows) for rows in (plain, blanks, special)]))
        return pa.concat_arrays([result, pa.array(others, pa.binary())]).take(pa.array(order))
