"""SentencePiece encoding and decoding with the tokenizers library.

The model file is parsed here, field by field, and rebuilt as a pipeline of the
tokenizers library: the model's own normalisation table, the marker that stands
for a blank, the pieces with their scores (a unigram model uses them as they
are; a byte-pair model's scores give the order of its merges) and the byte
pieces for characters outside the vocabulary.

If no piece holds a marker after another character, no piece can cross a word's
start, so a text's ids are those of its words one after another: known words are
looked up, new ones encoded, many of a byte-pair model in one text. Every new word
is also encoded with the sentencepiece library, and a document tells whether all
its words agree. Every document's ids are decoded by putting the texts and bytes of
their pieces together; the tokenizers library decodes ids that make no valid text.

Defined results: a null or empty text has no ids and decodes to an empty text;
repeated rows get equal results; an empty table gives an empty table. Columns
besides the id and the text are not read.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from histora.llm.common import small_batches, texts_of
from histora.llm.tokens import RecentWords

MARKER = "▁"
UNKNOWN_PIECE, CONTROL_PIECE, BYTE_PIECE = 2, 3, 6  # piece types of the model format
BYTE_PAIR_MODEL = 2
JOINED = 128  # new words in one text: one result a word takes longer, and so do the merges of a long text
_WORD = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+")
_shared: dict[str, Codec] = {}


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) pairs of a protocol-buffer message."""

    def number(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value, at
            shift += 7

    at = 0
    while at < len(data):
        tag, at = number(at)
        kind = tag & 7
        if kind == 0:
            value, at = number(at)
        else:
            size, at = number(at) if kind == 2 else ({1: 8, 5: 4}[kind], at)
            value, at = data[at : at + size], at + size
        yield tag >> 3, value


class ModelFile:
    """Pieces and settings of a SentencePiece model file."""

    def __init__(self, data: bytes) -> None:
        self.pieces: list[tuple[str, float, int]] = []
        self.byte_pair = self.byte_fallback = False
        self.charsmap, self.dummy_prefix, self.trim = b"", True, True
        for field, value in _fields(data):
            if field == 1:
                piece = {1: b"", 2: struct.pack("<f", 0.0), 3: 1} | dict(_fields(value))
                self.pieces.append((piece[1].decode(), struct.unpack("<f", piece[2])[0], piece[3]))
            elif field == 2:
                trainer = dict(_fields(value))
                self.byte_pair = trainer.get(3, 1) == BYTE_PAIR_MODEL
                self.byte_fallback = bool(trainer.get(35, 0))
            elif field == 3:
                rules = dict(_fields(value))
                self.charsmap = rules.get(2, b"")
                self.dummy_prefix, self.trim = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        self.unknown = next((i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN_PIECE), 0)

    def merges(self) -> list[tuple[str, str]]:
        """Pairs of pieces that join to a piece, best score first."""
        scores = {piece: score for piece, score, kind in self.pieces if kind not in (CONTROL_PIECE, BYTE_PIECE)}
        pairs = []
        for piece, score in scores.items():
            cuts = ((piece[:i], piece[i:]) for i in range(1, len(piece)))
            own = [(a, b) for a, b in cuts if a in scores and b in scores]
            pairs += [(-score, pair) for pair in sorted(own, key=lambda p: (-scores[p[0]], -scores[p[1]]))]
        return [pair for _, pair in sorted(pairs, key=lambda x: x[0])]


class Codec:
    """Encoder and decoder of one model file, with the words it has met."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            data = file.read()
        self.model = spec = ModelFile(data)
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=data)
        if spec.byte_pair:
            ids = {piece: i for i, (piece, _, _) in enumerate(spec.pieces)}
            backend = models.BPE(
                ids, spec.merges(), unk_token=spec.pieces[spec.unknown][0], fuse_unk=True, byte_fallback=spec.byte_fallback
            )
        else:
            backend = models.Unigram([(p, s) for p, s, _ in spec.pieces], spec.unknown, spec.byte_fallback)
        self.tokenizer = Tokenizer(backend)
        steps = [normalizers.Precompiled(spec.charsmap)] if spec.charsmap else []
        if spec.trim:
            steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
        self.normaliser = normalizers.Sequence(steps) if steps else None
        self.tokenizer.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()])
        self.by_word = not any(MARKER in p.lstrip(MARKER) for p, _, _ in spec.pieces)
        self.starts_word = np.array([p.startswith(MARKER) for p, _, _ in spec.pieces])
        spelled = [bytes([int(p[3:5], 16)]) if kind == BYTE_PIECE else p.replace(MARKER, " ").encode() for p, _, kind in spec.pieces]
        self.spelled = pa.array([*spelled, b""], pa.large_binary())  # ids that the model does not have are skipped
        self.words = RecentWords()
        self.disputed: set[str] = set()  # words that the two libraries encode differently

    @classmethod
    def shared(cls, path: str) -> Codec:
        """One codec for all tasks of a Python worker."""
        if path not in _shared:
            _shared[path] = cls(path)
        return _shared[path]

    def normalise(self, text: str) -> str:
        """The text as the model sees it, before blanks become markers."""
        return self.normaliser.normalize_str(text) if self.normaliser else text

    def _learn(self, words: set[str]) -> None:
        """Encode new words with both libraries."""
        joined, alone = [], []
        together = self.by_word and self.model.byte_pair  # rounded sums of scores could differ in a longer text
        for word in self.words.missing(words):
            (joined if together and len(word) > 1 and word.rfind(MARKER) == 0 else alone).append(word)
        for start in range(0, len(joined), JOINED):
            some = joined[start : start + JOINED]
            if not self._learn_joined(some):
                alone += some
        if alone:
            self._learn_alone(alone)

    def _learn_joined(self, words: list[str]) -> bool:
        """Encode words, each with the marker before it, as one text; False if the libraries or the words' starts differ."""
        text = "".join(words)
        ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        found = np.array(ids, dtype=np.int32)
        starts = np.flatnonzero(self.starts_word[found])
        if len(starts) != len(words) or ids != self.reference.encode(text.replace(MARKER, " ")[int(self.model.dummy_prefix) :]):
            return False
        data, ends = found.tobytes(), [*(starts * found.itemsize).tolist(), found.nbytes]
        self.words.known.update(zip(words, [data[a:b] for a, b in pairwise(ends)], strict=True))
        return True

    def _learn_alone(self, words: list[str]) -> None:
        """Encode words one by one, and note those that the libraries encode differently."""
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        lead = int(self.model.dummy_prefix)
        blank = [self.by_word and set(w) == {MARKER} for w in words]  # blanks at a text's end need a word before them
        plain = [w.replace(MARKER, " ") for w in words]
        plain = [f"a{p}" if alone else p[lead:] if p.startswith(" ") else p for p, alone in zip(plain, blank, strict=True)]
        checked = [ids[alone:] for ids, alone in zip(self.reference.encode(plain, num_threads=1), blank, strict=True)]
        for word, got, wanted in zip(words, found, checked, strict=True):
            self.words.known[word] = np.array(got.ids, dtype=np.int32).tobytes()
            if got.ids != wanted:
                self.disputed.add(word)

    def _parts(self, text: str) -> str:
        """The marked parts of a normalised text that are encoded by themselves, with blanks between them."""
        marked = (MARKER if self.model.dummy_prefix else "") + text.replace(" ", MARKER) if text else ""
        if not self.by_word:
            return marked
        if MARKER * 2 in marked:  # several blanks in a row belong together
            return " ".join(_WORD.findall(marked))
        return marked.replace(MARKER, f" {MARKER}")

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.Array]:
        """Token ids of each normalised text, and whether both libraries agree on all its parts."""
        parts = pc.split_pattern(pa.array(map(self._parts, texts), pa.large_string()), " ")
        words, starts = parts.values.dictionary_encode(), parts.offsets.to_numpy()[:-1]
        names = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.words.known.get, names))
        self._learn({w for w, known in zip(names, ids, strict=True) if known is None})
        ids = [self.words.known[w] if known is None else known for w, known in zip(names, ids, strict=True)]
        found = pa.array(ids, pa.large_binary()).take(words.indices)
        ends = np.cumsum([0, *np.add.reduceat(pc.binary_length(found).to_numpy() // 4, starts)])
        flat = pa.Array.from_buffers(pa.int32(), ends[-1], [None, found.buffers()[2]])  # they lie one after another already
        disputed = np.array([w in self.disputed for w in names])[words.indices.to_numpy()]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat), pa.array(~np.logical_or.reduceat(disputed, starts))

    def decode(self, column: pa.ListArray) -> list[str]:
        """Texts of token ids, without the blank put before a text."""
        ids, lead, texts = column.flatten(), int(self.model.dummy_prefix), []
        found = self.spelled.take(pc.min_element_wise(ids, len(self.spelled) - 1))
        ends = np.cumsum([0, *pc.list_value_length(column).fill_null(0).to_pylist()])
        borders = np.append(0, np.cumsum(pc.binary_length(found).to_numpy()))[ends]
        data = memoryview(found.buffers()[2] or b"")
        for (start, end), (first, last) in zip(pairwise(borders.tolist()), pairwise(ends.tolist()), strict=True):
            try:
                text = str(data[start:end], "utf-8")
            except UnicodeDecodeError:
                text = self.tokenizer.decode(ids[first:last].to_pylist(), skip_special_tokens=False)
            texts.append(text[lead:] if text.startswith(" ") else text)
        return texts


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, ids, parity (both libraries agree) and restored (decoding gives the normalised text)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.shared(model_path)
        with codec.words:
            for batch in small_batches(batches):
                texts = list(map(codec.normalise, texts_of(batch)))
                ids, same = codec.encode(texts)
                restored = [text == decoded for text, decoded in zip(texts, codec.decode(ids), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), ids, same, pa.array(restored)], ["id", "ids", "parity", "restored"]
                )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(encode, f"id {kind}, ids array<int>, parity boolean, restored boolean").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, model_path: str, id_col: str = "doc_id") -> DataFrame:
    """id and text, from rows (id, ids)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.shared(model_path)
        for batch in small_batches(batches):
            texts = pa.array(codec.decode(batch.column("ids")), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), texts], ["id", "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    source = encoded.select(F.col(id_col).alias("id"), "ids")
    return source.mapInArrow(decode, f"id {kind}, text string").withColumnRenamed("id", id_col)
