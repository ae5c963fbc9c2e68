"""Personal data in whole texts: fixed rules, and a trained tagger for what they miss.

The rules find e-mail and IP addresses, payment cards and international phone
numbers. A character-level tagger, trained on labelled spans, then reads the
surroundings of every digit and at sign in overlapping windows; no kind can do
without those characters. Where windows overlap, a character's scores come from
the window that sees most on both sides of it, and one decoding runs over the
whole stretch. The tagger's spans are added where they meet no rule's span and
pass the kind's own test (valid address parts, check digit, number of digits),
for example a phone number without its country code, or a card number that
other digits precede.

Defined results: a null or empty text has no spans; repeated rows get equal
results; an empty table gives an empty table; without labelled spans only the
rules apply. Other columns are carried along by ``mask_personal_data`` alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histora.llm.char_tagger import PAD, Tagger, classes_of, train_tagger
from histora.llm.common import hash_sample, small_batches, strings, texts_of

KINDS = ("email", "ip", "card", "phone")
WINDOW = 64
STRIDE = 32
MARGIN = 16
TRAINING_WINDOWS = 2500
BATCH = 1024
Span = tuple[int, int, int]  # kind, start, end

# Each pattern also matches the plain runs it starts from, so that a long run is read once.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]+){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANCHOR = re.compile(r"[0-9@]")
_DIGIT = re.compile(r"[0-9]")
_ADDRESS = re.compile(r"[^\s@]+@[^\s@]+\.[A-Za-z0-9-]+")
_LOCAL = re.compile(r"[\w.%+\u0300-\u036f-]")  # with combining accents
_DOMAIN = re.compile(r"@[\w.\u0300-\u036f-]*\.[A-Za-z0-9-]+")


def passes_check_digit(digits: str) -> bool:
    """The Luhn test."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def is_valid(kind: int, text: str) -> bool:
    """Whether ``text`` can be personal data of this kind."""
    if kind == 0:
        return _ADDRESS.fullmatch(text) is not None
    if kind == 1:
        parts = text.split(".")
        return len(parts) == 4 and all(p.isascii() and p.isdigit() and int(p[-4:]) <= 255 and not p[:-3].strip("0") for p in parts)
    digits = "".join(_DIGIT.findall(text))
    if kind == 2:
        return 13 <= len(digits) <= 19 and passes_check_digit(digits)
    return 9 <= len(digits) <= 15


def rule_spans(text: str, check_digit: bool = True) -> list[Span]:
    """Spans found by the rules, by kind and start; optionally cards with any last digit."""
    if not _ANCHOR.search(text):
        return []
    found = []
    if "@" in text:
        found += [(0, *m.span()) for m in _EMAIL.finditer(text) if m[1]]
    found += [(1, *m.span()) for m in _IP.finditer(text) if m[1] and is_valid(1, m[0])]
    cards = (m for m in _CARD.finditer(text) if 13 <= len(_DIGIT.findall(m[0])) <= 19)
    found += [(2, *m.span()) for m in cards if not check_digit or is_valid(2, m[0])]
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if is_valid(3, m[0])]
    return found


def stretches(text: str) -> list[tuple[int, int]]:
    """Surroundings of all digits and at signs, joined where they touch.

    Around an at sign they reach past the next white space on both sides, since
    the parts of an address can have any length.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    at = np.flatnonzero(np.isin(codes, _ANCHORS))
    if not len(at):
        return []
    starts, ends = at - MARGIN, at + 1 + MARGIN
    signs = codes[at] == ord("@")
    if signs.any():
        blanks = np.concatenate([[-1], np.flatnonzero(_BLANK[np.minimum(codes, len(_BLANK) - 1)]), [len(codes)]])
        after = np.searchsorted(blanks, at[signs])
        starts[signs] = np.minimum(starts[signs], blanks[after - 1])
        ends[signs] = np.maximum(ends[signs], blanks[after] + 1)
    starts, ends = np.minimum.accumulate(starts[::-1])[::-1], np.maximum.accumulate(ends)
    breaks = np.flatnonzero(starts[1:] >= ends[:-1])
    starts, ends = starts[np.concatenate([[0], breaks + 1])], ends[np.concatenate([breaks, [len(at) - 1]])]
    return [(max(0, int(s)), min(len(text), int(e))) for s, e in zip(starts, ends, strict=True)]


_ANCHORS = np.array([ord(c) for c in "0123456789@"], dtype="<u4")
_BLANK = np.array([chr(c).isspace() for c in range(0x3002)])  # no white space comes later


def whole_address(text: str, start: int, end: int) -> tuple[int, int]:
    """The whole e-mail address of which ``text[start:end]`` holds the at sign and perhaps not all characters."""
    at = text.find("@", start, end)
    domain = _DOMAIN.match(text, at) if at >= 0 else None
    if not domain or text.find("@", at + 1, end) >= 0:
        return start, end
    while start < at and text[start] in " .,:;()<>[]{}\"'":
        start += 1
    while start > 0 and _LOCAL.match(text[start - 1]):
        start -= 1
    return start, domain.end()


def _windows(classes: np.ndarray) -> np.ndarray:
    """Overlapping windows over a stretch, the last one padded."""
    count = max(1, -(-(len(classes) - WINDOW) // STRIDE) + 1)
    padded = np.full((count - 1) * STRIDE + WINDOW, PAD, dtype=np.uint8)
    padded[: len(classes)] = classes
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


def _reconciled(scores: np.ndarray, length: int) -> np.ndarray:
    """One row of tag scores per character, each from the window that is centred best on it."""
    at = np.arange(length)
    window = np.clip((at - (WINDOW - STRIDE) // 2) // STRIDE, 0, len(scores) - 1)
    return scores[window, at - window * STRIDE]


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger finds in each text and that pass their kind's test."""
    found: list[list[Span]] = [[] for _ in texts]
    places = [(row, start, end) for row, text in enumerate(texts) for start, end in stretches(text)]
    places.sort(key=lambda p: p[2] - p[1])  # so that stretches decoded together are about equally long
    held: list[tuple[int, int, int, np.ndarray]] = []

    def settle() -> None:
        windows = np.concatenate([w for *_, w in held])
        scores = np.concatenate([tagger.scores(windows[i : i + BATCH]) for i in range(0, len(windows), BATCH)])
        longest = max(end - start for _, start, end, _ in held)
        rows, at = np.zeros((len(held), longest, scores.shape[2]), dtype=np.float32), 0
        rows[:, :, 0] = 50  # nothing past a stretch's end
        for i, (_, start, end, own) in enumerate(held):
            rows[i, : end - start] = _reconciled(scores[at : at + len(own)], end - start)
            at += len(own)
        for (row, start, end, _), tags in zip(held, tagger.decode(rows), strict=True):
            tags = tags[: end - start]
            first = np.flatnonzero((tags > 0) & ((tags % 2 == 1) | (np.concatenate([[0], tags[:-1]]) == 0)))
            for s in first.tolist():
                kind, e = (int(tags[s]) - 1) // 2, s + 1
                while e < len(tags) and tags[e] == 2 * kind + 2:
                    e += 1
                first_at, last = whole_address(texts[row], start + s, start + e) if kind == 0 else (start + s, start + e)
                piece = texts[row][first_at:last]
                lead, piece = len(piece) - len(piece.lstrip(" .,:")), piece.strip(" .,:")
                if is_valid(kind, piece):
                    found[row].append((kind, first_at + lead, first_at + lead + len(piece)))

    total = 0
    for row, start, end in places:
        if held and (len(held) + 1) * (end - start) > BATCH * WINDOW:  # all are padded to the longest
            settle()
            held, total = [], 0
        own = _windows(classes_of(texts[row][start:end]))
        held.append((row, start, end, own))
        total += len(own)
        if total >= BATCH:
            settle()
            held, total = [], 0
    if held:
        settle()
    return found


def find_spans(tagger: Tagger | None, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the rules' spans and all spans, both by kind and start."""
    base = [rule_spans(t) for t in texts]
    more = tagged_spans(tagger, texts) if tagger else [[] for _ in texts]
    out = []
    for rules, tagged in zip(base, more, strict=True):
        taken = sorted((s, e) for _, s, e in rules)
        starts = np.array([s for s, _ in taken])
        reach = np.maximum.accumulate([e for _, e in taken]) if taken else starts
        free = []
        for kind, start, end in tagged:
            before = int(np.searchsorted(starts, end))
            if not before or reach[before - 1] <= start:
                free.append((kind, start, end))
        out.append((rules, sorted([*rules, *free])))
    return out


def label_windows(text: str, spans: list[Span]) -> list[tuple[bytes, bytes]]:
    """Training windows of a labelled text: character classes and tags."""
    tags = np.zeros(len(text), dtype=np.uint8)
    for kind, start, end in reversed(spans):
        tags[start:end], tags[start] = 2 * kind + 2, 2 * kind + 1
    out = []
    for start, end in stretches(text):
        pairs = zip(_windows(classes_of(text[start:end])), _windows(tags[start:end]), strict=True)
        out += [(c.tobytes(), t.tobytes()) for c, t in pairs]
    return out


def fit_tagger(docs: DataFrame, windows: int = TRAINING_WINDOWS, id_col: str = "doc_id", text_col: str = "text") -> Tagger | None:
    """Train on about ``windows`` windows of ``docs``, labelled by the rules.

    The tagger learns the look of a card number, whatever its check digit, which is
    tested later. International phone numbers are also shown without their country code.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for text in texts_of(batch):
                spans = rule_spans(text, check_digit=False)
                rows += label_windows(text, spans)
                for _, start, end in [s for s in spans if s[0] == 3]:
                    code = re.match(r"\+[0-9]{1,3} ", text[start:end])
                    if code:
                        near = text[max(0, start - STRIDE) : start] + text[start + code.end() : end + STRIDE]
                        at = min(start, STRIDE)
                        rows += label_windows(near, [(3, at, at + end - start - code.end())])
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1)], ["classes", "tags"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    sample = hash_sample(texts.where(F.col("text").rlike("[0-9@]")), F.col("id"), windows)
    labelled = hash_sample(sample.mapInArrow(label, "classes binary, tags binary").distinct(), F.col("classes"), windows)
    rows = sorted((bytes(r["classes"]), bytes(r["tags"])) for r in labelled.collect())
    if not any(any(tags) for _, tags in rows):
        return None
    classes, tags = (np.array([np.frombuffer(r[i], np.uint8) for r in rows]) for i in (0, 1))
    return train_tagger(classes, tags, 2 * len(KINDS) + 1)


def find_personal_data(docs: DataFrame, tagger: Tagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and spans, an array of (kind, start, end, by_rule) by kind and start, in code points."""
    span = "struct<kind:string,start:long,end:long,by_rule:boolean>"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [
                [{"kind": KINDS[k], "start": s, "end": e, "by_rule": (k, s, e) in rules} for k, s, e in spans]
                for rules, spans in ((set(r), a) for r, a in find_spans(tagger, texts_of(batch)))
            ]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_rule", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, kind)], ["id", "spans"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(find, f"id {kind}, spans array<{span}>").withColumnRenamed("id", id_col)


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in brackets; overlapping ones become one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame, tagger: Tagger | None, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in the text replaced by its kind in brackets."""

    @F.arrow_udf("string")
    def masked(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in small_batches(texts):
            found = find_spans(tagger, strings(column))
            out = [t if t is None else mask(t, spans) for t, (_, spans) in zip(column.to_pylist(), found, strict=True)]
            yield pa.array(out, pa.string())

    return docs.withColumn(text_col, masked(F.col(text_col)))
