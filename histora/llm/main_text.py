"""The main text of web pages: the article, without what the site puts around it.

Every page is compared with the ones next to it: each host's pages are ordered by URL
path, those that mark their article apart from the others. The lines of neighbours are
aligned by their longest common subsequence, and lines that a page shares with both are
taken for the site's, not the page's. If nothing else is left, the neighbours are copies
of the page and say nothing about the site. Markup has its say too: menus, footers, forms
and the like always go, and where a page marks its article, only that stays, with all
its paragraphs, headings, lists and tables, since articles quote each other.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histora.functions.numbering import dense_number
from histora.llm.common import broadcast_if_small, materialise, small_batches

# Elements that start a new line, that never hold article text, and that have no end tag.
BLOCKS = set(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
DROPPED = set(
    "aside audio button canvas datalist dialog footer form head iframe menu nav noscript object script select style svg"
    " template textarea title video".split()
)
# Elements that hold an article's own text.
PROSE = set("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre table".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Names in class, id and role that mark the parts around an article, and reader comments.
AROUND = set(
    "ad ads advert advertisement alertdialog banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies footer gdpr login menu modal nav navbar navigation newsletter notice popup promo recommended related"
    " search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_NOT_A_PART = ("has", "no", "with", "without")  # as in "with-sidebar", a class of what stands beside it
_NAMES = re.compile(r"[-_]+")


def _around(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    """Whether an element's attributes say that it is no part of the article."""
    for name, value in attributes:
        if name == "hidden":
            return True
        if name not in ("class", "id", "role") or not value:
            continue
        for word in value.lower().split():
            parts = _NAMES.split(word)
            if tag in ("article", "body", "html", "main"):
                if word in ("comment", "comments"):
                    return True
            elif parts[0] not in _NOT_A_PART and (parts[0] in AROUND or parts[-1] in AROUND):
                return True
    return False


class _Lines(HTMLParser):
    """Collects the lines of a page; each with whether it stands in a marked article, and in prose."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool, bool]] = []
        self.text: list[str] = []
        self.open: list[tuple[str, bool, bool]] = []  # tag, dropped, in an article
        self.marked = False

    def _end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        self.text = []
        if line:
            prose = any(tag in PROSE for tag, _, _ in self.open)
            self.lines.append((line, bool(self.open) and self.open[-1][2], prose))

    def _close(self, at: int) -> None:
        if any(tag in BLOCKS for tag, _, _ in self.open[at:]):
            self._end_line()
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_line()
            blocks = [i for i, (name, _, _) in enumerate(self.open) if name in BLOCKS]
            if blocks and self.open[blocks[-1]][0] == "p":  # an open paragraph ends before the next block
                del self.open[blocks[-1] :]
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        _, dropped, inside = self.open[-1] if self.open else ("", False, False)
        dropped = dropped or tag in DROPPED or (tag == "header" and not inside) or _around(tag, attrs)
        article = tag in ("article", "main")
        self.marked |= article and not dropped
        self.open.append((tag, dropped, inside or article))

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._close(at)
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append(data)


def _judged_lines(html: str | None) -> list[tuple[str, bool]]:
    """The lines that may belong to the article, each with whether the markup says that it does."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser._end_line()
    return [(line, inside and prose) for line, inside, prose in parser.lines if inside or not parser.marked]


def page_lines(html: str | None) -> list[str]:
    """The lines that may belong to the article; if the page marks its article, the lines of that."""
    return [line for line, _ in _judged_lines(html)]


def common_lines(page: list[int], other: list[int]) -> set[int]:
    """Places of ``page`` that belong to its longest common subsequence with ``other``."""
    start = 0
    while start < min(len(page), len(other)) and page[start] == other[start]:
        start += 1
    places: dict[int, list[int]] = {}
    for j in range(len(other) - 1, start - 1, -1):
        places.setdefault(other[j], []).append(j)
    ends: list[int] = []  # the smallest end in ``other`` of a common subsequence of each length
    chain: list[tuple] = []  # that subsequence's last place in ``page``, and the rest
    for i in range(start, len(page)):
        for j in places.get(page[i], ()):
            k = bisect_left(ends, j)
            link = (i, chain[k - 1] if k else None)
            ends[k : k + 1], chain[k : k + 1] = [j], [link]
    found, link = set(range(start)), chain[-1] if chain else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def _hash(line: str) -> int:
    return xxhash.xxh64_intdigest(line.encode("utf-8", "surrogatepass")) - (1 << 63)


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        hashes = [[_hash(line) for line in page_lines(html)] for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(hashes, pa.list_(pa.int64()))], ["id", "lines"])


def _site_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of the lines that each page shares with all its neighbours, unless that is all it has."""
    for batch in batches:
        shared = []
        for row in batch.to_pylist():
            own, others = row["own"], [row[side] for side in ("before", "after") if row[side]]
            found = set.intersection(*[common_lines(own, other) for other in others]) if others else set()
            shared.append(sorted(found) if len(found) < len(own) else [])
        yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(shared, pa.list_(pa.int32()))], ["page", "shared"])


def shared_lines(pages: DataFrame) -> DataFrame:
    """(page, shared) for all pages (id, url, html) with a host.

    Neighbours are found by their position in the order of host, kind and path, so a host with
    a third of all pages is spread over many tasks. Only hashes of lines are moved.
    """
    kind = pages.schema["id"].dataType.simpleString()
    place = F.struct(
        F.lower(F.regexp_extract("url", r"^[A-Za-z]+://([^/?#]+)", 1)).alias("host"),
        F.col("html").rlike(r"(?i)<(article|main)[\s>]").alias("marked"),
        F.regexp_extract("url", r"^[A-Za-z]+://[^/?#]*([^?#]*)", 1).alias("path"),
    )
    placeable = pages.where("url is not null and html is not null")
    known = placeable.groupBy("id").agg(F.max(place).alias("at")).select("id", "at.*").where("host <> ''")
    placed = dense_number(known, ["host", "marked", "path", "id"], "place")
    near = placed.select(F.col("id").alias("page"), F.struct("host", "marked").alias("site"), "place", F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("step"))
    near = near.withColumn("place", F.col("place") + F.col("step")).join(placed, "place").where(F.col("site") == F.struct("host", "marked"))
    hashed = placeable.select("id", "html").mapInArrow(_line_hashes, f"id {kind}, lines array<long>")
    lines = hashed.join(broadcast_if_small(materialise(near.select("page", "step", "id"))), "id")
    sides = [F.max(F.when(F.col("step") == step, F.col("lines"))).alias(name) for step, name in ((-1, "before"), (0, "own"), (1, "after"))]
    return lines.groupBy("page").agg(*sides).mapInArrow(_site_lines, f"page {kind}, shared array<int>")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        texts = []
        for html, shared in zip(batch.column("html").to_pylist(), batch.column("shared").to_pylist(), strict=True):
            gone = set(shared or ())
            texts.append("\n\n".join(line for i, (line, sure) in enumerate(_judged_lines(html)) if sure or i not in gone))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Replace ``html`` by ``text``: the article's blocks in page order, joined by blank lines.

    One row comes back for each row. Pages that are null, empty or without text
    give an empty text. Rows that share a page id count as one page when neighbours are
    compared; pages without a URL have no neighbours. A column already named ``text``
    is replaced; others are kept.
    """
    compared = pages.select(F.col(f"`{page_id}`").alias("id"), F.col(f"`{url}`").alias("url"), F.col(f"`{html}`").alias("html"))
    shared = broadcast_if_small(materialise(shared_lines(compared).where("size(shared) > 0")))
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in (html, "text")]).alias("row")
    joined = pages.select(row, F.col(f"`{page_id}`").alias("page"), F.col(f"`{html}`").alias("html")).join(shared, "page", "left")
    schema = T.StructType([joined.schema["row"], T.StructField("text", T.StringType())])
    return joined.select("row", "html", "shared").mapInArrow(_texts, schema).select("row.*", "text")
