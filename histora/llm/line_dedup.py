"""Site boilerplate: lines that a large share of a site's pages repeat.

For every host, the number of pages that contain a line is divided by the
host's number of pages. Lines above a ratio (menus, notices, footers) are
dropped from all pages of that host; a line that is boilerplate on one site
stays on another.

A host has few such lines: no more than its mean number of lines per page
divided by the ratio. So they fit in one row per host.

Everything runs as built-in column functions.

Defined results: lines are compared after trimming, and blank lines go; a null
text has no lines and gives an empty text; rows without a host form one group;
repeated rows count as pages; an empty table gives an empty table. Other columns
are carried along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histora.llm.common import broadcast_if_small, materialise

RATIO = 0.2
MIN_PAGES = 5
RULES_BROADCAST_ROWS = 20_000
_HIDDEN = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>"
_BREAK = r"(?i)\s*</?(?:p|div|li|ul|ol|h[1-6]|br|tr|td|th|table|nav|article|section|header|footer|title|head|body|html|aside|main|pre|blockquote)\b[^>]*>\s*"


def host_of(url: Column) -> Column:
    """Lower-case host name of a URL, empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def lines_of_html(html: Column) -> Column:
    """Text of a page, one line for each block of the markup."""
    shown = F.regexp_replace(F.coalesce(html, F.lit("")), _HIDDEN, "\n")
    return F.regexp_replace(F.regexp_replace(shown, _BREAK, "\n"), "<[^<>]*>", "")


def drop_boilerplate(
    pages: DataFrame, host_col: str, text_col: str, ratio: float = RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``pages`` with boilerplate lines removed from the text, plus n_lines and n_dropped.

    A line is dropped from a host's pages when more than ``ratio`` of them, and
    at least ``min_pages``, contain it.
    """
    host = F.coalesce(F.col(host_col), F.lit(""))
    lines = F.filter(F.transform(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"), lambda s: F.trim(s)), lambda s: s != "")
    split = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"), host.alias("host"), lines.alias("lines"))
    hashed = materialise(split.select("host", F.array_distinct(F.transform("lines", lambda s: F.xxhash64(s))).alias("lines")))
    totals = hashed.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages)
    found = hashed.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    frequent = found.where(F.col("n") >= min_pages).join(totals, "host").where(F.col("n") > ratio * F.col("pages"))
    rules = materialise(frequent.groupBy("host").agg(F.collect_list("line").alias("drop")))
    judged = split.join(broadcast_if_small(rules, RULES_BROADCAST_ROWS), "host", "left")
    kept = F.when(F.col("drop").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda s: ~F.array_contains("drop", F.xxhash64(s)))
    )
    done = judged.select("row", F.size("lines").alias("n"), kept.alias("kept"))
    return done.select(
        *[
            F.array_join("kept", "\n").alias(c) if c == text_col else F.col("row").getField(c).alias(c)
            for c in pages.columns
            if c not in ("n_lines", "n_dropped")
        ],
        F.col("n").cast("long").alias("n_lines"),
        (F.col("n") - F.size("kept")).cast("long").alias("n_dropped"),
    )
