"""Periodic runs, page texts and phrases against brute force on small made-up tables."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from histora.llm.common import small_batches
from histora.llm.main_text import extract_main_text, page_lines
from histora.llm.phrases import collocations, pointers
from histora.llm.word_runs import mark_word_runs


def _runs(words: list[str], least: int = 12) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(least, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


def test_runs_equal_brute_force(spark):
    chance = random.Random(8)
    rows = [(0, None, 1), (1, "", 1), (2, " \t\n", 1), (3, "a " * 12, 1), (4, "a " * 11, 1), (5, " x  y\x0bz " * 9, 1)]
    for i in range(6, 60):
        parts = []
        for _ in range(chance.randrange(6)):
            parts += [f"w{chance.randrange(chance.choice([1, 2, 5, 90]))}" for _ in range(chance.randrange(25))] * chance.choice([1, 2, 4])
        rows.append((i, "  ".join(parts), 1))
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, runs int").repartition(3)
    found = mark_word_runs(docs).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", rows[row["doc_id"]][1] or "")
        runs = _runs(words)
        assert (row["n_words"], [tuple(r) for r in row["runs"]]) == (len(words), runs)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert mark_word_runs(docs.limit(0)).count() == 0


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="no-sidebar"><header>Site</header>
<div class="cookie-notice">We use cookies</div><nav><a>Home</a></nav><article><header><h1>Title &amp; more</h1></header>
<p>First <i>par</i>t<br>of it<p class="ad">Buy<p>Second&nbsp;one</p><form>Name</form><script>var t="</p>";</script></article>
<section id="comments"><article class="comment">Nice!</article></section><footer>&copy; unclosed"""  # made up for the test


def test_marked_articles():
    assert page_lines(PAGE) == ["Title & more", "First part of it", "Second one"]
    assert page_lines(None) == page_lines("") == []


def test_unmarked_pages_lose_the_lines_of_their_neighbours(spark):
    def page(article: str) -> str:
        return f"<div>Welcome to us</div><div>Read this</div>{article}<div>Call us</div>"

    story = "<p>A long story that two pages tell in the same words.</p>"
    rows = [
        (1, "http://a.example/x/1", page("<p>One of a kind.</p><p>Read this</p>")),
        (2, "https://A.example/x/2?q=1", page("<p>Another text.</p>")),
        (3, "http://b.example/x/1", page("<p>Only page of its host.</p>")),
        (4, "http://c.example/1", page(story)),
        (5, "http://c.example/2", page(story)),
        (6, None, page("<p>No address.</p>")),
        (7, "http://a.example/y", None),
        (8, "http://a.example/x/3", PAGE),
    ]
    pages = spark.createDataFrame([(*r, "kept", 5) for r in [*rows, rows[0]]], "page_id long, url string, html string, page string, row int").repartition(4)
    result = extract_main_text(pages)
    assert result.columns == ["page_id", "url", "page", "row", "text"]
    found = result.collect()
    texts = {r["page_id"]: r["text"] for r in found}
    assert len(found) == 9 and all(r["page"] == "kept" for r in found)
    assert texts[1] == "One of a kind.\n\nRead this" and texts[2] == "Another text."
    assert texts[3] == "Welcome to us\n\nRead this\n\nOnly page of its host.\n\nCall us"
    assert "A long story" in texts[4] and "A long story" in texts[5]  # a copy says nothing about the site
    assert texts[7] == "" and texts[6].startswith("Welcome") and texts[8].startswith("Title & more")
    assert extract_main_text(pages.limit(0)).count() == 0


def _phrases(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for _, text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = set()
    for lang, found in counts.items():
        n = sum(f for p, f in found.items() if len(p) == 1)
        candidates = {p: f for p, f in found.items() if len(p) > 1 and f >= least}
        inside = {q[i : i + k]: 0 for q in candidates for k in range(2, len(q)) for i in range(len(q) - k + 1)}
        for q, f in candidates.items():
            for k in range(2, len(q)):
                for i in range(len(q) - k + 1):
                    inside[q[i : i + k]] = max(inside[q[i : i + k]], f)
        scored = []
        for p, a in candidates.items():
            if inside.get(p, 0) < a:
                cuts = [(Fraction(1000 * a * n, found[p[:k]] * found[p[k:]]).__floor__(), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out |= {(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])}
    return out


@pytest.mark.parametrize("known", [1_000_000, 0])  # 0: as if there were too many frequent words to send around
def test_phrases_equal_brute_force(spark, known):
    chance = random.Random(6)
    vocabulary = ["the", "The", "of", "a", "Ünï", "ünï", "x-1", " ", *[f"w{i}" for i in range(30)]]
    rows = [(0, None, "en"), (1, "", None), (2, "one, two. THREE", "xx"), (3, "ha " * 400, "en")]
    for i in range(4, 90):
        words = [chance.choice(vocabulary[: chance.choice([3, 8, 38])]) + chance.choice(["", "", "", ",", "\n", "\t", "."]) for _ in range(chance.randrange(60))]
        rows.append((i, " ".join(words) + " once upon a time", chance.choice(["en", "de", None])))
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, lang string").repartition(4)
    for least, top in ((4, 25), (9, 2000)):
        found = {tuple(r) for r in collocations(docs, least=least, top=top, known=known).collect()}
        assert found == _phrases([*rows, rows[5]], least, top)
    assert collocations(docs.limit(0)).count() == 0


def test_pointers_are_as_narrow_as_their_words():
    codes, hot = np.arange(1, 1000, dtype=np.uint32), np.array([1], dtype=np.uint32)
    rows, _ = pointers(codes, hot)
    assert rows.dtype == np.uint32
    assert (rows == pointers(codes.astype(np.uint64), hot)[0]).all()


def test_free_memory_goes_back_after_the_last_batch():
    def megabytes() -> float:
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * 4096 / 1e6

    held = [bytes([i % 255 + 1]) * 60_000 for i in range(4000)]
    last = bytes([1]) * 60_000  # lies behind the others, so that they do not go back by themselves
    full = megabytes()
    held.clear()
    assert list(small_batches(iter([]))) == []
    assert full - megabytes() > 150 and last


def test_site_lines_inside_marked_articles_are_found_by_neighbours(spark):
    """Made-up pages whose site repeats a line without any telling name inside the article."""
    page = "<body><article><h1>Title {0}</h1><div>Read on in our app</div><p>Text {0}</p><p>A common saying</p></article></body>"
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", page.format(i)) for i in range(4)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert found == {i: f"Title {i}\n\nText {i}\n\nA common saying" for i in range(4)}
