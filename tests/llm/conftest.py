"""Small made-up tables with odd rows for the corpus operators."""

from __future__ import annotations

import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Invented texts: empty, null, white space, copies, near copies and one long text."""
    base = [f"word{i}" for i in range(60)]
    long = " ".join(f"w{i % 997}x{i % 31}" for i in range(20_000))
    return {
        1: " ".join(base),
        2: "\t".join(base),  # equal after white space is normalised
        3: " ".join([*base[:-1], "other"]),  # one word differs
        4: None,
        5: "",
        6: " \n ",
        7: "Two words",
        8: "two WORDS",
        9: long,
        10: long + " end",
        11: "Ünïcode 中文 \U0001f600  double  blanks\n\nlines <|endoftext|> ",
    }


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, None, "s", 0) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0]], DOCS).repartition(3)  # one row is repeated


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
