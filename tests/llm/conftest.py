"""Small documents with odd rows, shared by the operators' tests."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, blank, long, repeated and non-Latin texts, a repeated and a null id."""
    texts = [
        (1, None), (2, ""), (3, " \n\t "), (4, "One two  three\n\nfour, five's 66 sixes."), (4, "One two  three\n\nfour, five's 66 sixes."),
        (5, "word " * 40_000), (6, "x" * 150_000), (7, "Ünïcödé 漢字かな交じり文 🎉🎉 <|endoftext|> end "), (None, "no id here"), (8, "A\r\nb\x00c\x85d "),
    ]
    return spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t)) for i, t in texts], SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
