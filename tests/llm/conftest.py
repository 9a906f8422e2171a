"""Vocabulary folder for the tokenisation tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty and long texts, repeated texts, clashing column names."""
    texts = [None, "", "same text", "same text", "a" * 200_000, "word " * 30_000, "\n\n", "é ñ 漢字 \U0001f600", "!!"]
    rows = [(n, text, None, "x", 1, "z") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row int, digest string")
