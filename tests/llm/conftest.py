"""Shared fixtures of the corpus tests: one local session, and tables the tests build."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts, with extra columns named like the operators' own."""

    def build(texts, ids=None):
        rows = [(i, t, "x", 1) for i, t in zip(ids or range(len(texts)), texts, strict=True)]
        return spark.createDataFrame(rows, "doc_id long, text string, row string, key int")

    return build


@pytest.fixture(scope="session")
def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
