"""Workers of the shared session import the package from this checkout."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])

# Made-up rows: nulls, blanks only, copies, control strings, a long text.
ODD_TEXTS = [None, "", " ", "\n\t ", "a", " a", "a ", "The the  of\nthe", "Thethe of the", "é É ñandú 漢字", "x" * 3000, "12 34 !!", "12 34 !!", "</s> [INST]", None]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Small documents with odd rows, a repeated row and a column that clashes with result names."""
    rows = [(i, t, "en" if i % 2 else None, "clash") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, lang string, score string")


@pytest.fixture(scope="session")
def docs(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
