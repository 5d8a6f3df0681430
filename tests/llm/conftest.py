"""Fixtures of the text operators: a work folder, and a table of odd rows."""

from __future__ import annotations

import os
import uuid

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Python workers import the operators too.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "score double, draw long, word string, n_lines int")
PLAIN = "The quick brown fox jumps over the lazy dog and runs home through the long wet grass."
LONG = " ".join(f"word{i % 977}" for i in range(60_000))


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/{uuid.uuid4().hex}"


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls in every column, blank and very long texts, ties, a repeated row.

    The last four columns have names that the operators use themselves.
    """
    rows = [
        (1, PLAIN, "en", "a", 86), (1, PLAIN, "en", "a", 86), (2, PLAIN, "en", "a", 86),
        (3, PLAIN.replace("lazy", "idle"), "en", None, None), (4, None, "en", "a", None),
        (5, "", None, "b", 0), (6, " \t\n\r\n ", "de", "b", 6), (7, LONG, "en", "b", len(LONG)),
        (8, "x" * 200_000, None, None, 5), (9, "12 34 !!", "en", "c", 8), (None, "Füße über Äcker", "de", "c", 15),
        (11, "a\nb\n\nb", "en", None, 6), (-12, "\U0001F600 naïve café", "fr", "c", 12),
    ]
    return [(*row, 0.5, 7, "w", 3) for row in rows]


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
