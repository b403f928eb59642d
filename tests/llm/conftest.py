"""Python workers import the library from this checkout."""

from __future__ import annotations

import os

import pytest
from odd_texts import ODD_TEXTS

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session", autouse=True)
def workers_find_library(spark):
    here = spark.sparkContext.environment
    here["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture()
def odd(spark):
    """The odd texts, a null key, and columns named like those that operators add."""
    rows = [(i, t, None if i is None or i % 2 else "s", float(i or 0)) for i, t in [*ODD_TEXTS, (None, "no key here")]]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double")
