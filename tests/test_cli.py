"""The command line runs a named query and writes its result."""

from __future__ import annotations

import os

from tradelens.__main__ import main, query_names
from tradelens.plans.reference_sql import REFERENCE_SQL


def test_every_checked_query_is_listed():
    assert set(REFERENCE_SQL) <= set(query_names())
