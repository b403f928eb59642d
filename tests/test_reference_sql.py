"""Every query with a SQL statement of its result returns the same rows.

The statements in ``tradelens.plans.reference_sql`` run in DuckDB over the
same Parquet tables; the odd tables hold nulls, NaN, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from compare import diff_frames, duckdb_frame
from tradelens.plans import queries
from tradelens.plans.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, odd_dir, name):
    want = duckdb_frame(REFERENCE_SQL[name], odd_dir)
    got = getattr(queries, name)(spark, odd_dir).toPandas()
    assert diff_frames(got, want) is None, diff_frames(got, want)


@pytest.mark.parametrize("name", [
                                  "risk_metrics",
                                  "price_kpis"])
def test_small_scale_matches_reference_sql(spark, small_dir, name):
    want = duckdb_frame(REFERENCE_SQL[name], small_dir)
    got = getattr(queries, name)(spark, small_dir).toPandas()
    assert diff_frames(got, want) is None, diff_frames(got, want)
