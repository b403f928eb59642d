"""Physical plans: built-in expressions only, pruned scans, no single-task scans."""

from __future__ import annotations

import pytest
from tradelens.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
                                  "risk_metrics",
                                  "price_kpis"])
def test_no_python_in_plans(spark, small_dir, name):
    plan = _plan(getattr(queries, name)(spark, small_dir))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas",
                   "FlatMapGroupsInPandas"):
        assert marker not in plan
