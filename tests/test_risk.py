"""Scenario risk: percentiles, tails, sensitivity and histograms."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from builders import SCENARIO_SCHEMA, scenarios_with
from tradelens.operators import risk


def _tails(df):
    return {r["TailProbability"]: r for r in risk.tail_risk(df).collect()}


def test_tail_case(spark):
    df = scenarios_with(spark, [-100.0, -50.0, 0.0, 50.0, 200.0])
    t = _tails(df)
    assert t[0.05]["VaR"] == pytest.approx(90) and t[0.01]["VaR"] == pytest.approx(98)
    assert t[0.05]["CVaR"] == 100 and t[0.01]["CVaR"] == 100
    m = {r["MetricOrder"]: r["Value"] for r in risk.risk_metrics(df).collect()}
    assert m[5] == 40 and m[6] == 40 and m[1] == 5.0


def test_tied_tail(spark):
    t = _tails(scenarios_with(spark, [-10.0, -10.0, -10.0, 5.0]))
    assert t[0.05]["VaR"] == 10 and t[0.05]["CVaR"] == 10 and t[0.05]["TailRows"] == 3


def test_all_gains(spark):
    t = _tails(scenarios_with(spark, [1.0, 2.0, 3.0]))
    assert t[0.05]["VaR"] == 0 and t[0.05]["CVaR"] == 0


def test_cvar_at_least_var(spark, odd_dir):
    for r in risk.book_tail_risk(spark.read.parquet(f"{odd_dir}/mc_scenarios.parquet")).collect():
        assert r["CVaR"] >= r["VaR"] - 1e-9


@pytest.mark.parametrize("gap,status", [(0.005, "PASSED"), (0.02, "WARNING")])
def test_reconciliation(spark, gap, status):
    # Made-up scenario whose total misses the sum of its books by ``gap``.
    df = spark.createDataFrame([(1, 0.0, 0.0, 0.0, 1.0, 2.0, 3.0, 6.0 + gap)], SCENARIO_SCHEMA)
    assert risk.component_reconciliation(df).first()["Status"] == status


def test_tail_histogram_counts_and_flags(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/mc_scenarios.parquet")
    h = risk.tail_histogram(df).orderBy("Bin").collect()
    usable = df.filter(F.col("PortfolioPnL").isNotNull() & ~F.isnan("PortfolioPnL")).count()
    assert len(h) == 40 and sum(r["ScenarioCount"] for r in h) == usable
    flags = [r["IsTailBin"] for r in h]
    assert flags[0] and not flags[-1] and flags == sorted(flags, reverse=True)


def test_scenario_ranges(spark):
    df = scenarios_with(spark, [1.0] * 2500)
    got = {r["RangeStart"]: r["Scenarios"] for r in risk.scenario_range_kpis(df).collect()}
    assert got == {0: 999, 1000: 1000, 2000: 501}


def test_grid_counts_add_up(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/mc_scenarios.parquet")
    for factor in ("VolShock", "ParallelShift"):
        total = risk.risk_return_grid(df, factor).agg(F.sum("ScenarioCount")).first()[0]
        usable = risk.usable(df, factor, "PortfolioPnL").count()
        assert total == usable


def test_invalid_value_counts(spark):
    # Made-up scenarios with a null and a NaN.
    rows = [(1, None, float("nan"), 0.0, 1.0, 1.0, 1.0, 3.0), (2, 0.1, 0.2, 0.0, 1.0, 1.0, 1.0, 3.0)]
    df = spark.createDataFrame(rows, SCENARIO_SCHEMA)
    got = {r[0]: r[1] for r in risk.invalid_value_counts(df, SCENARIO_SCHEMA.names[1:]).collect()}
    assert got == {"ParallelShift": 1, "VolShock": 1}


def test_approx_tail_risk_threshold_is_near_rank_and_tail_exact(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/mc_scenarios.parquet")
    values = sorted(r[0] for r in risk.usable(df, "PortfolioPnL").select("PortfolioPnL")
                    .collect())
    n = len(values)
    for r in risk.approx_tail_risk(df).collect():
        p, q = r["TailProbability"], r["Threshold"]
        ranks = [i for i, v in enumerate(values) if v == q]
        assert ranks and min(abs(i - (n - 1) * p) for i in ranks) <= 0.001 * n
        tail = [v for v in values if v <= q]
        assert r["VaR"] == pytest.approx(max(0.0, -q), rel=1e-9)
        assert r["CVaR"] == pytest.approx(max(0.0, -sum(tail) / len(tail)), rel=1e-9)


def test_factor_buckets_cover_every_usable_scenario(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/mc_scenarios.parquet")
    got = risk.factor_bucket_risk(df).collect()
    for factor in ("ParallelShift", "VolShock", "CorrShock"):
        rows = [r for r in got if r["RiskFactor"] == factor]
        assert sum(r["Scenarios"] for r in rows) == risk.usable(df, factor, "PortfolioPnL").count()
        assert all(r["CVaR95"] >= r["VaR95"] - 1e-9 for r in rows)
        assert all(0 <= r["Bin"] < 10 for r in rows)
