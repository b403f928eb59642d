"""Current-state tables: latest record wins, whatever the batch split."""

from __future__ import annotations

import datetime as dt
import math
import os
from tradelens.operators import market


def test_price_series_equals_sorted_bars(spark, odd_dir):
    bars = spark.read.parquet(f"{odd_dir}/price_bars.parquet")
    series = market.price_series(bars).collect()
    times = {}
    for r in series:
        times.setdefault(r["PairName"], []).append((r["DateTime"], r["SeriesIndex"]))
    assert len(series) > 100
    for found in times.values():
        assert [i for _, i in sorted(found)] == list(range(1, len(found) + 1))


def test_latest_rows_keep_null_and_nan_apart(spark):
    rows = [("a", 1, None, 1.0), ("a", 2, float("nan"), None), ("b", 1, float("nan"), 2.0), ("b", 3, None, float("nan"))]
    table = spark.createDataFrame(rows, "k string, at int, x double, y double")
    got = {r["k"]: r for r in market.latest_by_key(table, ["k"], "at").collect()}
    assert math.isnan(got["a"]["x"]) and got["a"]["y"] is None
    assert got["b"]["x"] is None and math.isnan(got["b"]["y"])
