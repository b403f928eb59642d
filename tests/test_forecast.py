"""Forecasts of daily closes against what followed, and against changed futures."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from tradelens.operators.forecast import price_forecast
from tradelens.plans import queries


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecasts_beat_no_change(spark, data_dir, folder):
    rows = queries.price_forecast(spark, os.path.join(data_dir, folder)).collect()
    known = [r for r in rows if r["NextClose"] is not None]
    error = sum(abs(r["PredictedClose"] / r["NextClose"] - 1) for r in known)
    no_change = sum(abs(r["Close"] / r["NextClose"] - 1) for r in known)
    assert len(known) >= 300 and error < 0.7 * no_change
    assert len(rows) - len(known) == 5


def test_later_prices_change_no_forecast(spark, odd_dir):
    daily = queries.daily_price_bars(spark, odd_dir)
    before = {(r["PairName"], r["AsOfDate"]): r["PredictedClose"] for r in price_forecast(daily).collect()}
    days = sorted({day for _, day in before})
    assert len(days) == daily.select("BarDate").distinct().count() // 5
    middle = days[len(days) // 2]
    moved = daily.withColumn("Close", F.when(F.col("BarDate") > F.lit(middle), F.col("Close") * 3).otherwise(F.col("Close")))
    after = {(r["PairName"], r["AsOfDate"]): r["PredictedClose"] for r in price_forecast(moved).collect()}
    assert after.keys() == before.keys()
    assert all(after[k] == pytest.approx(before[k], rel=1e-12) for k in before if k[1] <= middle)
    assert any(after[k] != pytest.approx(before[k]) for k in before if k[1] > middle)


def test_pairs_without_history_are_forecast_not_to_change(spark):
    start = dt.date(2024, 1, 1)
    made_up = [("EUR/USD", start + dt.timedelta(days=i), 1.0 + i % 3) for i in range(10)]
    made_up += [("USD/JPY", start + dt.timedelta(days=9), 150.0), ("AUD/USD", start, 0.7)]
    daily = spark.createDataFrame(made_up, "PairName string, BarDate date, Close double")
    got = {(r["PairName"], r["AsOfDate"].day): r for r in price_forecast(daily).collect()}
    assert sorted(got) == [("EUR/USD", 9), ("EUR/USD", 10), ("USD/JPY", 10)]
    assert got["USD/JPY", 10]["PredictedClose"] == 150.0
    assert all(0 < r["PredictedClose"] < math.inf for r in got.values())
    flat = daily.withColumn("Close", F.lit(2.0))
    assert {r["PredictedClose"] for r in price_forecast(flat).collect()} == {2.0}
    assert price_forecast(daily.where("BarDate = '2024-01-01'")).count() == 0
    assert price_forecast(daily.limit(0)).count() == 0
