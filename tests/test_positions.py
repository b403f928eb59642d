"""Open trades valued at the latest daily close."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tradelens.plans import queries


def test_open_trades_are_valued_at_latest_close(spark, odd_dir, scratch):
    run = os.path.join(scratch, "run")
    got = queries.open_position_valuation(spark, odd_dir, run).collect()
    marks = {}
    for bar in queries.daily_price_bars(spark, odd_dir).collect():
        marks[bar["PairName"]] = max(marks.get(bar["PairName"], (dt.date.min, 0.0)), (bar["BarDate"], bar["Close"]))
    latest = {}
    for line in spark.read.parquet(f"{odd_dir}/trade_log.parquet").collect():
        if line["TradeID"] not in latest or line["RecordedAt"] > latest[line["TradeID"]]["RecordedAt"]:
            latest[line["TradeID"]] = line
    set_aside = spark.read.parquet(os.path.join(run, "quarantine")).count()
    assert len(got) + set_aside == sum(bool(r["IsOpen"]) for r in latest.values()) and len(got) > 10
    for r in got:
        day, price = marks[r["PairName"]]
        move = (price - r["EntryPrice"]) * (1 if r["Direction"] == "LONG" else -1) * r["PositionSize"]
        to_usd = 1 if r["PairName"].endswith("/USD") else price
        assert (r["MarkDate"], r["MarkPrice"]) == (day, price)
        assert r["UnrealizedPnL_USD"] == pytest.approx(move / to_usd)
        assert abs(r["Exposure_USD"]) == pytest.approx(r["PositionSize"] * price / to_usd)
        assert (r["Exposure_USD"] < 0) == (r["Direction"] == "SHORT")


def test_one_day_scenarios_are_past_days(spark, odd_dir):
    drawn = queries.scenario_simulation(spark, odd_dir, scenarios=4000, days=1, seed=5)
    rows = drawn.collect()
    assert sorted(r["ScenarioID"] for r in rows) == list(range(1, 4001))
    book = queries.open_book_var(spark, odd_dir).where("Scope = 'Book'").first()
    totals = sorted(r["PortfolioPnL"] for r in rows)
    assert len({round(t, 4) for t in totals}) <= book["ScenarioDays"]
    assert all(r["PortfolioPnL"] == pytest.approx(sum(r[c] for c in drawn.columns[1:-1])) for r in rows)
    # The share of scenarios beyond the book's value at risk is near its probability.
    assert sum(t <= -book["VaR95"] for t in totals) / 4000 == pytest.approx(0.05, abs=0.02)
    again = queries.scenario_simulation(spark, odd_dir, scenarios=4000, days=1, seed=5).collect()
    other = queries.scenario_simulation(spark, odd_dir, scenarios=4000, days=1, seed=6).collect()
    assert sorted(again) == sorted(rows) != sorted(other)
