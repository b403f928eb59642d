"""Price extremes while trades were held, and value at risk beside the next day's move."""

from __future__ import annotations

import bisect
import datetime as dt

import numpy as np
import pytest

from tradelens.operators import backtest, positions
from tradelens.plans import queries

PAIRS = ["AUD/USD", "EUR/USD", "GBP/USD", "USD/INR", "USD/JPY"]


def usd_profit(pair, direction, size, start, end):
    move = (end - start) * (1 if direction == "LONG" else -1) * size
    return move if pair.endswith("/USD") else move / end


def test_backtest_equals_revaluing_every_trade(spark, odd_dir):
    closes = {}
    for b in queries.daily_price_bars(spark, odd_dir).collect():
        closes.setdefault(b["BarDate"], {})[b["PairName"]] = b["Close"]
    days = sorted(d for d, c in closes.items() if len(c) == 5)
    moves = [{p: closes[b][p] / closes[a][p] - 1 for p in PAIRS} for a, b in zip(days, days[1:])]
    held = positions.held_trades(queries.trade_log(spark, odd_dir)).collect()
    got = {r["BacktestDate"]: r for r in queries.var_backtest(spark, odd_dir).collect()}
    assert sorted(got) == days[20:-1]
    for n in range(20, len(days) - 1, 40):
        day, close = days[n], closes[days[n]]
        book = [t for t in held if t["FirstDay"] <= day and t["LastDay"] > day]

        def profit(move):
            return sum(usd_profit(t["PairName"], t["Direction"], t["PositionSize"], t["EntryPrice"], price * (1 + move[p]))
                       - usd_profit(t["PairName"], t["Direction"], t["PositionSize"], t["EntryPrice"], price)
                       for t in book for p, price in [(t["PairName"], close[t["PairName"]])])

        known = [profit(m) for m in moves[:n]]
        r = got[day]
        assert (r["OpenTrades"], r["NextDate"]) == (len(book), days[n + 1])
        assert r["NextPnL_USD"] == pytest.approx(profit(moves[n]), rel=1e-6, abs=1e-6)
        for level in (95, 99):
            expected = max(0.0, -np.percentile(known, 100 - level))
            assert r[f"VaR{level}"] == pytest.approx(expected, rel=1e-6, abs=1e-6)
            assert r[f"Breach{level}"] == (-profit(moves[n]) > expected + 0.01)


def test_backtest_of_an_empty_book_is_zero(spark, odd_dir):
    daily = queries.daily_price_bars(spark, odd_dir)
    held = positions.held_trades(queries.trade_log(spark, odd_dir)).limit(0)
    rows = backtest.var_backtest(held, daily).collect()
    assert {(r["OpenTrades"], r["VaR95"], r["VaR99"], r["NextPnL_USD"], r["Breach95"]) for r in rows} == {(0, 0, 0, 0, False)}
    assert backtest.var_backtest(held, daily.limit(0)).count() == 0
