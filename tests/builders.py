"""Small made-up input tables for the tests (not real trading data)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

TRADE_LOG_SCHEMA = T.StructType([
    T.StructField("TradeID", T.LongType()), T.StructField("AccountID", T.LongType()),
    T.StructField("PairName", T.StringType()), T.StructField("StrategyName", T.StringType()),
    T.StructField("SignalType", T.StringType()), T.StructField("Direction", T.StringType()),
    T.StructField("EntryPrice", T.DoubleType()), T.StructField("ExitPrice", T.DoubleType()),
    T.StructField("EntryDateTime", T.StringType()),
    T.StructField("ExitDateTime", T.StringType()),
    T.StructField("PositionSize", T.DoubleType()), T.StructField("PnL", T.DoubleType()),
    T.StructField("PnL_Pips", T.DoubleType()), T.StructField("HoldingDays", T.DoubleType()),
    T.StructField("Commission", T.DoubleType()), T.StructField("IsOpen", T.BooleanType()),
    T.StructField("RecordedAt", T.TimestampNTZType()),
])

SCENARIO_SCHEMA = T.StructType([
    T.StructField("ScenarioID", T.LongType()), T.StructField("ParallelShift", T.DoubleType()),
    T.StructField("VolShock", T.DoubleType()), T.StructField("CorrShock", T.DoubleType()),
    T.StructField("EURUSD_PnL", T.DoubleType()), T.StructField("USDJPY_PnL", T.DoubleType()),
    T.StructField("GBPUSD_PnL", T.DoubleType()), T.StructField("PortfolioPnL", T.DoubleType()),
])

BAR_SCHEMA = T.StructType([
    T.StructField("DateTime", T.TimestampNTZType()), T.StructField("PairName", T.StringType()),
    T.StructField("Open", T.DoubleType()), T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()), T.StructField("Close", T.DoubleType()),
    T.StructField("Volume", T.DoubleType()), T.StructField("Spread", T.DoubleType()),
    T.StructField("ReceivedAt", T.TimestampNTZType()),
])

BASE_TIME = dt.datetime(2024, 3, 1, 9, 0, 0)


def trade(trade_id, pair="EUR/USD", direction="LONG", entry=1.1, exit_=1.1, size=1e5,
          commission=7.0, exit_text="2024-03-05 10:00:00.000000000", entry_text="2024-03-04",
          account=1, strategy="S1", signal="BUY", recorded=None):
    """One made-up trade-log line as a tuple in TRADE_LOG_SCHEMA order."""
    recorded = recorded or BASE_TIME + dt.timedelta(seconds=int(trade_id))
    return (trade_id, account, pair, strategy, signal, direction, entry, exit_, entry_text,
            exit_text, size, None, None, 1.0, commission, False, recorded)


def trades_with_net(spark, nets, account=1, start_second=0):
    """Made-up EUR/USD trades whose net PnL after a 7 USD commission is ``nets``.

    Exit times are one second apart in list order. Prices are whole numbers
    and the size is 1, so every net is exact.
    """
    rows = []
    for i, net in enumerate(nets):
        exit_time = BASE_TIME + dt.timedelta(seconds=start_second + i)
        rows.append(trade(i + 1 + start_second, entry=1000.0, exit_=1000.0 + net + 7.0, size=1.0,
                          exit_text=exit_time.strftime("%Y-%m-%d %H:%M:%S"), account=account))
    return spark.createDataFrame(rows, TRADE_LOG_SCHEMA)


def scenarios_with(spark, pnl, factor=None):
    """Made-up scenarios with the given portfolio PnL (and ParallelShift)."""
    rows = []
    for i, v in enumerate(pnl):
        f = factor[i] if factor is not None else float(i)
        rows.append((i + 1, f, float(i % 3), float(i % 5), v, 0.0, 0.0, v))
    return spark.createDataFrame(rows, SCENARIO_SCHEMA)
