"""Named queries over a folder of source tables.

Each function takes a SparkSession and the folder holding the Parquet
tables (``trade_log``, ``price_bars``, ``mc_scenarios``, ``session_hours``)
and returns a DataFrame. The functions only wire sources to operators; the
computations live in ``tradelens.operators``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import (
    asof,
    backtest,
    excursions,
    forecast,
    market,
    ordered,
    performance,
    positions,
    restatement,
    risk,
    sessions,
)
from tradelens.session import checkpoint_dir, cut_lineage
from tradelens.sources.sinks import csv_sink, parquet_sink
from tradelens.sources.tables import (
    PRICE_COLUMNS,
    SCENARIO_COLUMNS,
    column_presence,
    csv_table,
    read_table,
    table_path,
)
from tradelens.streaming import alerts, batches
from tradelens.streaming import prices as prices_stream
from tradelens.streaming import trades as trades_stream


def trade_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_log")


# --- normalization -------------------------------------------------------


def csv_trade_import(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """The trade log delivered as CSV, loaded into a typed table again."""
    delivery = os.path.join(run_folder(spark, "csv_trade_import", run), "trade_log.csv")
    csv_sink(trade_log(spark, root), delivery)
    return csv_table(spark, delivery, "trade_log")


# --- performance ---------------------------------------------------------


# --- validation and profiling ---------------------------------------------

def _sources(spark: SparkSession, root: str) -> dict:
    return {name: read_table(spark, root, name)
            for name in ("price_bars", "mc_scenarios", "trade_log")}


def required_column_check(spark: SparkSession, root: str) -> DataFrame:
    return column_presence(spark, _sources(spark, root))


def scenarios(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mc_scenarios")


def scenario_invalid_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return risk.invalid_value_counts(scenarios(spark, root), SCENARIO_COLUMNS[1:])


def price_invalid_value_counts(spark: SparkSession, root: str) -> DataFrame:
    numeric = [c for c in PRICE_COLUMNS if c != "PairName"]
    return risk.invalid_value_counts(read_table(spark, root, "price_bars"), numeric)


def component_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return risk.component_reconciliation(scenarios(spark, root))


# --- scenario risk ----------------------------------------------------------

def risk_metrics(spark: SparkSession, root: str) -> DataFrame:
    return risk.risk_metrics(scenarios(spark, root))


def tail_risk(spark: SparkSession, root: str) -> DataFrame:
    return risk.tail_risk(scenarios(spark, root))


def book_tail_risk(spark: SparkSession, root: str) -> DataFrame:
    return risk.book_tail_risk(scenarios(spark, root))


def approx_tail_risk(spark: SparkSession, root: str) -> DataFrame:
    return risk.approx_tail_risk(scenarios(spark, root))


def tail_histogram(spark: SparkSession, root: str) -> DataFrame:
    return risk.tail_histogram(scenarios(spark, root))


def factor_bucket_risk(spark: SparkSession, root: str) -> DataFrame:
    return risk.factor_bucket_risk(scenarios(spark, root))


def scenario_range_kpis(spark: SparkSession, root: str) -> DataFrame:
    return risk.scenario_range_kpis(scenarios(spark, root))


def risk_return_grid(spark: SparkSession, root: str) -> DataFrame:
    return risk.risk_return_grid(scenarios(spark, root))


# --- market prices ----------------------------------------------------------

def price_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_bars")


def price_bar_upsert(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """The table of current bars, into which every batch of deliveries is merged."""
    deliveries = _stream_source(spark, root, "price_bars").where("DateTime is not null")
    return _merged(deliveries, market.BAR_KEY, "ReceivedAt", run_folder(spark, "price_bar_upsert", run))


def price_series(spark: SparkSession, root: str) -> DataFrame:
    return market.price_series(price_bars(spark, root))


def price_kpis(spark: SparkSession, root: str) -> DataFrame:
    return market.price_kpis(price_bars(spark, root))


def price_coverage(spark: SparkSession, root: str) -> DataFrame:
    return market.price_coverage(price_bars(spark, root))


# --- trading sessions -------------------------------------------------------


# --- open positions and daily prices ------------------------------------------

def daily_price_bars(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """One clean bar per pair and date; unusable deliveries are written to the run folder."""
    bars = positions.classify_bars(read_table(spark, root, "price_bars"))
    parquet_sink(bars.where("Rule is not null").drop("Pair"),
                 os.path.join(run_folder(spark, "daily_price_bars", run), "quarantine"))
    return positions.daily_price_bars(bars)


def open_position_valuation(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Open trades at the latest price; those that can't be valued go to the run folder."""
    trades = positions.open_trades(trade_log(spark, root))
    parquet_sink(trades.where("Rule is not null"),
                 os.path.join(run_folder(spark, "open_position_valuation", run), "quarantine"))
    bars = positions.classify_bars(read_table(spark, root, "price_bars"))
    return positions.value_open_trades(trades, positions.daily_price_bars(bars))


def var_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Each day's value at risk of the open book, and whether the next market move exceeded it."""
    daily = cut_lineage(positions.daily_price_bars(positions.classify_bars(price_bars(spark, root))))
    return backtest.var_backtest(positions.held_trades(trade_log(spark, root)), daily)


def price_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of each pair's next daily close for the latest days."""
    return forecast.price_forecast(
        cut_lineage(positions.daily_price_bars(positions.classify_bars(price_bars(spark, root)))))


def _open_book(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The valued open trades, and the daily bars."""
    daily = cut_lineage(positions.daily_price_bars(positions.classify_bars(price_bars(spark, root))))
    trades = positions.open_trades(trade_log(spark, root))
    return cut_lineage(positions.value_open_trades(trades, daily)), daily


def open_book_var(spark: SparkSession, root: str) -> DataFrame:
    """Risk of the open trades, for the book and for each account."""
    return positions.open_book_var(*_open_book(spark, root))


def scenario_simulation(spark: SparkSession, root: str, scenarios: int = 100_000, days: int = 10,
                        seed: int = 0) -> DataFrame:
    """Simulated profits of the open trades over the coming days."""
    return positions.scenario_simulation(*_open_book(spark, root), scenarios, days, seed)


def daily_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Positions held on each day, by pair."""
    return positions.daily_exposure(positions.held_trades(trade_log(spark, root)))


def tail_loss_contributions(spark: SparkSession, root: str) -> DataFrame:
    return risk.tail_loss_contributions(scenarios(spark, root))


# --- current trades ---------------------------------------------------------

def _merged(stream: DataFrame, key: list[str], order_col: str, run: str) -> DataFrame:
    """Merge all that a stream holds into the current rows of a run folder, and read them."""
    table = os.path.join(run, "current")
    batches.merge_latest(stream, key, order_col, table, os.path.join(run, "_checkpoint")).awaitTermination()
    return batches.read_latest(stream.sparkSession, table, key, order_col).select(*stream.columns)


# --- jobs and streams -------------------------------------------------------
#
# Each writes its tables under a run folder. A caller who names the folder can
# stop a run and start it again where it was; without a name it is a new run.

def run_folder(spark: SparkSession, name: str, run: str | None) -> str:
    """The folder that a caller names, or a new one in the session's checkpoint folder."""
    return run or os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def _stream_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Stream one table, be it a file or a folder of part files."""
    path = table_path(root, name)
    # A pattern that only the table's own name matches, as streams take no single file.
    return trades_stream.read_stream(spark, f"{path[:-1]}[{path[-1]}]", read_table(spark, root, name).schema)


def pair_performance_stream(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    run = run_folder(spark, "pair_performance_stream", run)
    out = os.path.join(run, "pair_performance")
    q = trades_stream.pair_performance_stream(_stream_source(spark, root, "trade_log"), out,
                                              os.path.join(run, "_checkpoint"))
    q.awaitTermination()
    return batches.read_latest(spark, out, ["PairName"])


def windowed_pnl_stream(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    run = run_folder(spark, "windowed_pnl_stream", run)
    out = os.path.join(run, "hourly")
    q = trades_stream.windowed_pnl_stream(_stream_source(spark, root, "trade_log"), out,
                                          os.path.join(run, "_checkpoint"))
    q.awaitTermination()
    return trades_stream.latest_windows(spark, out)


def price_kpis_stream(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    run = run_folder(spark, "price_kpis_stream", run)
    prices_stream.price_kpis_stream(_stream_source(spark, root, "price_bars"), run,
                                    os.path.join(run, "_checkpoint")).awaitTermination()
    return prices_stream.streamed_price_kpis(spark, run)


def daily_loss_alerts_stream(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Accounts that broke their daily loss limit, by all lines streamed so far."""
    run = run_folder(spark, "daily_loss_alerts_stream", run)
    alerts.daily_loss_stream(_stream_source(spark, root, "trade_log"), run,
                             os.path.join(run, "_checkpoint")).awaitTermination()
    return alerts.daily_loss_alerts(spark, run)
