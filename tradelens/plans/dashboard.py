"""The tables behind the dashboard's four pages, rebuilt and published as one set.

Every refresh writes a set of CSV tables to a folder of its own. Only when all are there does one
small write name the set as the published one, so readers see the old set or the new one, never
parts of both. Earlier sets stay until whoever owns the folder clears them away.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import market, performance, risk, sessions
from tradelens.plans.queries import normalized_trades, run_folder
from tradelens.session import cut_lineage
from tradelens.sources.sinks import csv_sink
from tradelens.sources.tables import csv_scan, read_table

#: Columns of a normalized trade that the dashboard's tables use.
_TRADE_COLUMNS = ["PairName", "StrategyName", "SignalType", "ExitDateTime", "GrossPnL_USD", "Commission_USD", "NetPnL_USD"]


def dashboard_tables(spark: SparkSession, root: str) -> dict[int, dict[str, DataFrame]]:
    """The tables of each page by name; trades are normalized once for all of them."""
    bars, scenarios = read_table(spark, root, "price_bars"), read_table(spark, root, "mc_scenarios")
    trades = cut_lineage(normalized_trades(spark, root).select(_TRADE_COLUMNS))
    tagged = sessions.tag_sessions(trades, read_table(spark, root, "session_hours"))
    return {
        1: {"price_kpis": market.price_kpis(bars), "price_series": market.price_series(bars),
            "pair_performance": performance.pair_performance(trades), "trade_mix": performance.trade_mix(trades)},
        2: {"scenario_range_kpis": risk.scenario_range_kpis(scenarios),
            "tail_histogram": risk.tail_histogram(scenarios), "risk_return_grid": risk.risk_return_grid(scenarios)},
        3: {"session_heatmap": sessions.session_heatmap(tagged),
            "session_performance": sessions.session_performance(tagged),
            "overlap_premium": sessions.overlap_premium(tagged)},
        4: {"strategy_performance": performance.strategy_performance(trades),
            "signal_performance": performance.signal_performance(trades)},
    }


def publish(spark: SparkSession, pages: dict[int, dict[str, DataFrame]], folder: str) -> DataFrame:
    """Write all tables as one set and publish it; an error leaves the published set as it was."""
    name = uuid.uuid4().hex
    written = []
    for page, tables in pages.items():
        for table, rows in tables.items():
            path = os.path.join(folder, "sets", name, table)
            csv_sink(rows, path)
            written.append((page, table, csv_scan(spark, path).count()))
    published = spark.range(1).select(F.lit(name).alias("SetName"), F.current_timestamp().alias("PublishedAt"))
    published.write.mode("append").parquet(os.path.join(folder, "published"))
    return spark.createDataFrame(written, "Page int, TableName string, Rows long")


def published_set(spark: SparkSession, folder: str) -> str:
    """Folder of the set that was published last, with a CSV table in each of its folders."""
    latest = spark.read.parquet(os.path.join(folder, "published")).agg(F.max_by("SetName", "PublishedAt")).first()[0]
    return os.path.join(folder, "sets", latest)


def dashboard_refresh(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Rebuild and publish the dashboard's tables; a row for each with its number of rows."""
    return publish(spark, dashboard_tables(spark, root), run_folder(spark, "dashboard_refresh", run))
