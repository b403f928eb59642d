"""How far the market moved against and in favour of each trade while it was held.

The bars of a pair are kept by the hour, a row each, in time order. A trade looks up the hour of its
entry and that of its exit. The hours between count as a whole: their extremes are a small table, as
long as the calendar, that every task has. So a trade travels twice, however long it was held.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.session import cut_lineage

TRADE_COLUMNS = ["TradeID", "PairName", "Direction", "EntryPrice", "ExitPrice", "PositionSize", "EntryDateTime",
                 "ExitDateTime"]

#: More hours than lie between any two times.
_ALL_HOURS = 1 << 40


def _hour(time: Column) -> Column:
    """Number of the hour, from 1970 on."""
    return (F.datediff(time, F.lit("1970-01-01").cast("date")) * 24 + F.hour(time)).cast("long")


def _hourly(bars: DataFrame) -> DataFrame:
    """A row for each pair and hour with bars: their times, lows and highs in time order.

    ``_starts`` has the number of bars before each minute of the hour, and of all bars.
    """
    bar = F.struct(F.col("DateTime").alias("time"), F.least("Low", "High").alias("low"),
                   F.greatest("Low", "High").alias("high"))
    hours = bars.groupBy(F.col("Pair").alias("PairName"), _hour(F.col("DateTime")).alias("_hour")).agg(
        F.sort_array(F.collect_list(bar)).alias("_bars"))
    minutes = hours.withColumn("_minutes", F.transform("_bars.time", F.minute))
    return minutes.select("PairName", "_hour", F.col("_bars.time").alias("_times"), F.col("_bars.low").alias("_lows"),
                          F.col("_bars.high").alias("_highs"),
                          F.transform(F.sequence(F.lit(0), F.lit(60)), lambda minute: F.size(
                              F.filter("_minutes", lambda m: m < minute))).alias("_starts"))


def _bars_until(moment: Column, included: bool) -> Column:
    """Number of the hour's bars before the moment, or up to it."""
    start = F.element_at("_starts", F.minute(moment) + 1)
    same_minute = F.slice("_times", start + 1, F.element_at("_starts", F.minute(moment) + 2) - start)
    return start + F.size(F.filter(same_minute, lambda time: time <= moment if included else time < moment))


def _add_hour(trades: DataFrame, hours: DataFrame, hour: str, first: Column, end: Column) -> DataFrame:
    """Count in the bars of one hour that lie after its first ``first`` bars, up to number ``end``."""
    found = trades.join(hours.withColumnRenamed("_hour", hour), ["PairName", hour], "left").withColumns(
        {"_first": first, "_found": F.greatest(end - first, F.lit(0))})
    return found.withColumns({
        "Bars": F.col("Bars") + F.coalesce("_found", F.lit(0)),
        "LowestPrice": F.least("LowestPrice", F.array_min(F.slice("_lows", F.col("_first") + 1, F.col("_found")))),
        "HighestPrice": F.greatest("HighestPrice", F.array_max(F.slice("_highs", F.col("_first") + 1, F.col("_found")))),
    }).select(*trades.columns)


def _hours_between(hours: DataFrame):
    """Function of a pair and two hours: number and price extremes of the bars in the hours between them."""
    table = hours.select("PairName", "_hour", F.size("_lows").alias("bars"), F.array_min("_lows").alias("low"),
                         F.array_max("_highs").alias("high")).toPandas().sort_values(["PairName", "_hour"])
    pairs = sorted(table["PairName"].unique())

    def places(pair: pd.Series, hour: pd.Series) -> np.ndarray:
        # A pair without bars comes before all others.
        return pd.Categorical(pair, categories=pairs).codes.astype(np.int64) * _ALL_HOURS + hour.to_numpy(np.int64)

    keys = places(table["PairName"], table["_hour"])
    bars_before = np.concatenate([[0], np.cumsum(table["bars"].to_numpy(np.int64))])
    lows, highs = np.append(table["low"].to_numpy(float), np.inf), np.append(table["high"].to_numpy(float), -np.inf)

    @F.pandas_udf("bars long, low double, high double")
    def between(pair: pd.Series, entry: pd.Series, exit_: pd.Series) -> pd.DataFrame:
        first = np.searchsorted(keys, places(pair, entry), "right")
        end = np.maximum(first, np.searchsorted(keys, places(pair, exit_), "left"))
        # With the latest range first, reduceat does no work for the gaps from one range to the next.
        order = np.argsort(-first)
        edges = np.column_stack([first[order], end[order]]).ravel()
        low, high = np.empty(len(first)), np.empty(len(first))
        low[order], high[order] = np.minimum.reduceat(lows, edges)[::2], np.maximum.reduceat(highs, edges)[::2]
        return pd.DataFrame({"bars": bars_before[end] - bars_before[first], "low": np.where(first < end, low, np.inf),
                             "high": np.where(first < end, high, -np.inf)})

    return between


def _profit_at(price: Column) -> Column:
    """Gross profit in USD of a trade that ends at the price."""
    move = F.when(F.col("Direction") == "LONG", price - F.col("EntryPrice")).otherwise(F.col("EntryPrice") - price)
    return move * F.col("PositionSize") / F.when(F.col("PairName").endswith("/USD"), F.lit(1.0)).otherwise(price)


def trade_excursions(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Price extremes while each trade was held, and its profit had it ended there.

    ``trades`` are normalized and have one row for each trade; those without both times, or that
    end before they begin, are left out. ``bars`` are the usable current bars. The entry and exit
    price count too, so a trade without bars stays.
    """
    hours = cut_lineage(_hourly(bars))
    between = _hours_between(hours)
    entry, exit_ = F.col("EntryDateTime"), F.col("ExitDateTime")
    same_hour = F.col("_entry_hour") == F.col("_exit_hour")
    held = trades.select(*TRADE_COLUMNS).where(entry <= exit_).withColumns({
        "_entry_hour": _hour(entry), "_exit_hour": _hour(exit_), "Bars": F.lit(0).cast("long"),
        "LowestPrice": F.least("EntryPrice", "ExitPrice"), "HighestPrice": F.greatest("EntryPrice", "ExitPrice")})
    entered = _add_hour(held, hours, "_entry_hour", _bars_until(entry, included=False),
                        F.when(same_hour, _bars_until(exit_, included=True)).otherwise(F.size("_times")))
    left = _add_hour(entered, hours, "_exit_hour", F.lit(0),
                     F.when(same_hour, F.lit(0)).otherwise(_bars_until(exit_, included=True)))
    whole = left.withColumn("_whole", between("PairName", "_entry_hour", "_exit_hour"))
    priced = whole.withColumns({"Bars": F.col("Bars") + F.col("_whole.bars"),
                                "LowestPrice": F.least("LowestPrice", "_whole.low"),
                                "HighestPrice": F.greatest("HighestPrice", "_whole.high")})
    at_ends = [_profit_at(F.col("LowestPrice")), _profit_at(F.col("HighestPrice"))]
    return priced.select("TradeID", "PairName", "Direction", "Bars", "LowestPrice", "HighestPrice",
                         _profit_at(F.col("ExitPrice")).alias("GrossPnL_USD"),
                         F.least(*at_ends).alias("WorstPnL_USD"), F.greatest(*at_ends).alias("BestPnL_USD"))
