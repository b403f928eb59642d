"""Would the value at risk of the open book have covered the next market move?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.operators.normalize import SUPPORTED_PAIRS
from tradelens.operators.positions import percentile, price_effect

# A loss counts as larger than the estimate only beyond a cent, which rounding can't reach.
TOLERANCE_USD = 0.01


def _market_days(daily: DataFrame) -> DataFrame:
    """Close and ``_e``, the effect of the move since the market day before, by pair and market day.

    A market day is one on which every pair has a bar.
    """
    complete = daily.groupBy("BarDate").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == len(SUPPORTED_PAIRS))
    growth = F.col("Close") / F.lag("Close").over(Window.partitionBy("PairName").orderBy("BarDate"))
    return daily.join(complete, "BarDate", "left_semi").select(
        "PairName", "BarDate", "Close", price_effect(growth).alias("_e"))


def _books(held: DataFrame, market: DataFrame) -> DataFrame:
    """Each market day's open trades by pair, and ``_f``, what multiplies the effect of a move.

    Trades count from their first day to the day before their last, so those that end the same day
    never do. Running sums over the days find each day's book without a row for each day held. They
    add decimals, so that a trade that has ended leaves nothing behind.
    """
    usd_quoted = F.col("PairName").endswith("/USD")
    size = F.when(F.col("Direction") == "SHORT", -F.col("PositionSize")).otherwise(F.col("PositionSize"))
    units = F.when(usd_quoted, size).otherwise(size * F.col("EntryPrice")).cast("decimal(28,8)")
    change = F.array(F.struct(F.col("FirstDay").alias("BarDate"), F.lit(1).alias("n")),
                     F.struct(F.col("LastDay").alias("BarDate"), F.lit(-1).alias("n")))
    changes = (held.select("PairName", units.alias("_units"), F.inline(change)).groupBy("PairName", "BarDate")
               .agg(F.sum("n").alias("_n"), F.sum(F.col("_units") * F.col("n")).alias("_units")))
    so_far = Window.partitionBy("PairName").orderBy("BarDate")
    days = changes.unionByName(market, allowMissingColumns=True).withColumns({
        "_n": F.coalesce(F.sum("_n").over(so_far), F.lit(0)),
        "_units": F.coalesce(F.sum("_units").over(so_far).cast("double"), F.lit(0.0))})
    return days.where("Close is not null").select(
        "PairName", "BarDate", "_e", "_n",
        F.when(usd_quoted, F.col("_units") * F.col("Close")).otherwise(F.col("_units") / F.col("Close")).alias("_f"))


def _profit(factors: Column, effects: Column) -> Column:
    return F.reduce(F.zip_with(factors, effects, lambda f, e: f * e), F.lit(0.0), lambda total, v: total + v)


def var_backtest(held: DataFrame, daily: DataFrame, min_returns: int = 20) -> DataFrame:
    """Each market day's value at risk beside the book's profit under the next day's move.

    The book is what is held overnight; the estimate knows the moves up to its own day only. Days
    with fewer than ``min_returns`` known moves, and the last day, have no row. An empty book has
    zeros. Trades are added up by pair and day first, so what follows has a row for each market day.
    """
    pairs = F.array_sort(F.collect_list(F.struct("PairName", "_f", "_e")))
    days = _books(held, _market_days(daily)).groupBy("BarDate").agg(F.sum("_n").alias("OpenTrades"), pairs.alias("_p"))
    days = days.select("BarDate", "OpenTrades", F.col("_p._f").alias("_f"),
                       F.when(F.get("_p", F.lit(0))["_e"].isNotNull(), F.col("_p._e")).alias("_e"))
    order = Window.orderBy("BarDate")
    tested = days.withColumns({
        "_past": F.collect_list("_e").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "NextDate": F.lead("BarDate").over(order), "_next": F.lead("_e").over(order)})
    tested = tested.where(F.col("NextDate").isNotNull() & (F.size("_past") >= max(min_returns, 1)))
    profits = F.array_sort(F.transform("_past", lambda effects: _profit(F.col("_f"), effects)))
    out = tested.withColumns({"_v": profits, "NextPnL_USD": _profit(F.col("_f"), F.col("_next"))})
    out = out.withColumns({f"VaR{level}": F.greatest(F.lit(0.0), -percentile(F.col("_v"), tail))
                           for level, tail in ((95, 0.05), (99, 0.01))})
    breaches = [(-F.col("NextPnL_USD") > F.col(f"VaR{level}") + TOLERANCE_USD).alias(f"Breach{level}")
                for level in (95, 99)]
    return out.select(F.col("BarDate").alias("BacktestDate"), "OpenTrades", "VaR95", "VaR99", "NextDate",
                      "NextPnL_USD", *breaches)
