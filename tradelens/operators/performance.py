"""Trade performance: summaries, grouped measures, rankings and mixes.

Every grouped table is one hash aggregate with map-side partial
aggregation, so a hot pair, strategy or account is combined inside each task
before the shuffle and never lands whole in one task. Rankings and shares
are computed over the aggregated rows, which are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.measures import (
    GROUP_MEASURES,
    group_measure_columns,
    win_loss_aggs,
    win_rate,
)
from tradelens.operators.ordered import (
    account_max_drawdown,
    deepest_fall,
    exit_order,
    group_max_drawdown,
    with_exit_second,
)
from tradelens.operators.histogram import collect_bounds, histogram
from tradelens.operators.quantiles import exact_percentiles
from tradelens.session import cut_lineage

# Signal types kept by the signal table unless the caller passes others.
DEFAULT_SIGNALS = ["BUY", "SELL", "STRONG_BUY", "STRONG_SELL"]


def group_performance(norm: DataFrame, by) -> DataFrame:
    """Group measures per group; rows with a null group key are left out."""
    by = [by] if isinstance(by, str) else list(by)
    keyed = norm
    for c in by:
        keyed = keyed.filter(F.col(c).isNotNull())
    agg = keyed.groupBy(*by).agg(*win_loss_aggs())
    return agg.select(*by, *group_measure_columns())


def pair_performance(norm: DataFrame) -> DataFrame:
    return group_performance(norm, "PairName")


def strategy_performance(norm: DataFrame) -> DataFrame:
    return group_performance(norm, "StrategyName")


def signal_performance(norm: DataFrame, signals=DEFAULT_SIGNALS) -> DataFrame:
    """Group measures per (StrategyName, SignalType) under a signal filter.

    Signal values are compared as stored: case and spaces matter.
    """
    return group_performance(norm.filter(F.col("SignalType").isin(list(signals))),
                             ["StrategyName", "SignalType"])


def _kept(norm: DataFrame, *keys: str) -> DataFrame:
    """The columns that measures and drawdowns need, worked out once for both."""
    wanted = ("TradeID", "RecordedAt", "ExitDateTime", "GrossPnL_USD", "Commission_USD", "NetPnL_USD")
    return cut_lineage(norm.select(*keys, *[c for c in wanted if c in norm.columns]))


def performance_summary(norm: DataFrame) -> DataFrame:
    """One-row summary of all trades, with exact median and maximum drawdown.

    The median and the drawdown are single numbers found first; one aggregate
    gives all other measures. The few columns that they need are kept, so the
    trades are read and normalized once.
    """
    n = F.col("NetPnL_USD")
    norm = _kept(norm)
    found = exact_percentiles(norm.filter(n.isNotNull() & ~F.isnan(n)), "NetPnL_USD", [0.5]).collect()
    timed = with_exit_second(norm)
    fall = deepest_fall(timed, "NetPnL_USD", exit_order(timed)).first()["MaxDrawdown_USD"]
    row = norm.agg(
        F.count(F.lit(1)).alias("TotalTrades"),
        F.count_if(n > 0).alias("WinningTrades"),
        F.count_if(n < 0).alias("LosingTrades"),
        F.count_if(n == 0).alias("BreakevenTrades"),
        F.coalesce(F.sum("GrossPnL_USD"), F.lit(0.0)).alias("TotalGrossPnL_USD"),
        F.coalesce(F.sum("Commission_USD"), F.lit(0.0)).alias("TotalCommission_USD"),
        F.coalesce(F.sum(n), F.lit(0.0)).alias("TotalNetPnL_USD"),
        F.avg(n).alias("AverageNetPnL_USD"),
        F.max(n).alias("BestTrade_USD"),
        F.min(n).alias("WorstTrade_USD"),
        F.coalesce(F.sum(F.when(n > 0, n)), F.lit(0.0)).alias("WinningPnL_USD"),
        F.coalesce(F.abs(F.sum(F.when(n < 0, n))), F.lit(0.0)).alias("LosingPnL_USD"),
        F.lit(found[0]["q"] if found else None).cast("double").alias("MedianNetPnL_USD"),
        F.lit(fall).alias("MaxDrawdown_USD"))
    return row.select(
        "TotalTrades", "WinningTrades", "LosingTrades", "BreakevenTrades",
        win_rate(F.col("WinningTrades"), F.col("TotalTrades")).alias("WinRate_Pct"),
        "TotalGrossPnL_USD", "TotalCommission_USD", "TotalNetPnL_USD",
        "AverageNetPnL_USD", "MedianNetPnL_USD", "BestTrade_USD", "WorstTrade_USD",
        "WinningPnL_USD", "LosingPnL_USD",
        F.when(F.col("LosingTrades") == 0, F.lit(float("inf"))).otherwise(
            F.col("WinningPnL_USD") / F.col("LosingPnL_USD")).alias("ProfitFactor"),
        "MaxDrawdown_USD")


def account_performance(norm: DataFrame) -> DataFrame:
    """Group measures and maximum drawdown per account."""
    accounts = _kept(norm.filter(F.col("AccountID").isNotNull()), "AccountID")
    measures = group_performance(accounts, "AccountID")
    dd = account_max_drawdown(accounts)
    return measures.join(dd, "AccountID", "left").select(
        "AccountID", *GROUP_MEASURES,
        F.coalesce(F.col("MaxDrawdown_USD"), F.lit(0.0)).alias("MaxDrawdown_USD"))


def pair_drawdown(norm: DataFrame) -> DataFrame:
    """Per pair: trades, net PnL and the deepest fall of the pair's own equity
    curve below its running peak, trades taken in exit order."""
    norm = _kept(norm, "PairName")
    totals = norm.groupBy("PairName").agg(F.count(F.lit(1)).alias("TotalTrades"),
                                          F.sum("NetPnL_USD").alias("NetPnL_USD"))
    return totals.join(group_max_drawdown(norm, "PairName"), "PairName")


def session_pair_performance(tagged: DataFrame) -> DataFrame:
    """Group measures per (Session, PairName), to compare pairs within a session."""
    return group_performance(tagged, ["Session", "PairName"])


# Holding-time bands in days, lower edge inclusive: (order, label, lower, upper).
HOLDING_BANDS = [(1, "<1d", 0.0, 1.0), (2, "1-3d", 1.0, 3.0), (3, "3-7d", 3.0, 7.0),
                 (4, "7-14d", 7.0, 14.0), (5, "14-30d", 14.0, 30.0),
                 (6, "30d+", 30.0, float("inf"))]


def holding_time_performance(norm: DataFrame) -> DataFrame:
    """Group measures per band of reported holding days.

    Shows whether longer trades pay after commission. Lines with a missing,
    NaN or negative holding time are left out.
    """
    days = F.col("HoldingDays")
    order = None
    for rank, _, lo, hi in HOLDING_BANDS:
        inside = (days >= lo) & (days < hi)
        order = F.when(inside, F.lit(rank)) if order is None else order.when(inside, F.lit(rank))
    labels = F.element_at(F.array(*[F.lit(label) for _, label, _, _ in HOLDING_BANDS]),
                          F.col("BandOrder"))
    banded = norm.filter(days.isNotNull() & ~F.isnan(days)).withColumn("BandOrder", order)
    measures = group_performance(banded, "BandOrder")
    return measures.select(labels.alias("HoldingBand"), "BandOrder", *GROUP_MEASURES)


def strategy_drawdown_ranking(norm: DataFrame, k: int = 20) -> DataFrame:
    """The k strategy labels with the deepest maximum drawdown (top-k report).

    Each strategy's drawdown comes from its own equity curve in exit order;
    ties are broken by the label. ``limit`` after the sort is a distributed
    top-k.
    """
    rows = _kept(norm.filter(F.col("StrategyName").isNotNull()), "StrategyName")
    totals = rows.groupBy("StrategyName").agg(F.count(F.lit(1)).alias("TotalTrades"),
                                              F.sum("NetPnL_USD").alias("NetPnL_USD"))
    perf = totals.join(group_max_drawdown(rows, "StrategyName"), "StrategyName")
    order = [F.col("MaxDrawdown_USD").desc(), F.col("StrategyName").asc()]
    top = perf.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("Rank"),
                      "StrategyName", "MaxDrawdown_USD", "NetPnL_USD", "TotalTrades")


def account_drawdown_ranking(account_perf: DataFrame, k: int = 20) -> DataFrame:
    """The k accounts with the deepest maximum drawdown (top-k report).

    ``limit`` after a sort becomes a distributed top-k (each task keeps its
    own k best), so no task sorts the whole account table.
    """
    top = account_perf.orderBy(F.col("MaxDrawdown_USD").desc(), F.col("AccountID").asc()) \
        .limit(k)
    w = Window.orderBy(F.col("MaxDrawdown_USD").desc(), F.col("AccountID").asc())
    return top.select(F.row_number().over(w).alias("Rank"), "AccountID", "MaxDrawdown_USD",
                      "NetPnL_USD", "TotalTrades")


def pnl_histogram(norm: DataFrame, column: str = "NetPnL_USD", bins: int = 20) -> DataFrame:
    """Equal-width bins of a PnL column between its smallest and largest value.

    One pass collects the bounds and the mean, a second counts the values per
    bin against literal edges; empty bins are kept.
    """
    v = F.col(column)
    usable = cut_lineage(norm.filter(v.isNotNull() & ~F.isnan(v)).select(v.alias("_v")))
    bounds = collect_bounds(usable, "_v", {"mean": F.avg("_v")})
    hist = histogram(usable, "_v", bins, bounds, "TradeCount")
    return hist.withColumn("MeanNetPnL_USD", F.lit(bounds["mean"]).cast("double"))


def pnl_ranking(pair_perf: DataFrame, strategy_perf: DataFrame) -> DataFrame:
    """Groups ranked by net PnL from worst to best, flagged as gain or loss."""
    both = pair_perf.select(F.lit("PairName").alias("GroupType"),
                            F.col("PairName").alias("GroupName"), "NetPnL_USD").unionByName(
        strategy_perf.select(F.lit("StrategyName").alias("GroupType"),
                             F.col("StrategyName").alias("GroupName"), "NetPnL_USD"))
    w = Window.partitionBy("GroupType").orderBy(F.col("NetPnL_USD").asc(),
                                                F.col("GroupName").asc())
    return both.select("GroupType", "GroupName", "NetPnL_USD",
                       F.row_number().over(w).alias("RankAscending"),
                       F.when(F.col("NetPnL_USD") >= 0, F.lit("Gain"))
                       .otherwise(F.lit("Loss")).alias("Outcome"))


def trade_mix(norm: DataFrame, dimensions=("SignalType", "StrategyName")) -> DataFrame:
    """Trade count and percent share per value of each dimension.

    The per-dimension totals are a second tiny aggregate (one row per
    dimension), broadcast back to the per-value counts.
    """
    parts = []
    for d in dimensions:
        counts = (norm.filter(F.col(d).isNotNull()).groupBy(F.col(d).alias("Value"))
                  .agg(F.count(F.lit(1)).alias("Trades"))
                  .withColumn("Dimension", F.lit(d)))
        parts.append(counts)
    mix = parts[0]
    for p in parts[1:]:
        mix = mix.unionByName(p)
    totals = mix.groupBy("Dimension").agg(F.sum("Trades").alias("_total"))
    return mix.join(F.broadcast(totals), "Dimension").select(
        "Dimension", "Value", "Trades",
        (F.lit(100.0) * F.col("Trades") / F.col("_total")).alias("Share_Pct"))


def pair_strategy_rollup(norm: DataFrame) -> DataFrame:
    """Trades and net PnL by pair and strategy, with pair subtotals and a total.

    One ROLLUP aggregate; ``grouping_id`` separates a subtotal's null from a
    null strategy label, which forms its own group.
    """
    agg = norm.rollup("PairName", "StrategyName").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("Trades"),
        F.sum("NetPnL_USD").alias("NetPnL_USD"))
    level = (F.when(F.col("_g") == 0, F.lit("pair_strategy"))
             .when(F.col("_g") == 1, F.lit("pair")).otherwise(F.lit("all")))
    return agg.select(level.alias("Level"), "PairName", "StrategyName", "Trades",
                      "NetPnL_USD")


def approx_pair_pnl_quantiles(norm: DataFrame, probs=(0.05, 0.5, 0.95),
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of net PnL per pair.

    ``percentile_approx`` keeps a bounded sketch per group and task, so this
    scales to any number of trades; the rank error is at most n / accuracy.
    Each returned value is an actual net PnL of the pair.
    """
    n = F.col("NetPnL_USD")
    agg = norm.filter(n.isNotNull() & ~F.isnan(n)).groupBy("PairName").agg(
        F.count(F.lit(1)).alias("Trades"),
        F.percentile_approx(n, list(probs), accuracy).alias("_q"))
    return agg.select("PairName", "Trades",
                      *[F.element_at("_q", i + 1).alias(name) for i, name in
                        enumerate(["P05", "P50", "P95"])])


__all__ = [
    "account_drawdown_ranking", "account_performance", "approx_pair_pnl_quantiles",
    "group_performance", "pair_performance", "pair_strategy_rollup",
    "performance_summary", "pnl_histogram", "pnl_ranking",
    "signal_performance", "strategy_performance", "trade_mix",
]
