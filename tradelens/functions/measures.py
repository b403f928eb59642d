"""Aggregate expressions shared by every performance table.

The group measures are defined once here and used by the per-pair,
per-strategy, per-signal, per-session and per-account tables, so all of them
apply the same rules: a win is a net above zero and a loss a net below zero
on the unrounded double, breakeven trades stay in the win-rate denominator,
and the profit factor is infinite when a group has no losing trade.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")

GROUP_MEASURES = ["TotalTrades", "WinningTrades", "LosingTrades", "WinRate_Pct",
                  "GrossPnL_USD", "Commission_USD", "NetPnL_USD",
                  "AverageTrade_USD", "BestTrade_USD", "WorstTrade_USD",
                  "ProfitFactor"]


def win_loss_aggs(net: str = "NetPnL_USD") -> list[Column]:
    """Partial aggregates; ``finish_group_measures`` turns them into measures."""
    n = F.col(net)
    return [
        F.count(F.lit(1)).alias("TotalTrades"),
        F.count_if(n > 0).alias("WinningTrades"),
        F.count_if(n < 0).alias("LosingTrades"),
        F.count_if(n == 0).alias("_breakeven"),
        F.sum(F.when(n > 0, n)).alias("_win_sum"),
        F.sum(F.when(n < 0, n)).alias("_loss_sum"),
        F.sum("GrossPnL_USD").alias("GrossPnL_USD"),
        F.sum("Commission_USD").alias("Commission_USD"),
        F.sum(n).alias("NetPnL_USD"),
        F.avg(n).alias("AverageTrade_USD"),
        F.max(n).alias("BestTrade_USD"),
        F.min(n).alias("WorstTrade_USD"),
    ]


def win_rate(wins: Column, total: Column) -> Column:
    """Percent of wins; 0 for an empty set."""
    return F.when(total > 0, F.lit(100.0) * wins / total).otherwise(F.lit(0.0))


def profit_factor(win_sum: Column, loss_sum: Column, losses: Column) -> Column:
    """Gross wins over absolute gross losses; infinite without losses."""
    return F.when(losses == 0, F.lit(INFINITY)).otherwise(
        F.coalesce(win_sum, F.lit(0.0)) / F.abs(loss_sum))


def group_measure_columns() -> list[Column]:
    """The group measures in their published order, from ``win_loss_aggs``."""
    return [
        F.col("TotalTrades"),
        F.col("WinningTrades"),
        F.col("LosingTrades"),
        win_rate(F.col("WinningTrades"), F.col("TotalTrades")).alias("WinRate_Pct"),
        F.col("GrossPnL_USD"),
        F.col("Commission_USD"),
        F.col("NetPnL_USD"),
        F.col("AverageTrade_USD"),
        F.col("BestTrade_USD"),
        F.col("WorstTrade_USD"),
        profit_factor(F.col("_win_sum"), F.col("_loss_sum"),
                      F.col("LosingTrades")).alias("ProfitFactor"),
    ]
