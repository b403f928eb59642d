"""What the books said at past moments, before late lines and corrections came in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _lines_in_force(norm: DataFrame, *columns: str) -> DataFrame:
    """Trade lines with ``_until``, when the next line of the same trade replaced each.

    Null means that it still stands. Resent lines are in force for no time.
    """
    by_trade = Window.partitionBy("TradeID").orderBy("RecordedAt")
    return (norm.select("TradeID", "RecordedAt", "ExitDateTime", "NetPnL_USD", *columns)
            .withColumn("_until", F.lead("RecordedAt").over(by_trade)).where("ExitDateTime is not null"))


def _month_start(day: Column) -> Column:
    """The first instant of a day's month."""
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def _in_force(moment: Column) -> Column:
    return (F.col("RecordedAt") < moment) & F.coalesce(F.col("_until") >= moment, F.lit(True))


def month_end_restatement(norm: DataFrame) -> DataFrame:
    """Each exit month's trades and net PnL as its books closed, and as they stand now.

    A trade's line counts from the moment it is recorded until the next line of the same trade.
    A month closes at its end, so the line in force at that moment is in the closed set, and the
    latest line in the current one. All months are answered by one shuffle of the lines by
    trade.
    """
    lines = _lines_in_force(norm)
    closed = _in_force(_month_start(F.add_months(F.to_date("ExitDateTime"), 1)))
    current = F.col("_until").isNull()
    # The lines are dealt out by trade already, so this needs no shuffle.
    trades = lines.groupBy("TradeID", F.date_format("ExitDateTime", "yyyy-MM").alias("Month")).agg(
        F.bool_or(closed).alias("_closed"), F.bool_or(current).alias("_current"),
        F.max(F.when(closed, F.col("NetPnL_USD"))).alias("_was"),
        F.max(F.when(current, F.col("NetPnL_USD"))).alias("_is")).where("_closed or _current")
    both = F.col("_closed") & F.col("_current")
    months = trades.groupBy("Month").agg(
        F.count_if("_closed").alias("ClosedTrades"), F.coalesce(F.sum("_was"), F.lit(0.0)).alias("ClosedNetPnL_USD"),
        F.count_if("_current").alias("CurrentTrades"), F.coalesce(F.sum("_is"), F.lit(0.0)).alias("CurrentNetPnL_USD"),
        F.count_if(F.col("_current") & ~F.col("_closed")).alias("AddedTrades"),
        F.count_if(F.col("_closed") & ~F.col("_current")).alias("RemovedTrades"),
        F.count_if(both & ~F.col("_was").eqNullSafe(F.col("_is"))).alias("RevisedTrades"))
    return months.withColumn("Restatement_USD", F.col("CurrentNetPnL_USD") - F.col("ClosedNetPnL_USD"))


def signal_recommendations(norm: DataFrame, last_recorded: str, top: int = 3, past_months: int = 3) -> DataFrame:
    """The best-earning signals of each pair for every month, by what was known as it began.

    A signal is a strategy and signal type. Its rank follows its net PnL over the months before,
    in the books at the month's first instant; what it went on to earn stands beside it.
    ``last_recorded`` is the time of the latest line: the month after it is the last one.
    """
    signal = ["PairName", "StrategyName", "SignalType"]
    net = F.round("NetPnL_USD", 2).cast("decimal(28,2)")
    lines = (_lines_in_force(norm, *signal).where("StrategyName is not null and SignalType is not null")
             .withColumns({"_net": net, "_day": F.to_date("ExitDateTime")}))

    def sums(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.groupBy("Month", *signal).agg(
            F.count(F.lit(1)).alias(f"{prefix}Trades"), F.sum("_net").alias(f"{prefix}NetPnL_USD"))

    # A line counts for each of the following months at whose beginning it was in force.
    later = F.explode(F.array(*[_month_start(F.add_months("_day", k + 1)) for k in range(past_months)]))
    end = _month_start(F.add_months(F.to_date(F.lit(last_recorded)), 1))
    past = lines.withColumn("_start", later).where(_in_force(F.col("_start")) & (F.col("_start") <= end))
    best = Window.partitionBy("Month", "PairName").orderBy(F.desc("PastNetPnL_USD"), "StrategyName", "SignalType")
    ranked = (sums(past.withColumn("Month", F.date_format("_start", "yyyy-MM")), "Past").where("PastNetPnL_USD > 0")
              .withColumn("Rank", F.row_number().over(best)).where(F.col("Rank") <= top))
    following = sums(lines.where("_until is null").withColumn("Month", F.date_format("_day", "yyyy-MM")), "Next")
    return ranked.join(following, ["Month", *signal], "left").select(
        "Month", "PairName", "Rank", "StrategyName", "SignalType", "PastTrades",
        F.col("PastNetPnL_USD").cast("double").alias("PastNetPnL_USD"),
        F.coalesce("NextTrades", F.lit(0)).cast("long").alias("NextTrades"),
        F.coalesce(F.col("NextNetPnL_USD").cast("double"), F.lit(0.0)).alias("NextNetPnL_USD"))
