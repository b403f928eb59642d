"""As-of joins: for each row the latest earlier row of another table.

Both tables are dealt out together by key and minute, so a busy key spreads over many tasks.
Within a minute a window finds the latest mark. What a minute can't answer comes from the last
mark of an earlier minute of the day, or of an earlier day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.operators.ordered import SLOT, with_slots
from tradelens.session import cut_lineage


def join_latest(rows: DataFrame, marks: DataFrame, key: str, rows_time: str, marks_time: str) -> DataFrame:
    """Every row with the columns of the latest mark of its key at or before its time.

    Both tables have the column ``key`` and a naive time that isn't null; the marks' other names
    differ from the rows'. Rows without an earlier mark have nulls. Repeated rows stay; of marks
    with the same key and time any one serves.
    """
    added = [c for c in marks.columns if c != key]
    row, mark = F.struct(*rows.columns), F.struct(*added)
    events = rows.select(key, F.col(rows_time).alias("_time"), row.alias("_row")).unionByName(
        marks.select(key, F.col(marks_time).alias("_time"), mark.alias("_mark")), allowMissingColumns=True)
    # Marks come first within the same time.
    so_far = (Window.partitionBy(key, *SLOT).orderBy("_time", F.col("_row").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = cut_lineage(with_slots(events, ["_time"]).withColumn(
        "_own", F.last("_mark", ignorenulls=True).over(so_far)))

    def before(keys: list[str], by: str):
        return Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)

    last = F.max_by("_mark", F.when(F.col("_mark").isNotNull(), F.col("_time"))).alias("_last")
    minutes = local.groupBy(key, *SLOT).agg(last).withColumn(
        "_today", F.last("_last", ignorenulls=True).over(before([key, "_late", "_day"], "_slot")))
    days = minutes.groupBy(key, "_late", "_day").agg(
        F.max_by("_last", F.when(F.col("_last").isNotNull(), F.col("_slot"))).alias("_last"))
    days = days.select(key, "_late", "_day", F.last("_last", ignorenulls=True).over(before([key], "_day")).alias("_past"))
    carried = minutes.join(days, [key, "_late", "_day"]).select(
        key, *SLOT, F.coalesce("_today", "_past").alias("_carried"))
    found = local.where("_row is not null").join(carried, [key, *SLOT]).select(
        "_row", F.coalesce("_own", "_carried").alias("_found"))
    return found.select("_row.*", *[F.col(f"_found.{c}").alias(c) for c in added])


def exit_price_check(norm: DataFrame, bars: DataFrame) -> DataFrame:
    """Each closed trade's exit price beside the price bar of that moment.

    ``bars`` are the usable current bars. GapPips is how far the exit is from the bar's close,
    InsideBar whether it lies within the bar. Trades before their pair's first bar have nulls.
    """
    trades = norm.where("ExitDateTime is not null").select(
        "TradeID", "RecordedAt", "PairName", "ExitDateTime", "ExitPrice", "PipSize")
    marks = bars.select(F.col("Pair").alias("PairName"), F.col("DateTime").alias("BarDateTime"),
                        F.col("Low").alias("BarLow"), F.col("High").alias("BarHigh"), F.col("Close").alias("BarClose"))
    found = join_latest(trades, marks, "PairName", "ExitDateTime", "BarDateTime")
    return found.select(
        "TradeID", "RecordedAt", "PairName", "ExitDateTime", "ExitPrice", "BarDateTime", "BarLow", "BarHigh",
        "BarClose", ((F.col("ExitPrice") - F.col("BarClose")) / F.col("PipSize")).alias("GapPips"),
        F.col("ExitPrice").between(F.col("BarLow"), F.col("BarHigh")).alias("InsideBar"))
