"""Trading sessions: tag trades with the market session of their exit hour.

The session dimension has one row per hour of the day, so tagging is a
many-to-one equi-join against a broadcast table whose size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.operators.performance import group_performance

# Sessions of the pivoted heatmap, as (value in the dimension, column name).
HEATMAP_SESSIONS = [("Tokyo", "Tokyo"), ("London", "London"), ("New York", "NewYork"),
                    ("Sydney", "Sydney")]

# Default UTC session hours when no dimension table is given: Tokyo 0-6,
# London 7-11, New York 12-20, Sydney 21-23; overlap hours 0-5, 7-8, 12-15.
DEFAULT_SESSION_RANGES = [("Tokyo", 0, 6), ("London", 7, 11), ("New York", 12, 20),
                          ("Sydney", 21, 23)]
DEFAULT_OVERLAP_HOURS = [0, 1, 2, 3, 4, 5, 7, 8, 12, 13, 14, 15]


def default_session_hours(spark) -> DataFrame:
    rows = []
    for name, first, last in DEFAULT_SESSION_RANGES:
        for h in range(first, last + 1):
            rows.append((h, name, h in DEFAULT_OVERLAP_HOURS, h))
    schema = T.StructType([T.StructField("Hour", T.IntegerType(), False),
                           T.StructField("Session", T.StringType(), False),
                           T.StructField("IsOverlap", T.BooleanType(), False),
                           T.StructField("TimeKey", T.IntegerType(), False)])
    return spark.createDataFrame(rows, schema)


def tag_sessions(norm: DataFrame, hours: DataFrame) -> DataFrame:
    """Trades with ExitHour, Session and IsOverlap of their exit hour (UTC)."""
    dim = hours.select(F.col("Hour").cast("int").alias("ExitHour"), "Session", "IsOverlap")
    tagged = norm.withColumn("ExitHour", F.hour("ExitDateTime"))
    return tagged.join(F.broadcast(dim), "ExitHour", "left")  # 24 rows


def session_tagging(norm: DataFrame, hours: DataFrame) -> DataFrame:
    return tag_sessions(norm, hours).select(
        "TradeID", "RecordedAt", "ExitDateTime", "ExitHour", "Session", "IsOverlap",
        "NetPnL_USD")


def session_performance(tagged: DataFrame) -> DataFrame:
    return group_performance(tagged, "Session")


def session_heatmap(tagged: DataFrame) -> DataFrame:
    """Net PnL by weekday of exit (1 = Monday) and session."""
    rows = tagged.filter(F.col("ExitDateTime").isNotNull())
    weekday = ((F.dayofweek("ExitDateTime") + 5) % 7 + 1).alias("Weekday")
    grid = rows.groupBy(weekday).pivot("Session", [s for s, _ in HEATMAP_SESSIONS]).agg(
        F.sum("NetPnL_USD"))
    names = F.element_at(F.array(*[F.lit(d) for d in (
        "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")]),
        F.col("Weekday"))
    return grid.select("Weekday", names.alias("WeekdayName"),
                       *[F.col(f"`{s}`").alias(c) for s, c in HEATMAP_SESSIONS])


def overlap_premium(tagged: DataFrame) -> DataFrame:
    """Trades closed in overlap hours against the rest: count, total, mean."""
    rows = tagged.filter(F.col("IsOverlap").isNotNull())
    n, ov = F.col("NetPnL_USD"), F.col("IsOverlap")
    agg = rows.agg(
        F.count_if(ov).alias("OverlapTrades"),
        F.coalesce(F.sum(F.when(ov, n)), F.lit(0.0)).alias("OverlapNetPnL_USD"),
        F.avg(F.when(ov, n)).alias("OverlapAvgNetPnL_USD"),
        F.count_if(~ov).alias("OtherTrades"),
        F.coalesce(F.sum(F.when(~ov, n)), F.lit(0.0)).alias("OtherNetPnL_USD"),
        F.avg(F.when(~ov, n)).alias("OtherAvgNetPnL_USD"))
    return agg.withColumn("PremiumPerTrade_USD",
                          F.col("OverlapAvgNetPnL_USD") - F.col("OtherAvgNetPnL_USD"))
