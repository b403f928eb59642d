"""Price bars: current bars, series, indicators and coverage.

The feed delivers bars more than once (resends and later corrections), so
the current view keeps, per (PairName, DateTime), the delivery with the
latest ReceivedAt: one shuffle by key and one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.cleaning import is_missing_number, nan_to_null
from tradelens.operators.ordered import prefix_scan

BAR_KEY = ["PairName", "DateTime"]


def latest_by_key(df: DataFrame, key, order_col: str) -> DataFrame:
    """One row per key: the row with the largest ``order_col``, all columns kept.

    Rows tied on the key and the order column must be identical; any serves.
    Null and NaN values are copied as they are.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    winner = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col(order_col))
    # Dealt out by key first, the rows are sorted once, not before and after a shuffle.
    return df.repartition(*key).groupBy(*key).agg(winner.alias("_w")).select(
        *key, *[F.col(f"_w.{c}").alias(c) for c in rest]).select(*df.columns)


def current_bars(bars: DataFrame) -> DataFrame:
    """Latest delivery of each (PairName, DateTime); bars without a time left out."""
    return latest_by_key(bars.filter(F.col("DateTime").isNotNull()), BAR_KEY, "ReceivedAt")


def price_series(bars: DataFrame) -> DataFrame:
    """Close series of each pair in time order, with a 1-based SeriesIndex.

    Numbering per pair uses the prefix scan over slots, so one busy pair does
    not become a single-task window.
    """
    cur = current_bars(bars).filter(~is_missing_number(F.col("Close")))
    cur = cur.select("PairName", "DateTime", "Close")
    seq = prefix_scan(cur, "Close", ["DateTime"], ("PairName",))
    return seq.select("PairName", "DateTime", "Close", F.col("_seq").alias("SeriesIndex"))


def price_kpis(bars: DataFrame, pairs=None, start=None, end=None,
               already_current: bool = False) -> DataFrame:
    """Per pair within inclusive bounds: latest close, highest high, lowest
    low and average close. Null and NaN values are skipped in each measure.
    """
    cur = bars if already_current else current_bars(bars)
    if pairs is not None:
        cur = cur.filter(F.col("PairName").isin(list(pairs)))
    if start is not None:
        cur = cur.filter(F.col("DateTime") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cur = cur.filter(F.col("DateTime") <= F.lit(end).cast("timestamp_ntz"))
    close = nan_to_null(F.col("Close"))
    return cur.groupBy("PairName").agg(
        F.max_by(close, F.when(close.isNotNull(), F.col("DateTime"))).alias("CurrentPrice"),
        F.max(nan_to_null(F.col("High"))).alias("HighestPrice"),
        F.min(nan_to_null(F.col("Low"))).alias("LowestPrice"),
        F.avg(close).alias("AveragePrice"))


def price_coverage(bars: DataFrame) -> DataFrame:
    """First and last bar time, the pairs present, and the number of rows."""
    pairs = F.array_join(F.array_sort(F.collect_set("PairName")), ", ")
    return bars.agg(F.min("DateTime").alias("StartDateTime"),
                    F.max("DateTime").alias("EndDateTime"),
                    pairs.alias("CurrencyPairs"),
                    F.count(F.lit(1)).alias("PriceRows"))
