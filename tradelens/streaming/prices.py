"""Structured Streaming job keeping price indicators current.

Deliveries are merged into a table of current bars. For the months that a batch touches, the
indicators of each pair are worked out anew from the current bars; those of all months together
give the whole. Corrections therefore replace earlier deliveries in every measure, and late bars
are never dropped, without reading all bars for each batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.cleaning import nan_to_null
from tradelens.operators.market import BAR_KEY, current_bars, latest_by_key
from tradelens.streaming.batches import read_latest, run_batches, write_batch


def price_kpis_stream(stream: DataFrame, folder: str, checkpoint: str, available_now: bool = True):
    """Keep the current bars and each month's indicators in ``folder``."""
    spark = stream.sparkSession
    bars, months = os.path.join(folder, "bars"), os.path.join(folder, "months")
    stored_schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in stream.schema)}, batch long, Month int"

    def write(batch: DataFrame, batch_id: int) -> None:
        month = (F.year("DateTime") * 12 + F.month("DateTime")).alias("Month")
        write_batch(current_bars(batch).select("*", month), bars, batch_id, ("Month",))
        stored = spark.read.schema(stored_schema).parquet(bars)
        touched = [r[0] for r in stored.where(F.col("batch") == batch_id).select("Month").distinct().collect()]
        current = latest_by_key(stored.where((F.col("batch") <= batch_id) & F.col("Month").isin(touched)),
                                BAR_KEY, "ReceivedAt")
        close = nan_to_null(F.col("Close"))
        write_batch(current.groupBy("PairName", "Month").agg(
            F.max_by(F.struct("DateTime", close.alias("Close")), F.when(close.isNotNull(), F.col("DateTime"))).alias("Latest"),
            F.max(nan_to_null(F.col("High"))).alias("High"), F.min(nan_to_null(F.col("Low"))).alias("Low"),
            F.sum(close).alias("Total"), F.count(close).alias("Closes")), months, batch_id)

    return run_batches(stream, write, checkpoint, available_now)


def streamed_price_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators of each pair over all bars read so far."""
    months = read_latest(spark, os.path.join(folder, "months"), ["PairName", "Month"])
    return months.groupBy("PairName").agg(
        F.max_by("Latest.Close", "Latest.DateTime").alias("CurrentPrice"), F.max("High").alias("HighestPrice"),
        F.min("Low").alias("LowestPrice"), (F.sum("Total") / F.nullif(F.sum("Closes"), F.lit(0))).alias("AveragePrice"))
