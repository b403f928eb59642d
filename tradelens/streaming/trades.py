"""Structured Streaming jobs over the append-only trade log.

The trade log is read with the file source, one or more Parquet files per
micro-batch. Progress lives in the query's checkpoint folder (offsets and
commits, plus aggregation state), so a stopped job restarts where it left
off. Sinks are idempotent per micro-batch: a batch replayed after a stop
overwrites exactly the folder it wrote before, so no line is lost or
written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.measures import group_measure_columns, win_loss_aggs
from tradelens.operators.normalize import (
    classify_trade_lines,
    parse_times,
    restate_in_usd,
    valid_trades,
)
from tradelens.streaming.batches import read_latest, run_batches, write_batch


def read_stream(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files in the folder ``source`` with a fixed schema.

    ``source`` may be a pattern; new matching files are picked up as they land.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def normalize_stream(stream: DataFrame, valid_out: str, quarantine_out: str,
                     checkpoint: str, available_now: bool = True):
    """Normalize each new trade-log line; valid rows and quarantined lines
    land in two folders, each micro-batch in its own sub-folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_trade_lines(batch).persist()
        valid = restate_in_usd(parse_times(classified.filter(F.col("Rule").isNull())
                                           .drop("Rule")))
        write_batch(valid, valid_out, batch_id)
        write_batch(classified.filter(F.col("Rule").isNotNull()), quarantine_out, batch_id)
        classified.unpersist()

    return run_batches(stream, write, checkpoint, available_now)


def read_batches(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """Read every batch sub-folder written by a stream, without the batch column."""
    df = spark.read.parquet(folder)
    cols = columns or [c for c in df.columns if c != "batch"]
    return df.select(*cols)


def pair_performance_stream(stream: DataFrame, out: str, checkpoint: str,
                            available_now: bool = True):
    """Keep the per-pair performance table current as lines stream in.

    The partial aggregates (counts, sums, extremes) are streaming state. Each micro-batch writes
    the pairs that it changed; ``read_latest`` with key PairName gives the table.
    """
    agg = valid_trades(stream).groupBy("PairName").agg(*win_loss_aggs())
    return run_batches(agg, lambda batch, n: write_batch(
        batch.select("PairName", *group_measure_columns()), out, n), checkpoint, available_now, "update")


def windowed_pnl_stream(stream: DataFrame, out: str, checkpoint: str,
                        window: str = "1 hour", watermark: str = "6 hours",
                        available_now: bool = True):
    """Hourly net PnL by exit-time window, open windows included.

    Each micro-batch writes the windows that it changed to a folder of its own;
    ``latest_windows`` reads the current value of each. The watermark trails the
    latest exit time seen by ``watermark``; a line whose window has closed when
    it arrives is dropped, which keeps the state bounded.
    """
    # Watermarks need a zoned timestamp; the session runs in UTC, so the
    # naive exit time converts without shifting.
    valid = (valid_trades(stream).filter(F.col("ExitDateTime").isNotNull())
             .withColumn("ExitTime", F.col("ExitDateTime").cast("timestamp")))
    agg = (valid.withWatermark("ExitTime", watermark)
           .groupBy(F.window("ExitTime", window).alias("w"))
           .agg(F.count(F.lit(1)).alias("Trades"), F.sum("NetPnL_USD").alias("NetPnL_USD"))
           .select(F.col("w.start").cast("timestamp_ntz").alias("WindowStart"),
                   F.col("w.end").cast("timestamp_ntz").alias("WindowEnd"),
                   "Trades", "NetPnL_USD"))
    return run_batches(agg, lambda batch, n: write_batch(batch, out, n), checkpoint, available_now, "update")


def latest_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The latest value of every window that ``windowed_pnl_stream`` has written."""
    return read_latest(spark, folder, ["WindowStart"])
