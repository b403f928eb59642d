"""Tables that grow by one folder for every micro-batch.

A batch writes only to its own folder. One that is repeated after a stop writes the same rows
there again, so no row is lost or doubled, and readers never lose what earlier batches wrote.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.market import latest_by_key


def batch_folder(base: str, batch_id: int) -> str:
    return os.path.join(base, f"batch={batch_id:012d}")


def write_batch(rows: DataFrame, base: str, batch_id: int, partition_by: tuple = ()) -> None:
    """Write the rows of one batch, dealt out to a folder for each value of the named columns."""
    if partition_by:
        rows = rows.repartition(*partition_by)
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(batch_folder(base, batch_id))


def run_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True, output_mode: str = "append"):
    """Start a job that hands every micro-batch to ``write``; its progress is in ``checkpoint``.

    With ``available_now`` the job ends once it has read everything that is there.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def merge_latest(stream: DataFrame, key: list[str], order_col: str, table: str, checkpoint: str,
                 available_now: bool = True):
    """Merge a stream into a table of current rows: each key's row with the highest ``order_col``.

    A batch adds its own latest rows. ``read_latest`` gives the table, which depends only on the
    rows that came in, not on their order or how they were split.
    """
    return run_batches(stream, lambda batch, n: write_batch(latest_by_key(batch, key, order_col), table, n),
                       checkpoint, available_now)


def read_latest(spark: SparkSession, table: str, key: list[str], order_col: str = "batch") -> DataFrame:
    """One row for each key of a table of batches: the one with the highest ``order_col``."""
    return latest_by_key(spark.read.parquet(table), key, order_col).drop("batch")
