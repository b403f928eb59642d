"""Accounts that lost more on a day than they may, kept current while trades stream in.

A later line of a trade replaces the earlier one, which may move it to another day or account. So
each batch books changes: what its lines add, and what the lines that they replace take back.
Money is in whole cents, hence the sum of all changes is exact and independent of their order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.market import latest_by_key
from tradelens.operators.normalize import valid_trades
from tradelens.streaming.batches import run_batches, write_batch

DAILY_LOSS_LIMIT = 10_000
#: Trades are stored in blocks of so many ids, as a batch mostly touches recent ones.
BLOCK_IDS = 1 << 20
_TRADES = "TradeID long, RecordedAt timestamp_ntz, AccountID long, ExitDate date, Net decimal(28,2), batch long, Block long"
_CHANGES = "AccountID long, ExitDate date, Trades long, Net decimal(38,2), batch long"


def daily_loss_stream(stream: DataFrame, folder: str, checkpoint: str, available_now: bool = True):
    """Book the changes that each batch of trade-log lines makes to the accounts' days."""
    spark = stream.sparkSession
    trades, changes = os.path.join(folder, "trades"), os.path.join(folder, "changes")

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = valid_trades(batch).select(
            "TradeID", "RecordedAt", "AccountID", F.to_date("ExitDateTime").alias("ExitDate"),
            F.round("NetPnL_USD", 2).cast("decimal(28,2)").alias("Net"),
            F.floor(F.col("TradeID") / BLOCK_IDS).alias("Block"))
        write_batch(latest_by_key(lines, ["TradeID"], "RecordedAt"), trades, batch_id, ("Block",))
        stored = spark.read.schema(_TRADES).parquet(trades)
        new = stored.where(F.col("batch") == batch_id)
        blocks = [r[0] for r in new.select("Block").distinct().collect()]
        old = (stored.where((F.col("batch") < batch_id) & F.col("Block").isin(blocks))
               .join(new.select("TradeID"), "TradeID", "left_semi"))
        line = F.struct("RecordedAt", "AccountID", "ExitDate", "Net")
        earlier = F.col("batch") < batch_id
        both = old.unionByName(new).groupBy("TradeID").agg(
            F.max_by(line, F.when(earlier, F.col("RecordedAt"))).alias("was"),
            F.max_by(line, F.col("RecordedAt")).alias("now"))
        # A line that was resent, or that comes after its own correction, changes nothing.
        changed = both.where("was is null or now.RecordedAt > was.RecordedAt")
        booked = changed.select(F.explode(F.array(
            F.struct(F.lit(1).cast("long").alias("n"), F.col("now").alias("line")),
            F.struct(F.lit(-1).cast("long").alias("n"), F.col("was").alias("line")))).alias("c"))
        days = booked.select("c.n", "c.line.*").where("AccountID is not null and ExitDate is not null")
        write_batch(days.groupBy("AccountID", "ExitDate").agg(
            F.sum("n").alias("Trades"), F.sum(F.col("Net") * F.col("n").cast("int")).cast("decimal(38,2)").alias("Net")),
            changes, batch_id)

    return run_batches(stream, write, checkpoint, available_now)


def daily_loss_alerts(spark: SparkSession, folder: str, limit: float = DAILY_LOSS_LIMIT) -> DataFrame:
    """Accounts and days with a loss of at least ``limit``, by all lines booked so far."""
    booked = spark.read.schema(_CHANGES).parquet(os.path.join(folder, "changes"))
    return (booked.groupBy("AccountID", "ExitDate").agg(F.sum("Trades").alias("Trades"), F.sum("Net").alias("Net"))
            .where((F.col("Trades") > 0) & (F.col("Net") <= -limit))
            .select("AccountID", "ExitDate", "Trades", F.col("Net").cast("double").alias("NetPnL_USD")))
