"""Streaming jobs: same final rows as the batch queries, and safe restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import BAR_SCHEMA, TRADE_LOG_SCHEMA, trade
from compare import diff_frames
from tradelens.operators import market
from tradelens.plans import queries
from tradelens.streaming import alerts
from tradelens.streaming import prices as price_stream
from tradelens.streaming import trades as trade_stream


def _split_log(spark, odd_dir, folder, parts):
    """Write the odd trade log as ``parts`` files in RecordedAt order."""
    raw = spark.read.parquet(f"{odd_dir}/trade_log.parquet")
    ordered = raw.withColumn("_part", F.ntile(parts).over(
        Window.orderBy("RecordedAt", "TradeID")))
    for p in range(1, parts + 1):
        (ordered.filter(F.col("_part") == p).drop("_part").coalesce(1)
         .write.parquet(os.path.join(folder, f"part{p}")))
    return raw


def _feed(spark, staging, source, part):
    df = spark.read.parquet(os.path.join(staging, f"part{part}"))
    df.coalesce(1).write.mode("append").parquet(source)


def _bar(minute, close, received_minute, pair="EUR/USD"):
    base = dt.datetime(2024, 5, 1)
    return (base + dt.timedelta(minutes=minute), pair, close, close + 0.01, close - 0.01,
            close, 10.0, 0.0001, base + dt.timedelta(minutes=received_minute))


def test_price_kpis_stream_applies_corrections_and_late_bars(spark, scratch):
    # Made-up deliveries: a resend, a later correction and a late bar.
    deliveries = [
        [_bar(0, 1.10, 1), _bar(1, 1.11, 2), _bar(2, 1.12, 3)],
        [_bar(1, 1.11, 2), _bar(1, 1.30, 10)],
        [_bar(-5, 0.90, 20), _bar(3, float("nan"), 21)],
    ]
    source = os.path.join(scratch, "bars")
    out, ckpt = os.path.join(scratch, "kpis"), os.path.join(scratch, "ckpt")
    everything = []
    for rows in deliveries:
        everything += rows
        spark.createDataFrame(rows, BAR_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        q = price_stream.price_kpis_stream(
            trade_stream.read_stream(spark, source, BAR_SCHEMA), out, ckpt)
        q.awaitTermination()
    want = market.price_kpis(spark.createDataFrame(everything, BAR_SCHEMA)).toPandas()
    got = price_stream.streamed_price_kpis(spark, out).toPandas()
    assert diff_frames(got, want) is None
    r = got.iloc[0]
    assert r["HighestPrice"] == 1.31 and r["CurrentPrice"] == 1.12 and r["LowestPrice"] == 0.89


def test_windowed_stream_drops_only_late_lines(spark, scratch):
    # Made-up trades: two batches; the second holds one line far behind the watermark.
    first = [trade(i, exit_text=f"2024-03-05 {10 + i:02d}:30:00") for i in range(6)]
    late = [trade(100, exit_text="2024-03-05 10:45:00"),
            trade(101, exit_text="2024-03-05 20:10:00")]
    source = os.path.join(scratch, "log")
    out, ckpt = os.path.join(scratch, "hourly"), os.path.join(scratch, "ckpt")
    for rows in (first, late):
        spark.createDataFrame(rows, TRADE_LOG_SCHEMA).coalesce(1).write.mode("append") \
            .parquet(source)
        q = trade_stream.windowed_pnl_stream(
            trade_stream.read_stream(spark, source, TRADE_LOG_SCHEMA), out, ckpt,
            watermark="1 hour")
        q.awaitTermination()
    got = {r["WindowStart"].hour: r["Trades"] for r in trade_stream.latest_windows(spark, out).collect()}
    # All lines but the late one, those of windows that are still open too.
    assert got == {10: 1, 11: 1, 12: 1, 13: 1, 14: 1, 15: 1, 20: 1}


@pytest.mark.parametrize("name, batch", [
    
    ("price_kpis_stream", "price_kpis"), ("price_bar_upsert", "price_bar_upsert"),
    ("daily_loss_alerts_stream", "daily_loss_alerts_stream")])
def test_streams_of_folder_tables_equal_batch_queries(spark, odd_dir, scratch, name, batch):
    root = os.path.join(scratch, "tables")
    for table in ("trade_log", "price_bars"):
        spark.read.parquet(f"{odd_dir}/{table}.parquet").repartition(3).write.parquet(f"{root}/{table}.parquet")
    got = getattr(queries, name)(spark, root, os.path.join(scratch, "run"))
    assert diff_frames(got.toPandas(), getattr(queries, batch)(spark, root).toPandas()) is None
    # The same run again has nothing new to read and keeps its result.
    again = getattr(queries, name)(spark, root, os.path.join(scratch, "run"))
    assert again.count() == got.count()


def _lose_last_commit(checkpoint):
    """As if the job had stopped after a batch wrote its output, before it was committed."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_alerts_are_withdrawn_and_moved_by_corrections(spark, scratch):
    base = dt.datetime(2024, 4, 1)

    def line(trade_id, loss, hour, account=1, day=5):
        # Made up: a trade of one unit that loses a round sum.
        return trade(trade_id, entry=50_000.0, exit_=50_000.0 - loss, size=1.0, commission=0.0, account=account,
                     exit_text=f"2024-03-{day:02d} 10:00:00", recorded=base + dt.timedelta(hours=hour))

    parts = [
        ([line(1, 6000.0, 1), line(2, 3999.995, 2), line(3, 20_000.0, 3, account=2)], {(1, 5): 2, (2, 5): 1}),
        # A resent line, a correction that undoes an alert, and one that moves a trade to another day.
        ([line(1, 6000.0, 1), line(2, 3000.0, 9), line(3, 20_000.0, 9, account=2, day=6)], {(2, 6): 1}),
        # A line that arrives after its own correction, and a trade that changes its account.
        ([line(2, 9000.0, 5), line(3, 20_000.0, 10, account=1, day=5)], {(1, 5): 3}),
    ]
    source, out, ckpt = (os.path.join(scratch, x) for x in ("log", "out", "ckpt"))
    for rows, want in parts:
        spark.createDataFrame(rows, TRADE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        for _ in range(2):
            stream = trade_stream.read_stream(spark, source, TRADE_LOG_SCHEMA)
            alerts.daily_loss_stream(stream, out, ckpt).awaitTermination()
            got = {(r["AccountID"], r["ExitDate"].day): r["Trades"] for r in alerts.daily_loss_alerts(spark, out).collect()}
            assert got == want
            _lose_last_commit(ckpt)
