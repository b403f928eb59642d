"""The dashboard's tables are published as a whole or not at all."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tradelens.errors import ValidationError
from tradelens.plans import dashboard, queries
from tradelens.sources.sinks import csv_sink
from tradelens.sources.tables import csv_scan, csv_table


def test_refresh_publishes_every_table(spark, odd_dir, scratch):
    got = dashboard.dashboard_refresh(spark, odd_dir, scratch).collect()
    assert sorted(r["Page"] for r in got) == [1] * 4 + [2] * 3 + [3] * 3 + [4] * 2
    folder = dashboard.published_set(spark, scratch)
    for row in got:
        want = getattr(queries, row["TableName"])(spark, odd_dir)
        table = csv_scan(spark, os.path.join(folder, row["TableName"]))
        assert table.columns == want.columns and row["Rows"] == want.count() == table.count()


def test_failed_refresh_keeps_the_old_set(spark, scratch):
    # Made-up tables, one with a line break in a value.
    good = spark.createDataFrame([("a\nb", 1), ("c", 2)], "k string, v int")
    assert dashboard.publish(spark, {1: {"first": good}}, scratch).first()["Rows"] == 2
    old = dashboard.published_set(spark, scratch)
    broken = good.select(F.raise_error(F.lit("no such price")).cast("string").alias("k"))
    with pytest.raises(Exception, match="no such price"):
        dashboard.publish(spark, {1: {"first": good, "second": broken}}, scratch)
    assert dashboard.published_set(spark, scratch) == old
    dashboard.publish(spark, {1: {"first": good}}, scratch)
    new = dashboard.published_set(spark, scratch)
    assert new != old and csv_scan(spark, os.path.join(new, "first")).count() == 2


def test_csv_delivery_in_another_column_order(spark, odd_dir, scratch):
    log = spark.read.parquet(f"{odd_dir}/trade_log.parquet")
    path = os.path.join(scratch, "delivery")
    turned = log.select(*reversed(log.columns), F.lit("N/A").alias("Desk"))
    csv_sink(turned.withColumnRenamed("PnL", " PnL "), path)
    loaded = csv_table(spark, path, "trade_log")
    assert loaded.columns == [*log.columns, "Desk"] and loaded.count() == log.count()
    assert [f.dataType for f in loaded.schema][:-1] == [f.dataType for f in log.schema]
    assert loaded.select("Desk").distinct().collect() == [("N/A",)]
    csv_sink(log.drop("PnL", "Direction"), path)
    with pytest.raises(ValidationError, match="Direction.*PnL"):
        csv_table(spark, path, "trade_log")
