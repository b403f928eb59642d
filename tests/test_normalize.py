"""Cleaning, validation rules and the USD restatement."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import TRADE_LOG_SCHEMA
from tradelens.functions.cleaning import clean_label, parse_time_text


def _one(spark, rows):
    return spark.createDataFrame(rows, TRADE_LOG_SCHEMA)


def test_labels_are_stripped_and_upper_cased(spark):
    # Made-up padded labels: spaces, tab, newline, no-break and ideographic space.
    df = spark.createDataFrame([(" eur/usd ",), ("\tlong\n",), (" usd/jpy　",),
                                ("EUR／USD",)], "s string")
    got = [r[0] for r in df.select(clean_label(F.col("s"))).collect()]
    assert got == ["EUR/USD", "LONG", "USD/JPY", "EUR／USD"]


def test_time_texts(spark):
    # Made-up date texts, some deliberately malformed.
    texts = ["2024-03-07 14:02:11.123456789", "2024-03-05", "2024-02-30 10:00:00",
             "31/12/2024 10:00", "pending", "2024-03-05T10:00:00", "2024-3-5", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_time_text(F.col("s"))).collect()]
    assert got[0] == dt.datetime(2024, 3, 7, 14, 2, 11, 123456)
    assert got[1] == dt.datetime(2024, 3, 5)
    assert got[2:] == [None] * 6
