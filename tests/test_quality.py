"""Source profiling and rule reports."""

from __future__ import annotations

import pytest

from builders import TRADE_LOG_SCHEMA, trade
from tradelens.errors import ValidationError
from tradelens.operators import market
from tradelens.sources.tables import column_presence, require_columns


def test_missing_required_column_is_named(spark):
    df = spark.createDataFrame([trade(1)], TRADE_LOG_SCHEMA).drop("Commission")
    with pytest.raises(ValidationError) as err:
        require_columns(df, ["TradeID", "Commission"], "trade_log")
    assert "Commission" in str(err.value)
    presence = column_presence(spark, {"trade_log": df}, {"trade_log": ["TradeID", "Commission"]})
    assert {r["ColumnName"]: r["Present"] for r in presence.collect()} == {
        "TradeID": True, "Commission": False}


def test_price_coverage_keeps_case(spark, odd_dir):
    bars = spark.read.parquet(f"{odd_dir}/price_bars.parquet")
    r = market.price_coverage(bars).first()
    pairs = r["CurrencyPairs"].split(", ")
    assert pairs == sorted(pairs) and r["PriceRows"] == bars.count()
