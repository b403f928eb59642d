"""Reading and writing tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tradelens.errors import ValidationError
from tradelens.plans import queries
from tradelens.sources import SCENARIO_TYPES, coerce_types, csv_scan, csv_sink
from tradelens.sources.sinks import CSV_FILE_ROWS


def test_coerce_types_lenient_and_strict(spark):
    # Made-up scenario texts, one not a number.
    df = spark.createDataFrame([("1", "0.5", "NaN"), ("2", "abc", " 3.5 ")],
                               "ScenarioID string, VolShock string, PortfolioPnL string")
    lenient = coerce_types(df, SCENARIO_TYPES).orderBy("ScenarioID").collect()
    assert lenient[0]["PortfolioPnL"] is None and lenient[1]["VolShock"] is None
    assert lenient[1]["PortfolioPnL"] == 3.5
    with pytest.raises(ValidationError) as err:
        coerce_types(df, SCENARIO_TYPES, strict=True)
    assert err.value.details == {"VolShock": 1}


def test_csv_round_trip_keeps_texts(spark, scratch):
    # Made up: labels with spaces, quotes, line breaks, commas and backslashes, and large numbers.
    labels = ["A", "A ", " A", 'say "x", y', "two\nlines", "back\\slash", '"', "é\r\nb"]
    df = spark.createDataFrame([(i, t, 123456789.5 * i) for i, t in enumerate(labels)], "i int, t string, x double")
    path = os.path.join(scratch, "texts")
    csv_sink(df, path, decimals=6)
    back = {int(r["i"]): r for r in csv_scan(spark, path).collect()}
    assert [back[i]["t"] for i in range(len(labels))] == labels
    assert back[1]["x"] == "123456789.500000"


def test_a_large_csv_table_is_cut_into_files(spark, scratch):
    path = os.path.join(scratch, "t.csv")
    csv_sink(spark.range(0, 2 * CSV_FILE_ROWS + 1, numPartitions=1), path)
    table = csv_scan(spark, path, ["id"])
    assert len(table.inputFiles()) == 3
    assert table.agg(F.count_distinct("id")).first()[0] == table.count() == 2 * CSV_FILE_ROWS + 1
