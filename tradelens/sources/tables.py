"""Reading the source tables and checking their columns.

Tables are read with their stored types; column names are checked against a
required list after surrounding white space is stripped. Extra columns pass
through untouched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.errors import ValidationError
from tradelens.sources.sinks import CSV_TEXT

# Required columns of each source table, in their documented order.
PRICE_COLUMNS = ["DateTime", "PairName", "Open", "High", "Low", "Close", "Volume"]
SCENARIO_COLUMNS = ["ScenarioID", "ParallelShift", "VolShock", "CorrShock",
                    "EURUSD_PnL", "USDJPY_PnL", "GBPUSD_PnL", "PortfolioPnL"]
TRADE_COLUMNS = ["TradeID", "PairName", "StrategyName", "SignalType", "Direction",
                 "EntryPrice", "ExitPrice", "EntryDateTime", "ExitDateTime",
                 "PositionSize", "PnL", "PnL_Pips", "HoldingDays", "Commission",
                 "IsOpen"]

REQUIRED_COLUMNS = {
    "price_bars": PRICE_COLUMNS,
    "mc_scenarios": SCENARIO_COLUMNS,
    "trade_log": TRADE_COLUMNS,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table as stored: ``<root>/<name>.parquet``, or else ``<root>/<name>.csv``.

    Numbers and times of a CSV table get their types; texts stay as they are.
    """
    path = table_path(root, name)
    if name in TABLE_TYPES:
        paths = spark._jvm.org.apache.hadoop.fs.Path
        text = os.path.join(root, f"{name}.csv")
        files = paths(path).getFileSystem(spark._jsc.hadoopConfiguration())
        if not files.exists(paths(path)) and files.exists(paths(text)):
            return csv_table(spark, text, name)
    return spark.read.parquet(path)


def strip_column_names(df: DataFrame) -> DataFrame:
    """Rename columns to their names without surrounding white space."""
    stripped = [c.strip() for c in df.columns]
    if stripped == df.columns:
        return df
    return df.toDF(*stripped)


def missing_columns(df: DataFrame, required) -> list[str]:
    """Required names absent from ``df`` once its names are stripped."""
    present = {c.strip() for c in df.columns}
    return sorted(c for c in required if c not in present)


def require_columns(df: DataFrame, required, table: str) -> DataFrame:
    """Fail naming the missing columns, else return ``df`` with stripped names."""
    missing = missing_columns(df, required)
    if missing:
        raise ValidationError("required_columns",
                              f"{table} is missing columns: {missing}", missing)
    return strip_column_names(df)


def column_presence(spark: SparkSession, tables: dict,
                    required: dict | None = None) -> DataFrame:
    """One row per (TableName, ColumnName) of the required columns.

    ``tables`` maps a table name to its DataFrame; only schemas are read.
    """
    required = required or REQUIRED_COLUMNS
    rows = []
    for name, columns in required.items():
        present = {c.strip() for c in tables[name].columns}
        rows.extend((name, col, col in present) for col in columns)
    schema = T.StructType([
        T.StructField("TableName", T.StringType(), False),
        T.StructField("ColumnName", T.StringType(), False),
        T.StructField("Present", T.BooleanType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def csv_scan(spark: SparkSession, path: str, required=()) -> DataFrame:
    """Read a headed CSV file or folder as text columns and check its names.

    Columns are bound by header name, never by position, so reordered files
    read correctly; types are set afterwards with ``coerce_types``.
    """
    df = (spark.read.options(**CSV_TEXT).option("multiLine", True).option("inferSchema", False)
          .csv(path))
    return require_columns(df, required, os.path.basename(path.rstrip("/")))


# Column types of the source tables when they arrive as text (CSV).
TRADE_TYPES = {"TradeID": "bigint", "AccountID": "bigint", "EntryPrice": "double",
               "ExitPrice": "double", "PositionSize": "double", "PnL": "double",
               "PnL_Pips": "double", "HoldingDays": "double", "Commission": "double",
               "IsOpen": "boolean", "RecordedAt": "timestamp_ntz"}
PRICE_TYPES = {"DateTime": "timestamp_ntz", "Open": "double", "High": "double",
               "Low": "double", "Close": "double", "Volume": "double", "Spread": "double",
               "ReceivedAt": "timestamp_ntz"}
SCENARIO_TYPES = {"ScenarioID": "bigint", "ParallelShift": "double", "VolShock": "double",
                  "CorrShock": "double", "EURUSD_PnL": "double", "USDJPY_PnL": "double",
                  "GBPUSD_PnL": "double", "PortfolioPnL": "double"}

TABLE_TYPES = {"trade_log": TRADE_TYPES, "price_bars": PRICE_TYPES, "mc_scenarios": SCENARIO_TYPES}

# All columns of each source table as stored: the required ones and those that may be missing.
TABLE_ORDER = {
    "trade_log": ["TradeID", "AccountID", *TRADE_COLUMNS[1:], "RecordedAt"],
    "price_bars": [*PRICE_COLUMNS, "Spread", "ReceivedAt"],
    "mc_scenarios": SCENARIO_COLUMNS,
}

# Texts read as missing values before casting.
MISSING_TEXTS = ["", "NaN", "nan", "NA", "N/A", "null", "NULL", "None"]


def coerce_types(df: DataFrame, types: dict, strict: bool = False) -> DataFrame:
    """Cast text columns to their types, binding by column name.

    Missing-value texts become null. Lenient mode turns any other text that
    does not cast into null; strict mode fails, with the count of such
    values per column (one aggregate over all columns). Columns not named
    in ``types`` and columns already of another type pass through.
    """
    targets = {c: t for c, t in types.items()
               if c in df.columns and isinstance(df.schema[c].dataType, T.StringType)}
    text = {c: F.when(~F.trim(F.col(c)).isin(MISSING_TEXTS), F.trim(F.col(c)))
            for c in targets}
    casts = {c: text[c].try_cast(t) for c, t in targets.items()}
    if strict and targets:
        bad = df.agg(*[F.count_if(text[c].isNotNull() & casts[c].isNull()).alias(c)
                       for c in targets]).first().asDict()
        bad = {c: n for c, n in bad.items() if n}
        if bad:
            raise ValidationError("uncastable_values",
                                  f"values that are not of their column's type: {bad}", bad)
    return df.withColumns(casts)


def csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Load a source table that was delivered as CSV, a file or a folder of files.

    Fails if required columns are missing, naming them. Columns are found by name and put in
    their usual order, extra ones last. Texts come back as they were, words like ``null``
    included; only empty ones become null, as do numbers that can't be read.
    """
    df = coerce_types(csv_scan(spark, path, REQUIRED_COLUMNS[name]), TABLE_TYPES[name])
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    usual = [c for c in TABLE_ORDER[name] if c in df.columns]
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts}).select(
        *usual, *[c for c in df.columns if c not in usual])
