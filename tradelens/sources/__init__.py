"""Sources and sinks: Parquet and CSV tables with required-column checks."""

from tradelens.sources.sinks import csv_sink, format_for_text, parquet_sink
from tradelens.sources.tables import (
    PRICE_COLUMNS,
    PRICE_TYPES,
    REQUIRED_COLUMNS,
    SCENARIO_COLUMNS,
    SCENARIO_TYPES,
    TRADE_COLUMNS,
    TRADE_TYPES,
    coerce_types,
    column_presence,
    csv_scan,
    missing_columns,
    read_table,
    require_columns,
    strip_column_names,
    table_path,
)

__all__ = [
    "PRICE_COLUMNS", "PRICE_TYPES", "REQUIRED_COLUMNS", "SCENARIO_COLUMNS",
    "SCENARIO_TYPES", "TRADE_COLUMNS", "TRADE_TYPES", "coerce_types", "column_presence",
    "csv_scan", "csv_sink", "format_for_text", "missing_columns", "parquet_sink",
    "read_table", "require_columns", "strip_column_names", "table_path",
]
