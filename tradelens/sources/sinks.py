"""Writing result tables.

Results are written as folders of part files (one per task), never funnelled
through one task with ``coalesce(1)``. Writes overwrite, so a rerun replaces
earlier output instead of appending to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions.cleaning import whole_second

FRACTIONAL = (T.DoubleType, T.FloatType, T.DecimalType)


def format_for_text(df: DataFrame, decimals: int | None = None,
                    whole_seconds: bool = False, as_text: bool = True) -> DataFrame:
    """Prepare a table for a sink, of text unless ``as_text`` is false.

    ``decimals`` rounds every fractional column half away from zero; as text it
    has so many decimals and never an exponent;
    ``whole_seconds`` cuts timestamps to the second, as the normalized trade
    table is written.
    """
    cols = []
    for field in df.schema.fields:
        col = F.col(field.name)
        if decimals is not None and isinstance(field.dataType, FRACTIONAL):
            col = F.round(col, decimals)
            if as_text:
                plain = F.regexp_replace(F.format_number(col, decimals), ",", "")
                col = F.when(F.abs(col) < float("inf"), plain).otherwise(col.cast("string"))
        if whole_seconds and isinstance(field.dataType, T.TimestampNTZType):
            col = whole_second(col)
        elif whole_seconds and isinstance(field.dataType, T.TimestampType):
            col = F.date_trunc("second", col)
        cols.append(col.alias(field.name))
    return df.select(cols)


# Texts keep their spaces, line breaks and quotes; a reader needs the same options.
CSV_TEXT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False}

# Rows of a CSV file at most. Texts may hold line breaks, so a file is read by one task.
CSV_FILE_ROWS = 200_000


def csv_sink(df: DataFrame, path: str, decimals: int | None = None,
             whole_seconds: bool = False) -> None:
    """Overwrite ``path`` with a folder of headed CSV files of ``CSV_FILE_ROWS`` rows at most."""
    (format_for_text(df, decimals, whole_seconds).write.mode("overwrite")
     .options(**CSV_TEXT)
     .option("maxRecordsPerFile", CSV_FILE_ROWS)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss" if whole_seconds
             else "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .csv(path))


def parquet_sink(df: DataFrame, path: str, decimals: int | None = None,
                 whole_seconds: bool = False, partition_by=None) -> None:
    """Overwrite ``path`` with a Parquet folder."""
    writer = format_for_text(df, decimals, whole_seconds, as_text=False).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
