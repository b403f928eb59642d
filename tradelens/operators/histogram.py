"""Equal-width histograms with all bins kept.

The bounds are a single-row aggregate collected to the driver (two numbers
and a few extras), so the counting pass bins every value against literal
edges: one pass for the bounds, one for the counts, no joins with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.binning import bin_end, bin_index, bin_start


def collect_bounds(values: DataFrame, value: str, extras: dict | None = None) -> dict:
    """Smallest and largest value (widened by 0.5 when equal) plus extras.

    Returns a dict with ``lo``, ``hi`` (None for no values) and each extra.
    """
    v = F.col(value)
    aggs = [F.min(v).alias("lo"), F.max(v).alias("hi")]
    aggs += [expr.alias(name) for name, expr in (extras or {}).items()]
    row = values.agg(*aggs).first().asDict()
    if row["lo"] is not None and row["lo"] == row["hi"]:
        row["lo"], row["hi"] = row["lo"] - 0.5, row["hi"] + 0.5
    return row


def bin_of(value: Column, lo: float, hi: float, bins: int) -> Column:
    return bin_index(value, F.lit(float(lo)), F.lit(float(hi)), bins)


def histogram(values: DataFrame, value: str, bins: int, bounds: dict,
              count_name: str = "Count", extra_aggs: dict | None = None) -> DataFrame:
    """One row per bin 0..bins-1 with BinStart, BinEnd and the value count.

    ``extra_aggs`` adds per-bin aggregates (for example tail sums). Bins with
    no value get a count of 0 and null extras. No values give no rows.
    """
    spark = values.sparkSession
    if bounds["lo"] is None:
        grid = spark.range(0).select(F.col("id").cast("int").alias("Bin"))
        lo = hi = 0.0
    else:
        grid = spark.range(bins).select(F.col("id").cast("int").alias("Bin"))
        lo, hi = bounds["lo"], bounds["hi"]
    aggs = [F.count(F.lit(1)).alias(count_name)]
    aggs += [expr.alias(name) for name, expr in (extra_aggs or {}).items()]
    counts = values.groupBy(bin_of(F.col(value), lo, hi, bins).alias("Bin")).agg(*aggs)
    lo_c, hi_c = F.lit(float(lo)), F.lit(float(hi))
    # At most ``bins`` rows on either side of this join.
    return grid.join(F.broadcast(counts), "Bin", "left").select(
        "Bin", bin_start(F.col("Bin"), lo_c, hi_c, bins).alias("BinStart"),
        bin_end(F.col("Bin"), lo_c, hi_c, bins).alias("BinEnd"),
        F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name),
        *(extra_aggs or {}).keys())
