"""Histogram bins agree with their own edges for any values."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tradelens.operators.histogram import collect_bounds, histogram


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1,
                max_size=40),
       st.integers(min_value=1, max_value=12))
def test_every_value_lands_in_the_bin_its_edges_describe(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    bounds = collect_bounds(df, "v")
    hist = histogram(df, "v", bins, bounds, "n").orderBy("Bin").collect()
    assert len(hist) == bins
    assert sum(r["n"] for r in hist) == len(values)
    for r in hist:
        last = r["Bin"] == bins - 1
        expected = sum(1 for v in values
                       if r["BinStart"] <= v and (v < r["BinEnd"] or (last and v <= r["BinEnd"])))
        assert r["n"] == expected
    assert hist[0]["BinStart"] == bounds["lo"] and hist[-1]["BinEnd"] == bounds["hi"]
