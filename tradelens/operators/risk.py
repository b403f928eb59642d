"""Scenario risk: distribution metrics, VaR, CVaR and histograms.

Scenarios come from an upstream simulator; nothing here simulates. Values
that are null or NaN are left out of each measure. Percentiles are exact and
interpolated (``quantiles.exact_percentiles``); the tail measures take every
value at or below the threshold, ties included, so a tail can hold more than
p * n rows. VaR = max(0, -threshold) and CVaR = max(0, -mean of the tail).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions.cleaning import is_missing_number
from tradelens.functions.binning import bin_end, bin_start
from tradelens.operators.histogram import bin_of, collect_bounds, histogram
from tradelens.operators.quantiles import exact_percentiles

# Tail probabilities reported by default: the 95 % and 99 % levels.
DEFAULT_TAILS = (0.05, 0.01)
BOOK_COLUMNS = ["EURUSD_PnL", "USDJPY_PnL", "GBPUSD_PnL", "PortfolioPnL"]

# Labels of the twelve risk metrics, in their published order.
RISK_METRIC_LABELS = [
    "Total Monte Carlo Scenarios",
    "Expected Portfolio PnL USD",
    "Median Portfolio PnL USD",
    "Portfolio PnL Volatility USD",
    "Probability of Loss Percent",
    "Probability of Profit Percent",
    "Worst Scenario PnL USD",
    "Best Scenario PnL USD",
    "VaR 95 Percent USD",
    "CVaR 95 Percent USD",
    "VaR 99 Percent USD",
    "CVaR 99 Percent USD",
]


def usable(df: DataFrame, *columns: str) -> DataFrame:
    """Rows where every named column is a number (not null, not NaN)."""
    for c in columns:
        df = df.filter(~is_missing_number(F.col(c)))
    return df


def _tail_measures(values: DataFrame, thresholds: DataFrame, by: list[str]) -> DataFrame:
    """Per group and tail: Scenarios, Threshold, TailRows, VaR and CVaR.

    ``values`` holds ``*by, _v``; ``thresholds`` holds ``*by, p, q``. Without
    groups the few thresholds are collected and every tail is measured in one
    aggregate against literals. With groups the thresholds (a few rows per
    group) are folded into arrays and joined to the values on the group key.
    """
    if not by:
        found = sorted((r["p"], r["q"]) for r in thresholds.collect())
        v = F.col("_v")
        aggs = [F.count(F.lit(1)).alias("_n")]
        for j, (_, q) in enumerate(found):
            inside = v <= F.lit(q)
            aggs += [F.count_if(inside).alias(f"_r{j}"), F.avg(F.when(inside, v)).alias(f"_m{j}")]
        if not found:
            return values.sparkSession.createDataFrame(
                [], "TailProbability double, Scenarios bigint, Threshold double, "
                    "VaR double, CVaR double, TailRows bigint")
        entries = F.array(*[F.struct(
            F.lit(float(p)).alias("TailProbability"), F.col("_n").alias("Scenarios"),
            F.lit(q).cast("double").alias("Threshold"),
            F.greatest(F.lit(0.0), -F.lit(q).cast("double")).alias("VaR"),
            F.greatest(F.lit(0.0), -F.col(f"_m{j}")).alias("CVaR"),
            F.col(f"_r{j}").alias("TailRows")) for j, (p, q) in enumerate(found)])
        return values.agg(*aggs).select(F.inline(entries))
    arrays = thresholds.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct("p", "q"))).alias("_t"))
    joined = values.join(arrays, by)
    tails = joined.select(*by, F.col("_v"), F.posexplode("_t").alias("_i", "_pq"))
    agg = tails.groupBy(*by, "_i").agg(
        F.first(F.col("_pq.p")).alias("TailProbability"),
        F.first(F.col("_pq.q")).alias("Threshold"),
        F.count(F.lit(1)).alias("Scenarios"),
        F.count_if(F.col("_v") <= F.col("_pq.q")).alias("TailRows"),
        F.avg(F.when(F.col("_v") <= F.col("_pq.q"), F.col("_v"))).alias("_tail_mean"))
    return agg.select(
        *by, "TailProbability", "Scenarios", "Threshold",
        F.greatest(F.lit(0.0), -F.col("Threshold")).alias("VaR"),
        F.greatest(F.lit(0.0), -F.col("_tail_mean")).alias("CVaR"),
        "TailRows")


def tail_risk(scenarios: DataFrame, pnl: str = "PortfolioPnL",
              tails=DEFAULT_TAILS) -> DataFrame:
    """VaR and CVaR at each tail probability, with threshold and tail size."""
    values = usable(scenarios, pnl).select(F.col(pnl).alias("_v"))
    thresholds = exact_percentiles(values, "_v", tails)
    return _tail_measures(values, thresholds, []).select(
        "TailProbability", "Threshold", "VaR", "CVaR", "TailRows")


def book_tail_risk(scenarios: DataFrame, books=BOOK_COLUMNS, tails=DEFAULT_TAILS
                   ) -> DataFrame:
    """VaR and CVaR of each book's PnL and of the portfolio, each on its own.

    The books are unpivoted to (Book, value) so one grouped pass serves all.
    """
    long = scenarios.select(F.explode(F.array(*[
        F.struct(F.lit(b).alias("Book"), F.col(b).cast("double").alias("_v"))
        for b in books])).alias("_e")).select("_e.Book", "_e._v")
    values = long.filter(~is_missing_number(F.col("_v")))
    thresholds = exact_percentiles(values, "_v", tails, by=("Book",))
    return _tail_measures(values, thresholds, ["Book"])


def tail_loss_contributions(scenarios: DataFrame, pnl: str = "PortfolioPnL", books=BOOK_COLUMNS[:3],
                            tails=DEFAULT_TAILS) -> DataFrame:
    """Each book's share of the portfolio's mean loss over its worst scenarios.

    Only scenarios with a number for the portfolio and every book count.
    """
    rows = usable(scenarios, pnl, *books)
    parts = []
    for found in exact_percentiles(rows, pnl, tails).collect():
        means = rows.where(F.col(pnl) <= found["q"]).agg(
            F.count(F.lit(1)).alias("TailRows"), (-F.avg(pnl)).alias("_total"),
            *[(-F.avg(b)).alias(b) for b in books])
        parts.append(means.select(F.lit(found["p"]).alias("TailProbability"), F.inline(F.array(*[
            F.struct(F.lit(b).alias("Book"), F.col("TailRows"), F.col(b).alias("Contribution_USD"),
                     F.when(F.col("_total") != 0, 100 * F.col(b) / F.col("_total")).alias("Share_Pct"))
            for b in books]))))
    if not parts:
        return scenarios.sparkSession.createDataFrame(
            [], "TailProbability double, Book string, TailRows bigint, Contribution_USD double, Share_Pct double")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def approx_tail_risk(scenarios: DataFrame, pnl: str = "PortfolioPnL",
                     tails=DEFAULT_TAILS, accuracy: int = 10_000) -> DataFrame:
    """VaR and CVaR from an approximate threshold, for very large scenario sets.

    The threshold is an actual value within n / accuracy ranks of the exact
    position; given it, VaR and CVaR are computed exactly.
    """
    values = usable(scenarios, pnl).select(F.col(pnl).alias("_v"))
    approx = values.agg(F.percentile_approx("_v", list(tails), accuracy).alias("_q"))
    thresholds = approx.select(F.posexplode("_q").alias("_i", "q")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in tails]), F.col("_i") + 1)
        .alias("p"), "q")
    return _tail_measures(values, thresholds, []).select(
        "TailProbability", "Threshold", "VaR", "CVaR")


def scenario_stats(scenarios: DataFrame, pnl: str = "PortfolioPnL") -> DataFrame:
    """One row: count, mean, sample stddev, loss and profit shares, extremes."""
    v = F.col(pnl)
    return usable(scenarios, pnl).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.count_if(v < 0).alias("losses"),
        F.count_if(v > 0).alias("profits"),
        F.min(v).alias("worst"),
        F.max(v).alias("best"))


def risk_metric_row(scenarios: DataFrame, pnl: str = "PortfolioPnL") -> DataFrame:
    """The twelve risk metrics as one wide row (columns m1..m12).

    The distribution statistics and the three exact percentiles are collected
    first; one more pass measures both tails against the thresholds.
    """
    probs = [0.5, 0.05, 0.01]
    values = usable(scenarios, pnl).select(F.col(pnl).alias("_v"))
    stats = scenario_stats(scenarios, pnl).first().asDict()
    q = {r["p"]: r["q"] for r in exact_percentiles(values, "_v", probs).collect()}
    thresholds = values.sparkSession.createDataFrame(
        [(p, q[p]) for p in (0.05, 0.01) if q.get(p) is not None], "p double, q double")
    measured = _tail_measures(values, thresholds, [])
    wide = measured.agg(
        F.max(F.when(F.col("TailProbability") == 0.05, F.col("VaR"))).alias("m9"),
        F.max(F.when(F.col("TailProbability") == 0.05, F.col("CVaR"))).alias("m10"),
        F.max(F.when(F.col("TailProbability") == 0.01, F.col("VaR"))).alias("m11"),
        F.max(F.when(F.col("TailProbability") == 0.01, F.col("CVaR"))).alias("m12"))
    n = stats["n"]
    share = (lambda k: 100.0 * k / n) if n else (lambda k: None)
    known = [float(n), stats["mean"], q.get(0.5), stats["stddev"], share(stats["losses"]),
             share(stats["profits"]), stats["worst"], stats["best"]]
    return wide.select(*[F.lit(v).cast("double").alias(f"m{i + 1}") for i, v in enumerate(known)],
                       "m9", "m10", "m11", "m12")


def risk_metrics(scenarios: DataFrame, pnl: str = "PortfolioPnL") -> DataFrame:
    """Twelve (MetricOrder, Metric, Value) rows in their fixed order."""
    row = risk_metric_row(scenarios, pnl)
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("MetricOrder"), F.lit(label).alias("Metric"),
                 F.col(f"m{i + 1}").cast("double").alias("Value"))
        for i, label in enumerate(RISK_METRIC_LABELS)])
    return row.select(F.inline(entries))


def tail_histogram(scenarios: DataFrame, pnl: str = "PortfolioPnL", bins: int = 40,
                   tail: float = 0.05) -> DataFrame:
    """Histogram of scenario PnL with tail bins flagged and risk markers.

    Pass one collects the bounds, mean, loss share and tail threshold; pass
    two counts each bin together with the tail rows and tail sum it holds,
    from which CVaR follows without another pass.
    """
    values = usable(scenarios, pnl).select(F.col(pnl).alias("_v"))
    extras = {"mean": F.avg("_v"), "n": F.count(F.lit(1)), "losses": F.count_if(F.col("_v") < 0)}
    bounds = collect_bounds(values, "_v", extras)
    found = exact_percentiles(values, "_v", [tail]).collect()
    q = found[0]["q"] if found else None
    in_tail = F.col("_v") <= F.lit(q) if q is not None else F.lit(False)
    hist = histogram(values, "_v", bins, bounds, "ScenarioCount", {
        "_tail_n": F.count_if(in_tail), "_tail_sum": F.sum(F.when(in_tail, F.col("_v")))})
    total = Window.partitionBy()
    tail_mean = F.sum("_tail_sum").over(total) / F.sum("_tail_n").over(total)
    loss_pct = (100.0 * bounds["losses"] / bounds["n"]) if bounds["n"] else None
    return hist.select(
        "Bin", "BinStart", "BinEnd", "ScenarioCount",
        (F.col("BinStart") <= F.lit(q)).alias("IsTailBin"),
        F.lit(bounds["mean"]).cast("double").alias("MeanPnL"),
        F.lit(loss_pct).cast("double").alias("LossProbability_Pct"),
        F.greatest(F.lit(0.0), -F.lit(q).cast("double")).alias("VaR95"),
        F.greatest(F.lit(0.0), -tail_mean).alias("CVaR95"))


def scenario_range_kpis(scenarios: DataFrame, pnl: str = "PortfolioPnL",
                        width: int = 1000) -> DataFrame:
    """Mean, highest and lowest PnL per consecutive range of scenario ids."""
    sid = F.col("ScenarioID").cast("long")
    start = sid - F.pmod(sid, F.lit(width).cast("long"))
    v = F.col(pnl)
    return (usable(scenarios, pnl).groupBy(start.alias("RangeStart"))
            .agg(F.count(F.lit(1)).alias("Scenarios"), F.avg(v).alias("AvgPnL"),
                 F.max(v).alias("MaxPnL"), F.min(v).alias("MinPnL")))


def risk_return_grid(scenarios: DataFrame, risk: str = "VolShock",
                     pnl: str = "PortfolioPnL", bins: int = 20) -> DataFrame:
    """Scenario counts and mean PnL per cell of a risk-by-PnL grid.

    The axis bounds are one collected aggregate; the cells one grouped pass.
    """
    rows = usable(scenarios, risk, pnl).select(F.col(risk).alias("_x"), F.col(pnl).alias("_y"))
    xb = collect_bounds(rows, "_x", {"ylo": F.min("_y"), "yhi": F.max("_y")})
    if xb["lo"] is None:
        return rows.sparkSession.createDataFrame(
            [], "RiskBin int, PnLBin int, ScenarioCount bigint, MeanPnL double")
    ylo, yhi = xb["ylo"], xb["yhi"]
    if ylo == yhi:
        ylo, yhi = ylo - 0.5, yhi + 0.5
    return rows.groupBy(bin_of(F.col("_x"), xb["lo"], xb["hi"], bins).alias("RiskBin"),
                        bin_of(F.col("_y"), ylo, yhi, bins).alias("PnLBin")).agg(
        F.count(F.lit(1)).alias("ScenarioCount"), F.avg("_y").alias("MeanPnL"))


def invalid_value_counts(df: DataFrame, columns) -> DataFrame:
    """Per column, rows whose value is null (or NaN for numbers); counts > 0 only."""
    def bad(c):
        dtype = df.schema[c].dataType
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            return is_missing_number(F.col(c))
        return F.col(c).isNull()
    row = df.agg(*[F.count_if(bad(c)).alias(c) for c in columns])
    entries = F.array(*[F.struct(F.lit(c).alias("ColumnName"),
                                 F.col(c).cast("long").alias("InvalidValues"))
                        for c in columns])
    return row.select(F.inline(entries)).filter(F.col("InvalidValues") > 0)


def component_reconciliation(scenarios: DataFrame, total: str = "PortfolioPnL",
                             parts=("EURUSD_PnL", "USDJPY_PnL", "GBPUSD_PnL"),
                             tolerance: float = 0.01) -> DataFrame:
    """Largest gap between the total and the sum of its parts; never fails."""
    rows = usable(scenarios, total, *parts)
    summed = F.col(parts[0])
    for p in parts[1:]:
        summed = summed + F.col(p)
    gap = F.abs(F.col(total) - summed)
    agg = rows.agg(F.max(gap).alias("MaxGap_USD"), F.count(F.lit(1)).alias("RowsChecked"),
                   F.count_if(gap > tolerance).alias("RowsOverTolerance"))
    return agg.withColumn("Status", F.when(F.coalesce(F.col("MaxGap_USD"), F.lit(0.0))
                                           <= tolerance, F.lit("PASSED"))
                          .otherwise(F.lit("WARNING")))


def factor_bucket_risk(scenarios: DataFrame, factors=("ParallelShift", "VolShock", "CorrShock"),
                       pnl: str = "PortfolioPnL", bins: int = 10, tail: float = 0.05
                       ) -> DataFrame:
    """VaR and CVaR of PnL inside equal-width buckets of each stress factor.

    Shows where along each factor the tail losses concentrate. Each factor
    is cut like a histogram (its own bounds, widened when flat); one row per
    non-empty (RiskFactor, Bin) with the bucket edges, scenario count, mean
    PnL and the tail measures of the PnL inside the bucket.
    """
    long = scenarios.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("RiskFactor"), F.col(f).cast("double").alias("_x"),
                 F.col(pnl).cast("double").alias("_v")) for f in factors])).alias("_e")
    ).select("_e.RiskFactor", "_e._x", "_e._v")
    long = long.filter(~is_missing_number(F.col("_x")) & ~is_missing_number(F.col("_v")))
    found = long.groupBy("RiskFactor").agg(F.min("_x").alias("lo"),
                                           F.max("_x").alias("hi")).collect()
    if not found:
        return scenarios.sparkSession.createDataFrame(
            [], "RiskFactor string, Bin int, BinStart double, BinEnd double, "
                "Scenarios bigint, MeanPnL double, VaR95 double, CVaR95 double")
    edges = {}
    for r in found:
        lo, hi = r["lo"], r["hi"]
        edges[r["RiskFactor"]] = (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)
    bin_col = None
    for f, (lo, hi) in edges.items():
        b = bin_of(F.col("_x"), lo, hi, bins)
        bin_col = F.when(F.col("RiskFactor") == f, b) if bin_col is None else \
            bin_col.when(F.col("RiskFactor") == f, b)
    binned = long.withColumn("Bin", bin_col).select("RiskFactor", "Bin", "_v")
    keys = ("RiskFactor", "Bin")
    thresholds = exact_percentiles(binned, "_v", [tail], by=keys)
    measured = _tail_measures(binned, thresholds, list(keys))
    means = binned.groupBy(*keys).agg(F.avg("_v").alias("MeanPnL"))
    lo_of = F.create_map(*[x for f, (lo, _) in edges.items() for x in (F.lit(f), F.lit(lo))])
    hi_of = F.create_map(*[x for f, (_, hi) in edges.items() for x in (F.lit(f), F.lit(hi))])
    lo_c, hi_c = lo_of[F.col("RiskFactor")], hi_of[F.col("RiskFactor")]
    # Both sides hold one row per (factor, bucket): at most factors x bins rows.
    return measured.join(F.broadcast(means), list(keys)).select(
        "RiskFactor", "Bin", bin_start(F.col("Bin"), lo_c, hi_c, bins).alias("BinStart"),
        bin_end(F.col("Bin"), lo_c, hi_c, bins).alias("BinEnd"), "Scenarios", "MeanPnL",
        F.col("VaR").alias("VaR95"), F.col("CVaR").alias("CVaR95"))
