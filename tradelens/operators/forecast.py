"""Forecasts of the next daily close, learned from each currency pair's own history."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The price changes that a forecast looks at reach back this many daily bars.
LOOKBACKS = (1, 2, 5, 10, 20)
# Keeps weights small where the history is short, as a share of the changes' mean square.
RIDGE = 0.01


def _learned_weights(history: DataFrame, names: list[str]) -> DataFrame:
    """Weights of a pair's past changes for its next one, by ridge regression.

    Spark adds up the products of the columns; what reaches the driver is a row of sums for each
    pair. ``_most`` is the largest change learned from.
    """
    products = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in [*names[i:], "_next"]]
    sums = history.where("_next is not null").groupBy("PairName").agg(F.max(F.abs("_next")), *products).collect()
    learned = []
    for pair, most, *values in sums:
        n, values = len(names), iter(values)
        squares, target = np.zeros((n, n)), np.zeros(n)
        for i in range(n):
            for j in range(i, n):
                squares[i, j] = squares[j, i] = next(values)
            target[i] = next(values)
        penalty = RIDGE * np.trace(squares) / n
        weights = np.linalg.solve(squares + penalty * np.eye(n), target) if penalty else target
        learned.append((pair, most, weights.tolist()))
    return history.sparkSession.createDataFrame(learned, "PairName string, _most double, _weights array<double>")


def price_forecast(daily: DataFrame, test_share: int = 5) -> DataFrame:
    """Forecasts for the latest days, beside the closes that followed.

    The last one in ``test_share`` of all dates is forecast; only bars before them are learned
    from. A forecast uses bars up to its own day, and moves the price by no more than the largest
    daily change learned. A pair without earlier bars is forecast not to change.
    """
    dates = daily.select("BarDate").distinct()
    # A row for each calendar day with a bar.
    numbered = dates.select("BarDate", F.row_number().over(Window.orderBy(F.desc("BarDate"))).alias("_n"))
    first = numbered.where(F.col("_n") <= dates.count() // test_share).agg(F.min("BarDate")).first()[0]
    first = F.lit(first).cast("date")
    order = Window.partitionBy("PairName").orderBy("BarDate")
    names = [f"_change{n}" for n in LOOKBACKS]
    change = {name: F.coalesce(F.log(F.col("Close") / F.lag("Close", n).over(order)), F.lit(0.0))
              for name, n in zip(names, LOOKBACKS)}
    bars = daily.select("PairName", "BarDate", "Close").withColumns({
        **change, "NextDate": F.lead("BarDate").over(order), "NextClose": F.lead("Close").over(order)})
    history = bars.where(F.col("NextDate") < first).withColumn("_next", F.log(F.col("NextClose") / F.col("Close")))
    weights = _learned_weights(history, names)
    expected = sum((F.col(name) * F.col("_weights")[i] for i, name in enumerate(names)), F.lit(0.0))
    bounded = F.coalesce(F.greatest(-F.col("_most"), F.least(F.col("_most"), expected)), F.lit(0.0))
    # The weights are a row for each pair.
    return bars.where(F.col("BarDate") >= first).join(F.broadcast(weights), "PairName", "left").select(
        "PairName", F.col("BarDate").alias("AsOfDate"), "Close", "NextDate", "NextClose",
        (F.col("Close") * F.exp(bounded)).alias("PredictedClose"))
