"""Daily price bars, and the value, risk and exposure of open trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.cleaning import clean_label, is_positive, nan_to_null
from tradelens.operators.market import latest_by_key
from tradelens.operators.normalize import (
    SUPPORTED_PAIRS,
    broken_rules,
    clean_labels,
    parse_times,
    restate_in_usd,
)

# Rules that an open trade must pass to be valued, in the order they are checked.
OPEN_TRADE_RULES = ["pair", "direction", "entry_price", "position_size"]


def classify_bars(bars: DataFrame, pairs=SUPPORTED_PAIRS) -> DataFrame:
    """Deliveries with ``Pair``, the cleaned name, and ``Rule``: null when usable."""
    unpriced = ~F.lit(True)
    for name in ("Open", "High", "Low", "Close"):
        unpriced = unpriced | ~is_positive(F.col(name))
    df = bars.withColumn("Pair", clean_label(F.col("PairName")))
    return df.withColumn("Rule", F.when(~F.coalesce(F.col("Pair").isin(list(pairs)), F.lit(False)), "pair")
                         .when(F.col("DateTime").isNull(), "time").when(unpriced, "price"))


def usable_bars(classified: DataFrame) -> DataFrame:
    """The latest usable delivery of each pair and bar time."""
    latest = Window.partitionBy("Pair", "DateTime").orderBy(F.col("ReceivedAt").desc(), "PairName")
    return classified.where("Rule is null").withColumn("_n", F.row_number().over(latest)).where("_n = 1").drop("_n")


def daily_price_bars(classified: DataFrame) -> DataFrame:
    """One bar per pair and date from the latest usable delivery of each bar time."""
    return usable_bars(classified).groupBy(F.col("Pair").alias("PairName"), F.to_date("DateTime").alias("BarDate")).agg(
        F.min_by("Open", "DateTime").alias("Open"), F.max("High").alias("High"), F.min("Low").alias("Low"),
        F.max_by("Close", "DateTime").alias("Close"),
        F.coalesce(F.sum(nan_to_null(F.col("Volume"))), F.lit(0.0)).alias("Volume"),
        F.count(F.lit(1)).alias("Bars"))


def open_trades(trade_log: DataFrame) -> DataFrame:
    """Trades whose latest line is open, with the first ``Rule`` that each breaks (null if none)."""
    current = latest_by_key(trade_log, ["TradeID"], "RecordedAt").where("IsOpen")
    df = clean_labels(current)
    broken = broken_rules(df)
    return df.withColumn("Rule", F.coalesce(*[F.when(broken[r], F.lit(r)) for r in OPEN_TRADE_RULES]))


def value_open_trades(trades: DataFrame, daily: DataFrame) -> DataFrame:
    """Unrealized profit and exposure in USD at the close of each pair's latest day.

    Trades of a pair without a bar have no mark and no money.
    """
    marks = daily.groupBy("PairName").agg(F.max("BarDate").alias("MarkDate"),
                                          F.max_by("Close", "BarDate").alias("MarkPrice"))
    # A row for each supported pair at most.
    marked = trades.where("Rule is null").join(F.broadcast(marks), "PairName", "left")
    valued = restate_in_usd(marked.withColumn("ExitPrice", F.col("MarkPrice")))
    size = F.when(F.col("PairName").endswith("/USD"), F.col("PositionSize") * F.col("MarkPrice")).when(
        F.col("MarkPrice").isNotNull(), F.col("PositionSize"))
    return valued.select(
        "TradeID", "AccountID", "PairName", "Direction", "PositionSize", "EntryPrice", "MarkDate",
        "MarkPrice", F.col("GrossPnL_USD").alias("UnrealizedPnL_USD"),
        F.when(F.col("Direction") == "SHORT", -size).otherwise(size).alias("Exposure_USD"))


def percentile(values: Column, p: float) -> Column:
    """The linearly interpolated percentile of a sorted array."""
    at = (F.size(values) - 1) * F.lit(p)
    low = F.floor(at).cast("int")
    a, b = F.get(values, low), F.get(values, F.ceil(at).cast("int"))
    return a + (b - a) * (at - low)


def _past_moves(held: DataFrame, daily: DataFrame) -> DataFrame:
    """Each held pair's return ``_r`` on the days on which all of them have one."""
    move = F.col("Close") / F.lag("Close").over(Window.partitionBy("PairName").orderBy("BarDate")) - 1
    # A row for each supported pair at most, and one for each day with a bar.
    pairs = [r[0] for r in held.select("PairName").distinct().collect()]
    moves = daily.where(F.col("PairName").isin(pairs)).withColumn("_r", move).where("_r is not null")
    days = moves.groupBy("BarDate").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == len(pairs))
    return moves.join(days, "BarDate")


def _price_factor() -> Column:
    """What a trade's profit is multiplied by under any move of its pair's price."""
    size = F.when(F.col("Direction") == "SHORT", -F.col("PositionSize")).otherwise(F.col("PositionSize"))
    return size * F.when(F.col("PairName").endswith("/USD"), F.col("MarkPrice")).otherwise(
        F.col("EntryPrice") / F.col("MarkPrice"))


def price_effect(growth: Column, pair: Column | None = None) -> Column:
    """The other part of a trade's profit when its pair's price is multiplied by ``growth``."""
    pair = F.col("PairName") if pair is None else pair
    return F.when(pair.endswith("/USD"), growth - 1).otherwise(1 - 1 / growth)


def scenario_simulation(valued: DataFrame, daily: DataFrame, scenarios: int = 100_000, days: int = 10,
                        seed: int = 0) -> DataFrame:
    """Profit of the open trades after some days whose moves are drawn from the past.

    Each scenario draws past days, the same ones for all pairs. Draws are hashes of the seed, so
    the same seed gives the same scenarios wherever they are worked out.
    """
    spark = valued.sparkSession
    held = valued.where("MarkPrice is not null")
    # One number for each supported pair.
    factors = dict(held.groupBy("PairName").agg(F.sum(_price_factor())).collect())
    moves = _past_moves(held, daily).groupBy("BarDate").pivot("PairName", SUPPORTED_PAIRS).agg(F.first(1 + F.col("_r")))
    numbered = moves.withColumn("_day", F.row_number().over(Window.orderBy("BarDate")) - 1)
    n_days = numbered.count()
    drawn = (spark.range(1, scenarios + 1 if n_days else 1).withColumnRenamed("id", "ScenarioID")
             .withColumn("_draw", F.explode(F.sequence(F.lit(1), F.lit(days))))
             .withColumn("_day", F.pmod(F.xxhash64(F.lit(seed), "ScenarioID", "_draw"), F.lit(max(n_days, 1)))))
    growth = drawn.join(numbered, "_day").groupBy("ScenarioID").agg(
        *[F.product(F.coalesce(f"`{p}`", F.lit(1.0))).alias(p) for p in SUPPORTED_PAIRS])
    books = {p: p.replace("/", "") + "_PnL" for p in SUPPORTED_PAIRS}
    profits = growth.select("ScenarioID", *[
        (F.lit(factors.get(p, 0.0)) * price_effect(F.col(f"`{p}`"), F.lit(p))).alias(name) for p, name in books.items()])
    return profits.withColumn("PortfolioPnL", sum((F.col(name) for name in books.values()), F.lit(0.0)))


def open_book_var(valued: DataFrame, daily: DataFrame, tails=(0.05, 0.01)) -> DataFrame:
    """Value at risk of the open trades, revalued under every past day's market move.

    A trade's profit under a move is a factor of its own times a number that depends on its pair
    and the day only. So trades are added up by account and pair first, and each account then has
    one profit for each day, in an array. Accounts may be as many as they like.
    """
    held = valued.where("MarkPrice is not null")
    by_pair = _past_moves(held, daily).groupBy("PairName").agg(F.array_sort(F.collect_list(
        F.struct("BarDate", price_effect(1 + F.col("_r")).alias("e")))).alias("_days"))
    factor = _price_factor()
    accounts = held.groupBy("AccountID", "PairName").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("UnrealizedPnL_USD").alias("_pnl"), F.sum(factor).alias("_f"))
    book = accounts.groupBy("PairName").agg(F.sum("_n").alias("_n"), F.sum("_pnl").alias("_pnl"), F.sum("_f").alias("_f"))
    parts = accounts.where("AccountID is not null").withColumn("Scope", F.lit("Account")).unionByName(
        book.withColumn("Scope", F.lit("Book")), allowMissingColumns=True)
    profits = F.transform(F.coalesce("_days", F.array().cast("array<struct<BarDate:date,e:double>>")),
                          lambda d: F.col("_f") * d.e)
    # The portfolio's profit on each day is the sum over its pairs.
    total = F.reduce(F.slice("_all", 2, len(SUPPORTED_PAIRS)), F.get("_all", F.lit(0)),
                     lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    out = (parts.join(F.broadcast(by_pair), "PairName", "left").withColumn("_profits", profits)
           .groupBy("Scope", "AccountID").agg(
               F.sum("_n").alias("OpenTrades"), F.sum("_pnl").alias("UnrealizedPnL_USD"),
               F.collect_list("_profits").alias("_all"))
           .withColumn("_v", F.array_sort(total))
           .withColumn("ScenarioDays", F.size("_v").cast("long")))
    for p in tails:
        level = round(100 - 100 * p)
        worst = F.filter("_v", lambda v: v <= F.col("_q"))
        mean = F.reduce(worst, F.lit(0.0), lambda a, v: a + v) / F.nullif(F.size(worst), F.lit(0))
        out = out.withColumn("_q", percentile(F.col("_v"), p)).withColumns({
            f"VaR{level}": F.when(F.col("_q").isNotNull(), F.greatest(F.lit(0.0), -F.col("_q"))),
            f"CVaR{level}": F.when(F.col("_q").isNotNull(), F.greatest(F.lit(0.0), -mean))})
    return out.drop("_all", "_v", "_q")


def held_trades(trade_log: DataFrame) -> DataFrame:
    """Direction, size, entry price and value, and first and last day of every trade that was held.

    Only a trade's latest line counts. A trade without an exit is held until the last day on
    which anything was recorded if it is open.
    """
    latest = clean_labels(latest_by_key(trade_log, ["TradeID"], "RecordedAt"))
    broken = broken_rules(latest)
    for rule in ("pair", "direction", "entry_time", "exit_time", "entry_price", "position_size"):
        latest = latest.where(~broken[rule])
    today = trade_log.agg(F.to_date(F.max("RecordedAt"))).first()[0]
    value = F.when(F.col("PairName").endswith("/USD"), F.col("PositionSize") * F.col("EntryPrice")).otherwise(
        F.col("PositionSize"))
    timed = parse_times(latest)
    last = F.coalesce(F.to_date("ExitDateTime"), F.when(F.col("IsOpen"), F.lit(today).cast("date")))
    return timed.select("PairName", "Direction", "PositionSize", "EntryPrice", value.alias("Value_USD"),
                        F.to_date("EntryDateTime").alias("FirstDay"), last.alias("LastDay")).where("FirstDay <= LastDay")


def daily_exposure(held: DataFrame) -> DataFrame:
    """Trades held on each day by pair, and their entry value in USD on either side.

    Trades add to the day they begin and subtract from the day after they end; a running sum over
    the days of a pair gives what was held. Long trades cost no more than short ones. Money is
    added up as decimals, so that what was added is subtracted exactly.
    """
    change = F.array(F.struct(F.col("FirstDay").alias("HoldDate"), F.lit(1).alias("n")),
                     F.struct(F.date_add("LastDay", 1).alias("HoldDate"), F.lit(-1).alias("n")))
    money = F.col("Value_USD").cast("decimal(28,8)") * F.col("_e.n")
    changes = held.withColumn("_e", F.explode(change)).groupBy("PairName", F.col("_e.HoldDate").alias("HoldDate")).agg(
        F.sum("_e.n").alias("n"), *[F.coalesce(F.sum(F.when(F.col("Direction") == d, money)), F.lit(0)).alias(d)
                                    for d in ("LONG", "SHORT")])
    days = Window.partitionBy("PairName").orderBy("HoldDate")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = changes.select(
        "PairName", "HoldDate", F.lead("HoldDate").over(days).alias("_next"),
        *[F.sum(c).over(so_far).alias(c) for c in ("n", "LONG", "SHORT")]).where("n > 0")
    # Days on which nothing changed are like the day before.
    return spans.select(
        F.explode(F.sequence("HoldDate", F.date_sub("_next", 1))).alias("HoldDate"), "PairName",
        F.col("n").alias("HeldTrades"), F.col("LONG").cast("double").alias("Long_USD"),
        F.col("SHORT").cast("double").alias("Short_USD"))
