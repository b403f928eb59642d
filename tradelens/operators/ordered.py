"""Order-dependent scans: trade numbering, equity curves and drawdowns.

A running sum over all trades in exit order is a prefix scan. One window over
everything would run in a single task, so the order is cut into fixed slots:
the minute of the exit, or a block of trade ids where there is no exit. A
trade's slot depends only on the trade, whatever the size of the table.

1. within each (group, slot) a window gives the row number, the running sum
   and the running maximum of that sum (one shuffle);
2. each slot is reduced to its row count, total and extremes; windows carry
   these over the slots of a day and then over the days;
3. the carried values are joined back to the trades. Drawdowns alone don't
   need that: they follow from the slots' extremes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.cleaning import whole_second
from tradelens.session import cut_lineage

# Trade ids of a slot, and of a "day", for trades without an exit time.
IDS_PER_SLOT = 1 << 10
IDS_PER_DAY = 1 << 22


def exit_second(col: Column) -> Column:
    """Exit time cut to the whole second (sub-second digits dropped)."""
    return whole_second(col)


def exit_order(df: DataFrame) -> list[str]:
    """Exit order: whole-second exit time (nulls last), TradeID, RecordedAt."""
    return [c for c in ("ExitSecond", "TradeID", "RecordedAt") if c in df.columns]


def with_exit_second(df: DataFrame) -> DataFrame:
    return df.withColumn("ExitSecond", exit_second(F.col("ExitDateTime")))


SLOT = ["_late", "_day", "_slot"]


def with_slots(df: DataFrame, order: list[str]) -> DataFrame:
    """Add the slot of each row: a fixed function of its first order columns."""
    time = F.col(order[0])
    rank = F.coalesce(F.col(order[1]).cast("long"), F.lit((1 << 63) - 1)) if len(order) > 1 else F.lit(0)
    return df.withColumns({
        "_late": time.isNull(),
        "_day": F.coalesce(F.datediff(time, F.lit("1970-01-01").cast("date")).cast("long"),
                           F.floor(rank / IDS_PER_DAY)),
        "_slot": F.coalesce((F.hour(time) * 60 + F.minute(time)).cast("long"),
                            F.floor(rank / IDS_PER_SLOT))})


def _scan_slots(df: DataFrame, value: str, order: list[str], pb: list[str]) -> DataFrame:
    """Row number ``_rn``, running sum ``_s`` and its maximum ``_m`` within each slot."""
    sort = [F.col(c).asc_nulls_last() for c in order]
    slots = Window.partitionBy(*pb, *SLOT).orderBy(*sort)
    frame = slots.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (with_slots(df, order)
            .withColumns({"_rn": F.row_number().over(slots).cast("long"),
                          "_s": F.sum(value).over(frame)})
            .withColumn("_m", F.max("_s").over(frame)))


def _slot_totals(local: DataFrame, pb: list[str]) -> DataFrame:
    """Per slot: its rows, money, extremes of the running sum and largest fall ``_fall``."""
    return local.groupBy(*pb, *SLOT).agg(
        F.count(F.lit(1)).alias("_c"), F.coalesce(F.max_by("_s", "_rn"), F.lit(0.0)).alias("_t"),
        F.max("_s").alias("_high"), F.min("_s").alias("_low"), F.max(F.col("_m") - F.col("_s")).alias("_fall"))


def _carried(slots: DataFrame, pb: list[str]) -> DataFrame:
    """Per slot: rows ``_rows``, money ``_off`` and peak ``_pin`` of everything before it."""

    def before(keys: list[str], by: list[str]):
        return (Window.partitionBy(*keys).orderBy(*by)
                .rowsBetween(Window.unboundedPreceding, -1))

    def carry(table: DataFrame, window, prefix: str) -> DataFrame:
        return table.withColumns({
            f"{prefix}rows": F.coalesce(F.sum("_c").over(window), F.lit(0)).cast("long"),
            f"{prefix}off": F.coalesce(F.sum("_t").over(window), F.lit(0.0)),
        }).withColumn(f"{prefix}pin", F.max(F.col(f"{prefix}off") + F.col("_high")).over(window))

    within = carry(slots, before([*pb, "_late", "_day"], ["_slot"]), "_s_")
    days = within.groupBy(*pb, "_late", "_day").agg(
        F.sum("_c").alias("_c"), F.sum("_t").alias("_t"),
        F.max(F.col("_s_off") + F.col("_high")).alias("_high"))
    days = carry(days, before(pb, ["_late", "_day"]), "_d_").drop("_c", "_t", "_high")
    return within.join(days, [*pb, "_late", "_day"]).select(
        *pb, *SLOT, "_low", "_fall", (F.col("_d_rows") + F.col("_s_rows")).alias("_rows"),
        (F.col("_d_off") + F.col("_s_off")).alias("_off"),
        F.greatest(F.lit(0.0), F.col("_d_pin"), F.col("_d_off") + F.col("_s_pin")).alias("_pin"))


def prefix_scan(df: DataFrame, value: str, order: list[str],
                partition_by: tuple = ()) -> DataFrame:
    """Running row number, sum and peak of ``value`` per group.

    ``order`` names the order columns, ascending with nulls last: a naive
    time first, then a number. Adds ``_seq`` (1-based position within the
    group), ``_cum`` (running sum) and ``_peak`` (largest of 0 and every
    running sum so far).
    """
    pb = list(partition_by)
    # The rows are used twice, so they are worked out once and kept.
    local = cut_lineage(_scan_slots(df, value, order, pb))
    joined = local.join(_carried(_slot_totals(local, pb), pb).drop("_low", "_fall"), [*pb, *SLOT])
    return joined.withColumns({
        "_seq": F.col("_rows") + F.col("_rn"),
        "_cum": F.col("_off") + F.col("_s"),
        "_peak": F.greatest(F.col("_pin"), F.col("_off") + F.col("_m"), F.lit(0.0)),
    }).drop(*SLOT, "_rn", "_s", "_m", "_rows", "_off", "_pin")


def deepest_fall(df: DataFrame, value: str, order: list[str], partition_by: tuple = ()) -> DataFrame:
    """Per group, the largest fall of the running sum below its peak (0 if none).

    Columns: the group's and MaxDrawdown_USD. No row is joined back.
    """
    pb = list(partition_by)
    fall = F.greatest(F.col("_fall"), F.col("_pin") - (F.col("_off") + F.col("_low")))
    slots = cut_lineage(_slot_totals(_scan_slots(df, value, order, pb), pb))
    return _carried(slots, pb).groupBy(*pb).agg(
        F.greatest(F.lit(0.0), F.coalesce(F.max(fall), F.lit(0.0))).alias("MaxDrawdown_USD"))


def trade_sequence(norm: DataFrame) -> DataFrame:
    """Number the trades 1..n in exit order.

    Columns: TradeNumber, TradeID, ExitSecond, NetPnL_USD.
    """
    df = with_exit_second(norm)
    keep = [c for c in ("TradeID", "ExitSecond", "RecordedAt", "NetPnL_USD") if c in df.columns]
    df = df.select(*keep)
    seq = prefix_scan(df, "NetPnL_USD", exit_order(df), ())
    return seq.select(F.col("_seq").alias("TradeNumber"), "TradeID", "ExitSecond",
                      "NetPnL_USD")


def _curve_columns(seq: DataFrame, keys: list[str]) -> DataFrame:
    return seq.select(*keys, F.col("_seq").alias("TradeNumber"),
                      F.col("_cum").alias("CumulativeNetPnL_USD"),
                      F.col("_peak").alias("RunningPeak_USD"),
                      (F.col("_cum") - F.col("_peak")).alias("Drawdown_USD"))


def equity_curve(norm: DataFrame) -> DataFrame:
    """Cumulative net PnL, running peak and drawdown after each trade.

    Trades are in exit order; the peak starts at 0, so a first losing trade
    is already a drawdown. A zero row comes first: n trades give n + 1 rows.
    """
    df = with_exit_second(norm)
    keep = [c for c in ("TradeID", "ExitSecond", "RecordedAt", "NetPnL_USD") if c in df.columns]
    df = df.select(*keep)
    curve = _curve_columns(prefix_scan(df, "NetPnL_USD", exit_order(df), ()), [])
    origin = curve.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("TradeNumber"),
        F.lit(0.0).alias("CumulativeNetPnL_USD"),
        F.lit(0.0).alias("RunningPeak_USD"),
        F.lit(0.0).alias("Drawdown_USD"))
    return origin.unionByName(curve)


def max_drawdown(curve: DataFrame, by: tuple = ()) -> DataFrame:
    """Absolute value of the lowest drawdown (0 when equity never falls)."""
    agg = F.coalesce(F.abs(F.min("Drawdown_USD")), F.lit(0.0)) + F.lit(0.0)
    if by:
        return curve.groupBy(*by).agg(agg.alias("MaxDrawdown_USD"))
    return curve.agg(agg.alias("MaxDrawdown_USD"))


def _group_columns(norm: DataFrame, key: str) -> DataFrame:
    df = with_exit_second(norm.filter(F.col(key).isNotNull()))
    keep = [c for c in (key, "TradeID", "ExitSecond", "RecordedAt", "NetPnL_USD")
            if c in df.columns]
    return df.select(*dict.fromkeys(keep))


def group_equity_curves(norm: DataFrame, key: str) -> DataFrame:
    """Equity curve of every group (account, pair, strategy), with a zero row 0.

    Groups of any size are handled: a busy group is cut into slots and
    stitched back with carried offsets. The zero row is emitted
    next to each group's first trade, so no extra pass is needed.
    """
    df = _group_columns(norm, key)
    curve = _curve_columns(prefix_scan(df, "NetPnL_USD", exit_order(df), (key,)), [key])
    cols = [key, "TradeNumber", "CumulativeNetPnL_USD", "RunningPeak_USD", "Drawdown_USD"]
    row = F.struct(*[F.col(c) for c in cols])
    origin = F.struct(F.col(key), F.lit(0).cast("long").alias("TradeNumber"),
                      F.lit(0.0).alias("CumulativeNetPnL_USD"),
                      F.lit(0.0).alias("RunningPeak_USD"), F.lit(0.0).alias("Drawdown_USD"))
    rows = F.when(F.col("TradeNumber") == 1, F.array(origin, row)).otherwise(F.array(row))
    return curve.select(F.inline(rows))


def group_max_drawdown(norm: DataFrame, key: str) -> DataFrame:
    """Per group, the largest fall below the running peak (0 if none)."""
    df = _group_columns(norm, key)
    return deepest_fall(df, "NetPnL_USD", exit_order(df), (key,))


def account_equity_curves(norm: DataFrame) -> DataFrame:
    """Equity curve of every trading account."""
    return group_equity_curves(norm, "AccountID")


def account_max_drawdown(norm: DataFrame) -> DataFrame:
    return group_max_drawdown(norm, "AccountID")


def daily_net_pnl(norm: DataFrame) -> DataFrame:
    """Net PnL per exit date with running total and drawdown from the peak.

    Trades are first reduced to one row per date, so the ordered window
    runs over at most one row per calendar day of the data.
    """
    daily = (norm.filter(F.col("ExitDateTime").isNotNull())
             .groupBy(F.to_date("ExitDateTime").alias("ExitDate"))
             .agg(F.count(F.lit(1)).alias("Trades"), F.sum("NetPnL_USD").alias("NetPnL_USD")))
    w = Window.orderBy("ExitDate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = daily.withColumn("CumulativeNetPnL_USD", F.sum("NetPnL_USD").over(w))
    peak = F.greatest(F.lit(0.0), F.max("CumulativeNetPnL_USD").over(w))
    return daily.withColumn("Drawdown_USD", F.col("CumulativeNetPnL_USD") - peak)


def monthly_performance(norm: DataFrame) -> DataFrame:
    """Month-by-month trades, wins, win rate, net PnL and running total."""
    monthly = (norm.filter(F.col("ExitDateTime").isNotNull())
               .groupBy(F.date_format("ExitDateTime", "yyyy-MM").alias("Month"))
               .agg(F.count(F.lit(1)).alias("Trades"),
                    F.count_if(F.col("NetPnL_USD") > 0).alias("WinningTrades"),
                    F.sum("NetPnL_USD").alias("NetPnL_USD")))
    w = Window.orderBy("Month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "Month", "Trades", "WinningTrades",
        (F.lit(100.0) * F.col("WinningTrades") / F.col("Trades")).alias("WinRate_Pct"),
        "NetPnL_USD",
        F.sum("NetPnL_USD").over(w).alias("CumulativeNetPnL_USD"))
