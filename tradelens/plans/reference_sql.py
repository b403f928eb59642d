"""Reference SQL for the named queries, in DuckDB's dialect.

Each constant states what one query returns, over views named after the
source tables (``trade_log``, ``price_bars``, ``mc_scenarios``,
``session_hours``). They are written independently of the Spark operators
and serve as test oracles: the tests run both and compare the rows.
Queries whose result is not a fixed function of the tables (streams with a
watermark, approximate percentiles, run logs) have no entry.
"""

from __future__ import annotations

import re

# White space stripped from labels and date texts: Unicode separators plus
# tab, line feed, vertical tab, form feed, carriage return, 0x1C-0x1F, 0x85.
_WS = r"[\p{Z}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]"
_EDGES = rf"^{_WS}+|{_WS}+$"
_DATE = r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?"


def _ts(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '{_DATE}') THEN "
            f"TRY_CAST(regexp_replace({text}, '(\\.\\d{{6}})\\d+$', '\\1') AS TIMESTAMP) END")


CLASSIFIED_TRADES_SQL = f"""
WITH c AS (
  SELECT TradeID, AccountID,
         upper(regexp_replace(PairName, '{_EDGES}', '', 'g')) AS PairName,
         StrategyName, SignalType,
         upper(regexp_replace(Direction, '{_EDGES}', '', 'g')) AS Direction,
         EntryPrice, ExitPrice,
         EntryDateTime AS EntryText, ExitDateTime AS ExitText,
         PositionSize, PnL, PnL_Pips, HoldingDays, Commission, IsOpen, RecordedAt
  FROM trade_log),
p AS (
  SELECT *, {_ts('EntryText')} AS EntryTs, {_ts('ExitText')} AS ExitTs FROM c)
SELECT *,
  CASE
    WHEN PairName IS NULL OR PairName NOT IN ('EUR/USD','GBP/USD','AUD/USD','USD/JPY','USD/INR')
      THEN 'pair'
    WHEN Direction IS NULL OR Direction NOT IN ('LONG','SHORT') THEN 'direction'
    WHEN regexp_replace(EntryText, '{_EDGES}', '', 'g') <> '' AND EntryTs IS NULL
      THEN 'entry_time'
    WHEN regexp_replace(ExitText, '{_EDGES}', '', 'g') <> '' AND ExitTs IS NULL THEN 'exit_time'
    WHEN NOT coalesce(EntryPrice > 0 AND NOT isnan(EntryPrice), false) THEN 'entry_price'
    WHEN NOT coalesce(ExitPrice > 0 AND NOT isnan(ExitPrice), false) THEN 'exit_price'
    WHEN NOT coalesce(PositionSize > 0 AND NOT isnan(PositionSize), false) THEN 'position_size'
    WHEN Commission IS NULL OR isnan(Commission) THEN 'commission'
  END AS Rule
FROM p
"""

VALID_TRADES_SQL = f"""
WITH r AS ({CLASSIFIED_TRADES_SQL}),
m AS (
  SELECT *,
    CASE WHEN Direction = 'LONG' THEN ExitPrice - EntryPrice ELSE EntryPrice - ExitPrice END
      AS mv,
    CASE WHEN PairName = 'USD/JPY' THEN 0.01::DOUBLE ELSE 0.0001::DOUBLE END AS pip,
    CASE WHEN suffix(PairName, '/USD') THEN 1.0::DOUBLE ELSE ExitPrice END AS dv
  FROM r WHERE Rule IS NULL)
SELECT TradeID, AccountID, PairName, StrategyName, SignalType, Direction, EntryPrice, ExitPrice,
  EntryTs AS EntryDateTime, ExitTs AS ExitDateTime, PositionSize, PnL, PnL_Pips, HoldingDays,
  Commission, IsOpen, RecordedAt, PnL AS OriginalPnL, PnL_Pips AS OriginalPnL_Pips,
  mv AS SignedPriceMove, pip AS PipSize, mv / pip AS CorrectedPnL_Pips,
  mv * PositionSize AS GrossPnL_QuoteCurrency, dv AS QuoteToUSD_Divisor,
  (mv * PositionSize) / dv AS GrossPnL_USD, Commission AS Commission_USD,
  (mv * PositionSize) / dv - Commission AS NetPnL_USD, 'USD' AS PnL_Unit
FROM m
"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT Rule, count(*)::BIGINT AS Lines
FROM ({CLASSIFIED_TRADES_SQL}) WHERE Rule IS NOT NULL GROUP BY Rule
"""

NORMALIZATION_TOTALS_SQL = f"""
SELECT count(*)::BIGINT AS Rows, (count(*) - count(DISTINCT TradeID))::BIGINT AS DuplicateTradeIDs,
  sum(OriginalPnL) AS OriginalPnL_Total, sum(GrossPnL_USD) AS GrossPnL_USD_Total,
  sum(Commission_USD) AS Commission_USD_Total, sum(NetPnL_USD) AS NetPnL_USD_Total
FROM ({VALID_TRADES_SQL})
"""

PAIR_AUDIT_SQL = f"""
WITH g AS (
  SELECT PairName, count(*)::BIGINT AS Trades, sum(GrossPnL_USD) AS GrossPnL_USD,
         sum(Commission_USD) AS Commission_USD, sum(NetPnL_USD) AS NetPnL_USD
  FROM ({VALID_TRADES_SQL}) GROUP BY PairName)
SELECT *, row_number() OVER (ORDER BY NetPnL_USD DESC, PairName)::INTEGER AS NetRank FROM g
"""


def group_measures_sql(keys: str, source: str, where: str = "") -> str:
    """Group measures per ``keys`` over the rows of ``source``."""
    n = "NetPnL_USD"
    cond = f"WHERE {where}" if where else ""
    return f"""
SELECT {keys}, count(*)::BIGINT AS TotalTrades,
  count_if({n} > 0)::BIGINT AS WinningTrades, count_if({n} < 0)::BIGINT AS LosingTrades,
  100.0 * count_if({n} > 0) / count(*) AS WinRate_Pct,
  sum(GrossPnL_USD) AS GrossPnL_USD, sum(Commission_USD) AS Commission_USD,
  sum({n}) AS NetPnL_USD, avg({n}) AS AverageTrade_USD, max({n}) AS BestTrade_USD,
  min({n}) AS WorstTrade_USD,
  CASE WHEN count_if({n} < 0) = 0 THEN 'Infinity'::DOUBLE
       ELSE coalesce(sum({n}) FILTER (WHERE {n} > 0), 0) / abs(sum({n}) FILTER (WHERE {n} < 0))
  END AS ProfitFactor
FROM ({source}) {cond} GROUP BY {keys}
"""


PAIR_PERFORMANCE_SQL = group_measures_sql("PairName", VALID_TRADES_SQL, "PairName IS NOT NULL")
STRATEGY_PERFORMANCE_SQL = group_measures_sql("StrategyName", VALID_TRADES_SQL,
                                              "StrategyName IS NOT NULL")
SIGNAL_PERFORMANCE_SQL = group_measures_sql(
    "StrategyName, SignalType", VALID_TRADES_SQL,
    "SignalType IN ('BUY','SELL','STRONG_BUY','STRONG_SELL') AND StrategyName IS NOT NULL")

TRADE_SEQUENCE_SQL = f"""
SELECT row_number() OVER (ORDER BY date_trunc('second', ExitDateTime) NULLS LAST, TradeID,
                          RecordedAt)::BIGINT AS TradeNumber,
       TradeID, date_trunc('second', ExitDateTime) AS ExitSecond, NetPnL_USD
FROM ({VALID_TRADES_SQL})
"""

EQUITY_CURVE_SQL = f"""
WITH s AS ({TRADE_SEQUENCE_SQL}),
c AS (SELECT TradeNumber, sum(NetPnL_USD) OVER (ORDER BY TradeNumber) AS cum FROM s),
k AS (SELECT TradeNumber, cum, greatest(0, max(cum) OVER (ORDER BY TradeNumber)) AS peak FROM c)
SELECT 0::BIGINT AS TradeNumber, 0.0::DOUBLE AS CumulativeNetPnL_USD,
       0.0::DOUBLE AS RunningPeak_USD, 0.0::DOUBLE AS Drawdown_USD
UNION ALL
SELECT TradeNumber, cum, peak, cum - peak FROM k
"""

MAX_DRAWDOWN_SQL = f"""
SELECT coalesce(abs(min(Drawdown_USD)), 0.0) AS MaxDrawdown_USD FROM ({EQUITY_CURVE_SQL})
"""

PERFORMANCE_SUMMARY_SQL = f"""
WITH v AS ({VALID_TRADES_SQL}),
b AS (
  SELECT count(*)::BIGINT AS TotalTrades,
    count_if(NetPnL_USD > 0)::BIGINT AS WinningTrades,
    count_if(NetPnL_USD < 0)::BIGINT AS LosingTrades,
    count_if(NetPnL_USD = 0)::BIGINT AS BreakevenTrades,
    CASE WHEN count(*) > 0 THEN 100.0 * count_if(NetPnL_USD > 0) / count(*) ELSE 0.0 END
      AS WinRate_Pct,
    coalesce(sum(GrossPnL_USD), 0) AS TotalGrossPnL_USD,
    coalesce(sum(Commission_USD), 0) AS TotalCommission_USD,
    coalesce(sum(NetPnL_USD), 0) AS TotalNetPnL_USD,
    avg(NetPnL_USD) AS AverageNetPnL_USD,
    quantile_cont(NetPnL_USD, 0.5) AS MedianNetPnL_USD,
    max(NetPnL_USD) AS BestTrade_USD, min(NetPnL_USD) AS WorstTrade_USD,
    coalesce(sum(NetPnL_USD) FILTER (WHERE NetPnL_USD > 0), 0) AS WinningPnL_USD,
    coalesce(abs(sum(NetPnL_USD) FILTER (WHERE NetPnL_USD < 0)), 0) AS LosingPnL_USD
  FROM v)
SELECT TotalTrades, WinningTrades, LosingTrades, BreakevenTrades, WinRate_Pct,
  TotalGrossPnL_USD, TotalCommission_USD, TotalNetPnL_USD, AverageNetPnL_USD, MedianNetPnL_USD,
  BestTrade_USD, WorstTrade_USD, WinningPnL_USD, LosingPnL_USD,
  CASE WHEN LosingTrades = 0 THEN 'Infinity'::DOUBLE ELSE WinningPnL_USD / LosingPnL_USD END
    AS ProfitFactor,
  (SELECT MaxDrawdown_USD FROM ({MAX_DRAWDOWN_SQL})) AS MaxDrawdown_USD
FROM b
"""

NET_PNL_HISTOGRAM_SQL = f"""
WITH v AS (SELECT NetPnL_USD AS x FROM ({VALID_TRADES_SQL})),
b0 AS (SELECT min(x) AS lo0, max(x) AS hi0, avg(x) AS mean FROM v),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi, mean FROM b0
      WHERE lo0 IS NOT NULL),
e AS (SELECT i AS Bin, lo + i * ((hi - lo) / 20) AS s,
             CASE WHEN i = 19 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 20) END AS t, mean
      FROM b, range(20) r(i))
SELECT Bin::INTEGER AS Bin, s AS BinStart, t AS BinEnd,
  (SELECT count(*) FROM v WHERE x >= s AND (x < t OR (Bin = 19 AND x <= t)))::BIGINT
    AS TradeCount,
  mean AS MeanNetPnL_USD
FROM e
"""

PNL_RANKING_SQL = f"""
WITH g AS (
  SELECT 'PairName' AS GroupType, PairName AS GroupName, NetPnL_USD
    FROM ({PAIR_PERFORMANCE_SQL})
  UNION ALL
  SELECT 'StrategyName', StrategyName, NetPnL_USD FROM ({STRATEGY_PERFORMANCE_SQL}))
SELECT GroupType, GroupName, NetPnL_USD,
  row_number() OVER (PARTITION BY GroupType ORDER BY NetPnL_USD, GroupName COLLATE "C")::INTEGER
    AS RankAscending,
  CASE WHEN NetPnL_USD >= 0 THEN 'Gain' ELSE 'Loss' END AS Outcome
FROM g
"""

TRADE_MIX_SQL = f"""
WITH v AS ({VALID_TRADES_SQL}),
d AS (
  SELECT 'SignalType' AS Dimension, SignalType AS Value, count(*) AS Trades FROM v
    WHERE SignalType IS NOT NULL GROUP BY SignalType
  UNION ALL
  SELECT 'StrategyName', StrategyName, count(*) FROM v
    WHERE StrategyName IS NOT NULL GROUP BY StrategyName)
SELECT Dimension, Value, Trades::BIGINT AS Trades,
  100.0 * Trades / sum(Trades) OVER (PARTITION BY Dimension) AS Share_Pct
FROM d
"""

PAIR_STRATEGY_ROLLUP_SQL = f"""
WITH v AS ({VALID_TRADES_SQL})
SELECT 'pair_strategy' AS Level, PairName, StrategyName, count(*)::BIGINT AS Trades,
       sum(NetPnL_USD) AS NetPnL_USD FROM v GROUP BY PairName, StrategyName
UNION ALL
SELECT 'pair', PairName, NULL, count(*)::BIGINT, sum(NetPnL_USD) FROM v GROUP BY PairName
UNION ALL
SELECT 'all', NULL, NULL, count(*)::BIGINT, sum(NetPnL_USD) FROM v
"""

MONTHLY_PERFORMANCE_SQL = f"""
WITH m AS (
  SELECT strftime(ExitDateTime, '%Y-%m') AS Month, count(*)::BIGINT AS Trades,
         count_if(NetPnL_USD > 0)::BIGINT AS WinningTrades, sum(NetPnL_USD) AS NetPnL_USD
  FROM ({VALID_TRADES_SQL}) WHERE ExitDateTime IS NOT NULL GROUP BY 1)
SELECT Month, Trades, WinningTrades, 100.0 * WinningTrades / Trades AS WinRate_Pct, NetPnL_USD,
  sum(NetPnL_USD) OVER (ORDER BY Month) AS CumulativeNetPnL_USD
FROM m
"""

DAILY_NET_PNL_SQL = f"""
WITH d AS (
  SELECT CAST(ExitDateTime AS DATE) AS ExitDate, count(*)::BIGINT AS Trades,
         sum(NetPnL_USD) AS NetPnL_USD
  FROM ({VALID_TRADES_SQL}) WHERE ExitDateTime IS NOT NULL GROUP BY 1),
c AS (SELECT *, sum(NetPnL_USD) OVER (ORDER BY ExitDate) AS CumulativeNetPnL_USD FROM d)
SELECT ExitDate, Trades, NetPnL_USD, CumulativeNetPnL_USD,
  CumulativeNetPnL_USD - greatest(0, max(CumulativeNetPnL_USD) OVER (ORDER BY ExitDate))
    AS Drawdown_USD
FROM c
"""

ACCOUNT_EQUITY_CURVES_SQL = f"""
WITH v AS (SELECT * FROM ({VALID_TRADES_SQL}) WHERE AccountID IS NOT NULL),
s AS (
  SELECT AccountID, NetPnL_USD,
    row_number() OVER (PARTITION BY AccountID ORDER BY date_trunc('second', ExitDateTime)
                       NULLS LAST, TradeID, RecordedAt) AS TradeNumber
  FROM v),
c AS (SELECT AccountID, TradeNumber,
             sum(NetPnL_USD) OVER (PARTITION BY AccountID ORDER BY TradeNumber) AS cum FROM s),
k AS (SELECT *, greatest(0, max(cum) OVER (PARTITION BY AccountID ORDER BY TradeNumber))
               AS peak FROM c)
SELECT AccountID, 0::BIGINT AS TradeNumber, 0.0::DOUBLE AS CumulativeNetPnL_USD,
       0.0::DOUBLE AS RunningPeak_USD, 0.0::DOUBLE AS Drawdown_USD
FROM (SELECT DISTINCT AccountID FROM v)
UNION ALL
SELECT AccountID, TradeNumber::BIGINT, cum, peak, cum - peak FROM k
"""

ACCOUNT_PERFORMANCE_SQL = f"""
WITH g AS ({group_measures_sql('AccountID', VALID_TRADES_SQL, 'AccountID IS NOT NULL')}),
d AS (SELECT AccountID, coalesce(abs(min(Drawdown_USD)), 0.0) AS MaxDrawdown_USD
      FROM ({ACCOUNT_EQUITY_CURVES_SQL}) GROUP BY AccountID)
SELECT g.*, d.MaxDrawdown_USD FROM g JOIN d USING (AccountID)
"""

ACCOUNT_DRAWDOWN_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY MaxDrawdown_USD DESC, AccountID)::INTEGER AS Rank,
  AccountID, MaxDrawdown_USD, NetPnL_USD, TotalTrades
FROM ({ACCOUNT_PERFORMANCE_SQL})
ORDER BY MaxDrawdown_USD DESC, AccountID LIMIT 20
"""

def _group_curves_sql(key: str) -> str:
    return f"""
WITH v AS (SELECT * FROM ({VALID_TRADES_SQL}) WHERE {key} IS NOT NULL),
s AS (
  SELECT {key}, NetPnL_USD,
    row_number() OVER (PARTITION BY {key} ORDER BY date_trunc('second', ExitDateTime)
                       NULLS LAST, TradeID, RecordedAt) AS TradeNumber
  FROM v),
c AS (SELECT {key}, TradeNumber,
             sum(NetPnL_USD) OVER (PARTITION BY {key} ORDER BY TradeNumber) AS cum FROM s),
k AS (SELECT *, greatest(0, max(cum) OVER (PARTITION BY {key} ORDER BY TradeNumber))
               AS peak FROM c)
SELECT {key}, 0::BIGINT AS TradeNumber, 0.0::DOUBLE AS CumulativeNetPnL_USD,
       0.0::DOUBLE AS RunningPeak_USD, 0.0::DOUBLE AS Drawdown_USD
FROM (SELECT DISTINCT {key} FROM v)
UNION ALL
SELECT {key}, TradeNumber::BIGINT, cum, peak, cum - peak FROM k
"""


STRATEGY_EQUITY_CURVES_SQL = _group_curves_sql("StrategyName")

STRATEGY_DRAWDOWN_RANKING_SQL = f"""
WITH t AS (SELECT StrategyName, count(*)::BIGINT AS TotalTrades, sum(NetPnL_USD) AS NetPnL_USD
           FROM ({VALID_TRADES_SQL}) WHERE StrategyName IS NOT NULL GROUP BY StrategyName),
d AS (SELECT StrategyName, coalesce(abs(min(Drawdown_USD)), 0.0) AS MaxDrawdown_USD
      FROM ({_group_curves_sql('StrategyName')}) GROUP BY StrategyName),
p AS (SELECT t.*, d.MaxDrawdown_USD FROM t JOIN d USING (StrategyName))
SELECT row_number() OVER (ORDER BY MaxDrawdown_USD DESC, StrategyName COLLATE "C")::INTEGER
         AS Rank,
       StrategyName, MaxDrawdown_USD, NetPnL_USD, TotalTrades
FROM p ORDER BY MaxDrawdown_USD DESC, StrategyName COLLATE "C" LIMIT 20
"""

_BANDED_SQL = f"""
SELECT *, CASE WHEN HoldingDays >= 0 AND HoldingDays < 1 THEN 1
               WHEN HoldingDays >= 1 AND HoldingDays < 3 THEN 2
               WHEN HoldingDays >= 3 AND HoldingDays < 7 THEN 3
               WHEN HoldingDays >= 7 AND HoldingDays < 14 THEN 4
               WHEN HoldingDays >= 14 AND HoldingDays < 30 THEN 5
               WHEN HoldingDays >= 30 THEN 6 END AS BandOrder
FROM ({VALID_TRADES_SQL}) WHERE NOT isnan(HoldingDays)
"""

HOLDING_TIME_PERFORMANCE_SQL = f"""
SELECT CASE BandOrder WHEN 1 THEN '<1d' WHEN 2 THEN '1-3d' WHEN 3 THEN '3-7d'
                      WHEN 4 THEN '7-14d' WHEN 5 THEN '14-30d' ELSE '30d+' END AS HoldingBand,
       g.*
FROM ({group_measures_sql('BandOrder', _BANDED_SQL, 'BandOrder IS NOT NULL')}) g
"""

PAIR_DRAWDOWN_SQL = f"""
WITH t AS (SELECT PairName, count(*)::BIGINT AS TotalTrades, sum(NetPnL_USD) AS NetPnL_USD
           FROM ({VALID_TRADES_SQL}) GROUP BY PairName),
d AS (SELECT PairName, coalesce(abs(min(Drawdown_USD)), 0.0) AS MaxDrawdown_USD
      FROM ({_group_curves_sql('PairName')}) GROUP BY PairName)
SELECT t.*, d.MaxDrawdown_USD FROM t JOIN d USING (PairName)
"""

TAGGED_TRADES_SQL = f"""
SELECT v.*, hour(v.ExitDateTime)::INTEGER AS ExitHour, h.Session, h.IsOverlap
FROM ({VALID_TRADES_SQL}) v LEFT JOIN session_hours h ON hour(v.ExitDateTime) = h.Hour
"""

SESSION_TAGGING_SQL = f"""
SELECT TradeID, RecordedAt, ExitDateTime, ExitHour, Session, IsOverlap, NetPnL_USD
FROM ({TAGGED_TRADES_SQL})
"""

SESSION_PERFORMANCE_SQL = group_measures_sql("Session", TAGGED_TRADES_SQL, "Session IS NOT NULL")
SESSION_PAIR_PERFORMANCE_SQL = group_measures_sql("Session, PairName", TAGGED_TRADES_SQL,
                                                  "Session IS NOT NULL")

SESSION_HEATMAP_SQL = f"""
SELECT isodow(ExitDateTime)::INTEGER AS Weekday, dayname(ExitDateTime) AS WeekdayName,
  sum(NetPnL_USD) FILTER (WHERE Session = 'Tokyo') AS Tokyo,
  sum(NetPnL_USD) FILTER (WHERE Session = 'London') AS London,
  sum(NetPnL_USD) FILTER (WHERE Session = 'New York') AS NewYork,
  sum(NetPnL_USD) FILTER (WHERE Session = 'Sydney') AS Sydney
FROM ({TAGGED_TRADES_SQL}) WHERE ExitDateTime IS NOT NULL GROUP BY 1, 2
"""

OVERLAP_PREMIUM_SQL = f"""
WITH t AS (SELECT * FROM ({TAGGED_TRADES_SQL}) WHERE IsOverlap IS NOT NULL)
SELECT count_if(IsOverlap)::BIGINT AS OverlapTrades,
  coalesce(sum(NetPnL_USD) FILTER (WHERE IsOverlap), 0) AS OverlapNetPnL_USD,
  avg(NetPnL_USD) FILTER (WHERE IsOverlap) AS OverlapAvgNetPnL_USD,
  count_if(NOT IsOverlap)::BIGINT AS OtherTrades,
  coalesce(sum(NetPnL_USD) FILTER (WHERE NOT IsOverlap), 0) AS OtherNetPnL_USD,
  avg(NetPnL_USD) FILTER (WHERE NOT IsOverlap) AS OtherAvgNetPnL_USD,
  avg(NetPnL_USD) FILTER (WHERE IsOverlap) - avg(NetPnL_USD) FILTER (WHERE NOT IsOverlap)
    AS PremiumPerTrade_USD
FROM t
"""

TRADE_UPSERT_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY TradeID ORDER BY RecordedAt DESC) AS rn
  FROM ({VALID_TRADES_SQL}))
WHERE rn = 1
"""

PAIR_DIRECTION_VIOLATIONS_SQL = f"""
WITH c AS (
  SELECT upper(regexp_replace(PairName, '{_EDGES}', '', 'g')) AS p,
         upper(regexp_replace(Direction, '{_EDGES}', '', 'g')) AS d
  FROM trade_log)
SELECT 'PairName' AS ColumnName, p AS Value, count(*)::BIGINT AS Lines FROM c
  WHERE p IS NULL OR p NOT IN ('EUR/USD','GBP/USD','AUD/USD','USD/JPY','USD/INR') GROUP BY p
UNION ALL
SELECT 'Direction', d, count(*)::BIGINT FROM c
  WHERE d IS NULL OR d NOT IN ('LONG','SHORT') GROUP BY d
"""


def _blank(c: str) -> str:
    return f"({c} IS NULL OR regexp_replace({c}, '{_EDGES}', '', 'g') = '')"


def _nan(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))"


_TRADE_NULL_CHECKS = [
    ("TradeID", "TradeID IS NULL"), ("PairName", _blank("PairName")),
    ("StrategyName", _blank("StrategyName")), ("SignalType", _blank("SignalType")),
    ("Direction", _blank("Direction")), ("EntryPrice", _nan("EntryPrice")),
    ("ExitPrice", _nan("ExitPrice")), ("EntryDateTime", _blank("EntryDateTime")),
    ("ExitDateTime", _blank("ExitDateTime")), ("PositionSize", _nan("PositionSize")),
    ("PnL", _nan("PnL")), ("PnL_Pips", _nan("PnL_Pips")), ("HoldingDays", _nan("HoldingDays")),
    ("Commission", _nan("Commission")), ("IsOpen", "IsOpen IS NULL"),
]


def _trade_validation_sql() -> str:
    parts = [f"SELECT 'null' AS Rule, '{c}' AS ColumnName, count_if({cond})::BIGINT AS Lines "
             f"FROM trade_log" for c, cond in _TRADE_NULL_CHECKS]
    parts.append(
        "SELECT 'not_allowed', 'PairName', count_if(PairName IS NOT NULL AND "
        f"upper(regexp_replace(PairName, '{_EDGES}', '', 'g')) NOT IN "
        "('EUR/USD','GBP/USD','AUD/USD','USD/JPY','USD/INR'))::BIGINT FROM trade_log")
    parts.append(
        "SELECT 'not_allowed', 'Direction', count_if(Direction IS NOT NULL AND "
        f"upper(regexp_replace(Direction, '{_EDGES}', '', 'g')) NOT IN ('LONG','SHORT'))::BIGINT "
        "FROM trade_log")
    for c in ("EntryDateTime", "ExitDateTime"):
        parts.append(f"SELECT 'unparseable', '{c}', count_if(NOT {_blank(c)} AND "
                     f"({_ts(c)}) IS NULL)::BIGINT FROM trade_log")
    for c in ("EntryPrice", "ExitPrice", "PositionSize"):
        parts.append(f"SELECT 'not_positive', '{c}', count_if({c} <= 0)::BIGINT FROM trade_log")
    parts.append("SELECT 'repeated_id', 'TradeID', (count(*) - count(DISTINCT TradeID))::BIGINT "
                 "FROM trade_log")
    return "SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE Lines > 0"


TRADE_LOG_VALIDATION_SQL = _trade_validation_sql()


def _profile(table: str, label: str, columns: list[str], floats: set) -> str:
    nulls = " + ".join(
        f"count_if({c} IS NULL{f' OR isnan({c})' if c in floats else ''})" for c in columns)
    return (f"SELECT '{label}' AS Dataset, '{table}' AS FileName, count(*)::BIGINT AS Rows, "
            f"{len(columns)}::INTEGER AS Columns, ({nulls})::BIGINT AS MissingValues, "
            f"(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})))::BIGINT "
            f"AS DuplicateRows, 'PASSED' AS ValidationStatus FROM {table}")


QUALITY_AUDIT_SQL = "\nUNION ALL\n".join([
    _profile("price_bars", "Forex Price Data",
             ["DateTime", "PairName", "Open", "High", "Low", "Close", "Volume", "Spread",
              "ReceivedAt"], {"Open", "High", "Low", "Close", "Volume", "Spread"}),
    _profile("mc_scenarios", "Monte Carlo Data",
             ["ScenarioID", "ParallelShift", "VolShock", "CorrShock", "EURUSD_PnL",
              "USDJPY_PnL", "GBPUSD_PnL", "PortfolioPnL"],
             {"ParallelShift", "VolShock", "CorrShock", "EURUSD_PnL", "USDJPY_PnL",
              "GBPUSD_PnL", "PortfolioPnL"}),
    _profile("trade_log", "Trade Log Data",
             ["TradeID", "AccountID", "PairName", "StrategyName", "SignalType", "Direction",
              "EntryPrice", "ExitPrice", "EntryDateTime", "ExitDateTime", "PositionSize", "PnL",
              "PnL_Pips", "HoldingDays", "Commission", "IsOpen", "RecordedAt"],
             {"EntryPrice", "ExitPrice", "PositionSize", "PnL", "PnL_Pips", "HoldingDays",
              "Commission"}),
])

PRICE_COVERAGE_SQL = """
SELECT min(DateTime) AS StartDateTime, max(DateTime) AS EndDateTime,
  (SELECT string_agg(PairName, ', ' ORDER BY PairName COLLATE "C")
     FROM (SELECT DISTINCT PairName FROM price_bars WHERE PairName IS NOT NULL))
    AS CurrencyPairs,
  count(*)::BIGINT AS PriceRows
FROM price_bars
"""


def _invalid_counts_sql(table: str, columns: list[str], floats: set) -> str:
    parts = [f"SELECT '{c}' AS ColumnName, count_if({c} IS NULL"
             f"{f' OR isnan({c})' if c in floats else ''})::BIGINT AS InvalidValues FROM {table}"
             for c in columns]
    return "SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE InvalidValues > 0"


PRICE_INVALID_VALUE_COUNTS_SQL = _invalid_counts_sql(
    "price_bars", ["DateTime", "Open", "High", "Low", "Close", "Volume"],
    {"Open", "High", "Low", "Close", "Volume"})

_SCENARIO_NUMBERS = ["ParallelShift", "VolShock", "CorrShock", "EURUSD_PnL", "USDJPY_PnL",
                     "GBPUSD_PnL", "PortfolioPnL"]
SCENARIO_INVALID_VALUE_COUNTS_SQL = _invalid_counts_sql("mc_scenarios", _SCENARIO_NUMBERS,
                                                        set(_SCENARIO_NUMBERS))

COMPONENT_RECONCILIATION_SQL = """
WITH r AS (
  SELECT abs(PortfolioPnL - (EURUSD_PnL + USDJPY_PnL + GBPUSD_PnL)) AS gap FROM mc_scenarios
  WHERE NOT isnan(PortfolioPnL) AND NOT isnan(EURUSD_PnL) AND NOT isnan(USDJPY_PnL)
    AND NOT isnan(GBPUSD_PnL))
SELECT max(gap) AS MaxGap_USD, count(*)::BIGINT AS RowsChecked,
  count_if(gap > 0.01)::BIGINT AS RowsOverTolerance,
  CASE WHEN coalesce(max(gap), 0) <= 0.01 THEN 'PASSED' ELSE 'WARNING' END AS Status
FROM r
"""

CURRENT_BARS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY PairName, DateTime ORDER BY ReceivedAt DESC) AS rn
  FROM price_bars WHERE DateTime IS NOT NULL)
WHERE rn = 1
"""

PRICE_SERIES_SQL = f"""
SELECT PairName, DateTime, Close,
  row_number() OVER (PARTITION BY PairName ORDER BY DateTime)::BIGINT AS SeriesIndex
FROM ({CURRENT_BARS_SQL}) WHERE Close IS NOT NULL AND NOT isnan(Close)
"""

PRICE_KPIS_SQL = f"""
SELECT PairName,
  arg_max(Close, DateTime) FILTER (WHERE Close IS NOT NULL AND NOT isnan(Close))
    AS CurrentPrice,
  max(High) FILTER (WHERE NOT isnan(High)) AS HighestPrice,
  min(Low) FILTER (WHERE NOT isnan(Low)) AS LowestPrice,
  avg(Close) FILTER (WHERE NOT isnan(Close)) AS AveragePrice
FROM ({CURRENT_BARS_SQL}) GROUP BY PairName
"""

_PNL = "(SELECT PortfolioPnL AS x FROM mc_scenarios WHERE NOT isnan(PortfolioPnL))"


def _tail_sql(values: str, p: float) -> str:
    return f"""
SELECT {p}::DOUBLE AS TailProbability, q AS Threshold, greatest(0, -q) AS VaR,
  greatest(0, -(SELECT avg(x) FROM {values} WHERE x <= q)) AS CVaR,
  (SELECT count(*) FROM {values} WHERE x <= q)::BIGINT AS TailRows
FROM (SELECT quantile_cont(x, {p}) AS q FROM {values})
"""


TAIL_RISK_SQL = _tail_sql(_PNL, 0.05) + "UNION ALL" + _tail_sql(_PNL, 0.01)


def _book_tail_sql() -> str:
    parts = []
    for book in ("EURUSD_PnL", "USDJPY_PnL", "GBPUSD_PnL", "PortfolioPnL"):
        values = f"(SELECT {book} AS x FROM mc_scenarios WHERE NOT isnan({book}))"
        for p in (0.05, 0.01):
            parts.append(f"""
SELECT '{book}' AS Book, {p}::DOUBLE AS TailProbability,
  (SELECT count(*) FROM {values})::BIGINT AS Scenarios, q AS Threshold,
  greatest(0, -q) AS VaR, greatest(0, -(SELECT avg(x) FROM {values} WHERE x <= q)) AS CVaR,
  (SELECT count(*) FROM {values} WHERE x <= q)::BIGINT AS TailRows
FROM (SELECT quantile_cont(x, {p}) AS q FROM {values})""")
    return "\nUNION ALL\n".join(parts)


BOOK_TAIL_RISK_SQL = _book_tail_sql()

RISK_METRICS_SQL = f"""
WITH s AS (
  SELECT count(*) AS n, avg(x) AS mean, quantile_cont(x, 0.5) AS median,
    stddev_samp(x) AS sd, 100.0 * count_if(x < 0) / count(*) AS loss,
    100.0 * count_if(x > 0) / count(*) AS profit, min(x) AS worst, max(x) AS best,
    quantile_cont(x, 0.05) AS q5, quantile_cont(x, 0.01) AS q1
  FROM {_PNL}),
t AS (
  SELECT s.*, (SELECT avg(x) FROM {_PNL} WHERE x <= s.q5) AS m5,
              (SELECT avg(x) FROM {_PNL} WHERE x <= s.q1) AS m1 FROM s)
SELECT * FROM (
  SELECT 1 AS MetricOrder, 'Total Monte Carlo Scenarios' AS Metric, n::DOUBLE AS Value FROM t
  UNION ALL SELECT 2, 'Expected Portfolio PnL USD', mean FROM t
  UNION ALL SELECT 3, 'Median Portfolio PnL USD', median FROM t
  UNION ALL SELECT 4, 'Portfolio PnL Volatility USD', sd FROM t
  UNION ALL SELECT 5, 'Probability of Loss Percent', loss FROM t
  UNION ALL SELECT 6, 'Probability of Profit Percent', profit FROM t
  UNION ALL SELECT 7, 'Worst Scenario PnL USD', worst FROM t
  UNION ALL SELECT 8, 'Best Scenario PnL USD', best FROM t
  UNION ALL SELECT 9, 'VaR 95 Percent USD', greatest(0, -q5) FROM t
  UNION ALL SELECT 10, 'CVaR 95 Percent USD', greatest(0, -m5) FROM t
  UNION ALL SELECT 11, 'VaR 99 Percent USD', greatest(0, -q1) FROM t
  UNION ALL SELECT 12, 'CVaR 99 Percent USD', greatest(0, -m1) FROM t)
"""

TAIL_HISTOGRAM_SQL = f"""
WITH v AS {_PNL},
b0 AS (SELECT min(x) AS lo0, max(x) AS hi0, avg(x) AS mean,
              100.0 * count_if(x < 0) / count(*) AS lossp, quantile_cont(x, 0.05) AS q
       FROM v),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi, mean, lossp, q FROM b0
      WHERE lo0 IS NOT NULL),
e AS (SELECT i AS Bin, lo + i * ((hi - lo) / 40) AS s,
             CASE WHEN i = 39 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 40) END AS t, mean,
             lossp, q
      FROM b, range(40) r(i))
SELECT Bin::INTEGER AS Bin, s AS BinStart, t AS BinEnd,
  (SELECT count(*) FROM v WHERE x >= s AND (x < t OR (Bin = 39 AND x <= t)))::BIGINT
    AS ScenarioCount,
  s <= q AS IsTailBin, mean AS MeanPnL, lossp AS LossProbability_Pct,
  greatest(0, -q) AS VaR95, greatest(0, -(SELECT avg(x) FROM v WHERE x <= q)) AS CVaR95
FROM e
"""

SCENARIO_RANGE_KPIS_SQL = f"""
SELECT (floor(ScenarioID / 1000) * 1000)::BIGINT AS RangeStart, count(*)::BIGINT AS Scenarios,
  avg(PortfolioPnL) AS AvgPnL, max(PortfolioPnL) AS MaxPnL, min(PortfolioPnL) AS MinPnL
FROM mc_scenarios WHERE NOT isnan(PortfolioPnL) GROUP BY 1
"""


def _fit_sql(factor: str) -> str:
    return f"""
SELECT '{factor}' AS RiskFactor, corr(y, x) AS r, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept, min(x) AS lo, max(x) AS hi
FROM (SELECT {factor} AS x, PortfolioPnL AS y FROM mc_scenarios
      WHERE NOT isnan({factor}) AND NOT isnan(PortfolioPnL))"""


STRESS_SENSITIVITY_SQL = f"""
WITH f AS ({' UNION ALL '.join(_fit_sql(x) for x in ('ParallelShift', 'VolShock', 'CorrShock'))})
SELECT RiskFactor, r AS CorrelationWithPortfolioPnL,
  CASE WHEN r > 0 THEN 'Positive' WHEN r < 0 THEN 'Negative' ELSE 'Neutral' END
    AS RelationshipDirection,
  CASE WHEN abs(r) >= 0.70 THEN 'Strong' WHEN abs(r) >= 0.40 THEN 'Moderate'
       WHEN abs(r) >= 0.20 THEN 'Weak' ELSE 'Very Weak' END AS RelationshipStrength,
  slope * 0.01 AS SensitivityPer1PctShock_USD, intercept AS RegressionIntercept_USD,
  r * r AS R_Squared,
  row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, RiskFactor)::INTEGER AS Rank
FROM f
"""

DOMINANT_FACTOR_SQL = f"""
SELECT RiskFactor, CorrelationWithPortfolioPnL, R_Squared FROM ({STRESS_SENSITIVITY_SQL})
WHERE Rank = 1
"""

REGRESSION_LINE_SQL = f"""
WITH f AS ({_fit_sql('ParallelShift')}),
g AS (SELECT i::INTEGER AS PointIndex,
             CASE WHEN i = 199 THEN hi ELSE lo + i * ((hi - lo) / 199) END AS FactorValue,
             slope, intercept
      FROM f, range(200) r(i))
SELECT PointIndex, FactorValue, intercept + slope * FactorValue AS FittedPnL FROM g
"""

RISK_RETURN_GRID_SQL = """
WITH v AS (SELECT VolShock AS x, PortfolioPnL AS y FROM mc_scenarios
           WHERE NOT isnan(VolShock) AND NOT isnan(PortfolioPnL)),
b0 AS (SELECT min(x) AS xl0, max(x) AS xh0, min(y) AS yl0, max(y) AS yh0 FROM v),
b AS (SELECT CASE WHEN xl0 = xh0 THEN xl0 - 0.5 ELSE xl0 END AS xl,
             CASE WHEN xl0 = xh0 THEN xh0 + 0.5 ELSE xh0 END AS xh,
             CASE WHEN yl0 = yh0 THEN yl0 - 0.5 ELSE yl0 END AS yl,
             CASE WHEN yl0 = yh0 THEN yh0 + 0.5 ELSE yh0 END AS yh FROM b0),
xe AS (SELECT i, xl + i * ((xh - xl) / 20) AS s,
              CASE WHEN i = 19 THEN xh ELSE xl + (i + 1) * ((xh - xl) / 20) END AS t
       FROM b, range(20) r(i)),
ye AS (SELECT i, yl + i * ((yh - yl) / 20) AS s,
              CASE WHEN i = 19 THEN yh ELSE yl + (i + 1) * ((yh - yl) / 20) END AS t
       FROM b, range(20) r(i)),
c AS (SELECT xe.i AS RiskBin, ye.i AS PnLBin, v.y FROM v
      JOIN xe ON v.x >= xe.s AND (v.x < xe.t OR (xe.i = 19 AND v.x <= xe.t))
      JOIN ye ON v.y >= ye.s AND (v.y < ye.t OR (ye.i = 19 AND v.y <= ye.t)))
SELECT RiskBin::INTEGER AS RiskBin, PnLBin::INTEGER AS PnLBin, count(*)::BIGINT AS ScenarioCount,
  avg(y) AS MeanPnL
FROM c GROUP BY 1, 2
"""



def _factor_bucket_sql(factors=("ParallelShift", "VolShock", "CorrShock"), bins=10) -> str:
    longs = " UNION ALL ".join(
        f"SELECT '{f}' AS RiskFactor, {f} AS x, PortfolioPnL AS v FROM mc_scenarios "
        f"WHERE NOT isnan({f}) AND NOT isnan(PortfolioPnL)" for f in factors)
    return f"""
WITH l AS ({longs}),
b0 AS (SELECT RiskFactor, min(x) AS lo0, max(x) AS hi0 FROM l GROUP BY RiskFactor),
b AS (SELECT RiskFactor, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
e AS (SELECT RiskFactor, i AS Bin, lo + i * ((hi - lo) / {bins}) AS s,
             CASE WHEN i = {bins - 1} THEN hi ELSE lo + (i + 1) * ((hi - lo) / {bins}) END AS t
      FROM b, range({bins}) r(i)),
c AS (SELECT e.RiskFactor, e.Bin, e.s, e.t, l.v FROM l JOIN e ON l.RiskFactor = e.RiskFactor
      AND l.x >= e.s AND (l.x < e.t OR (e.Bin = {bins - 1} AND l.x <= e.t))),
q AS (SELECT RiskFactor, Bin, min(s) AS BinStart, min(t) AS BinEnd, count(*) AS n,
             avg(v) AS MeanPnL, quantile_cont(v, 0.05) AS q5 FROM c GROUP BY RiskFactor, Bin)
SELECT q.RiskFactor, q.Bin::INTEGER AS Bin, BinStart, BinEnd, n::BIGINT AS Scenarios, MeanPnL,
  greatest(0, -q5) AS VaR95,
  greatest(0, -(SELECT avg(c.v) FROM c WHERE c.RiskFactor = q.RiskFactor AND c.Bin = q.Bin
                AND c.v <= q.q5)) AS CVaR95
FROM q
"""


FACTOR_BUCKET_RISK_SQL = _factor_bucket_sql()


def _any_nan(sql: str) -> str:
    """Make every NaN test also catch NaN payloads DuckDB's isnan misses."""
    return re.sub(r"isnan\((\w+)\)",
                  r"(isnan(\1) OR CAST(\1 AS VARCHAR) ILIKE '%nan')", sql)


DAILY_PRICE_BARS_SQL = r"""
WITH cleaned AS (
  SELECT *, upper(regexp_replace(PairName, '^\s+|\s+$', '', 'g')) AS Pair FROM price_bars
), usable AS (
  SELECT *, row_number() OVER (PARTITION BY Pair, DateTime ORDER BY ReceivedAt DESC, PairName) AS n
  FROM cleaned
  WHERE Pair IN ('EUR/USD', 'GBP/USD', 'AUD/USD', 'USD/JPY', 'USD/INR') AND DateTime IS NOT NULL
    AND Open > 0 AND High > 0 AND Low > 0 AND Close > 0 AND CAST(Open AS VARCHAR) <> 'nan'
    AND CAST(High AS VARCHAR) <> 'nan' AND CAST(Low AS VARCHAR) <> 'nan' AND CAST(Close AS VARCHAR) <> 'nan'
)
SELECT Pair AS PairName, CAST(DateTime AS DATE) AS BarDate, min_by(Open, DateTime) AS Open, max(High) AS High,
       min(Low) AS Low, max_by(Close, DateTime) AS Close,
       coalesce(sum(CASE WHEN CAST(Volume AS VARCHAR) <> 'nan' THEN Volume END), 0.0) AS Volume, count(*) AS Bars
FROM usable WHERE n = 1 GROUP BY ALL
"""

_USABLE_BARS = DAILY_PRICE_BARS_SQL.split("SELECT Pair AS PairName")[0]

EXIT_PRICE_CHECK_SQL = f"""
{_USABLE_BARS}, trades AS ({VALID_TRADES_SQL}), bars AS (SELECT * FROM usable WHERE n = 1)
SELECT t.TradeID, t.RecordedAt, t.PairName, t.ExitDateTime, t.ExitPrice, b.DateTime AS BarDateTime, b.Low AS BarLow,
  b.High AS BarHigh, b.Close AS BarClose, (t.ExitPrice - b.Close) / t.PipSize AS GapPips,
  t.ExitPrice >= b.Low AND t.ExitPrice <= b.High AS InsideBar
FROM (SELECT * FROM trades WHERE ExitDateTime IS NOT NULL) t
ASOF LEFT JOIN bars b ON t.PairName = b.Pair AND t.ExitDateTime >= b.DateTime
"""

OPEN_BOOK_VAR_SQL = f"""
WITH daily AS ({DAILY_PRICE_BARS_SQL}), latest AS (
  SELECT * FROM ({CLASSIFIED_TRADES_SQL}) QUALIFY row_number() OVER (PARTITION BY TradeID ORDER BY RecordedAt DESC) = 1),
held AS (
  SELECT l.*, m.MarkPrice, CASE Direction WHEN 'LONG' THEN 1 ELSE -1 END AS side FROM latest l
  JOIN (SELECT PairName, max_by(Close, BarDate) AS MarkPrice FROM daily GROUP BY PairName) m USING (PairName)
  WHERE IsOpen AND Direction IN ('LONG', 'SHORT') AND EntryPrice > 0 AND NOT isnan(EntryPrice)
    AND PositionSize > 0 AND NOT isnan(PositionSize)),
returns AS (
  SELECT PairName, BarDate, Close / lag(Close) OVER (PARTITION BY PairName ORDER BY BarDate) - 1 AS r FROM daily),
days AS (
  SELECT BarDate FROM returns WHERE r IS NOT NULL AND PairName IN (SELECT PairName FROM held)
  GROUP BY BarDate HAVING count(*) = (SELECT count(DISTINCT PairName) FROM held)),
scopes AS (SELECT 'Book' AS Scope, NULL::BIGINT AS Account, * FROM held
           UNION ALL SELECT 'Account', AccountID, * FROM held WHERE AccountID IS NOT NULL),
priced AS (
  SELECT Scope, Account, BarDate, side * PositionSize * (
    (MarkPrice * (1 + r) - EntryPrice) / CASE WHEN suffix(PairName, '/USD') THEN 1 ELSE MarkPrice * (1 + r) END
    - (MarkPrice - EntryPrice) / CASE WHEN suffix(PairName, '/USD') THEN 1 ELSE MarkPrice END) AS pnl
  FROM scopes JOIN returns USING (PairName) JOIN days USING (BarDate)),
totals AS (SELECT Scope, Account, BarDate, sum(pnl) AS v FROM priced GROUP BY ALL),
cuts AS (SELECT Scope, Account, quantile_cont(v, 0.05) AS q5, quantile_cont(v, 0.01) AS q1 FROM totals GROUP BY ALL),
tails AS (
  SELECT t.Scope, t.Account, greatest(0.0, -any_value(q5)) AS VaR95, greatest(0.0, -avg(v) FILTER (WHERE v <= q5)) AS CVaR95,
    greatest(0.0, -any_value(q1)) AS VaR99, greatest(0.0, -avg(v) FILTER (WHERE v <= q1)) AS CVaR99
  FROM totals t JOIN cuts c ON t.Scope = c.Scope AND t.Account IS NOT DISTINCT FROM c.Account GROUP BY ALL)
SELECT s.Scope, s.Account AS AccountID, count(*)::BIGINT AS OpenTrades,
  sum(side * PositionSize * (MarkPrice - EntryPrice) / CASE WHEN suffix(PairName, '/USD') THEN 1 ELSE MarkPrice END)
    AS UnrealizedPnL_USD, (SELECT count(*) FROM days)::BIGINT AS ScenarioDays,
  any_value(VaR95) AS VaR95, any_value(CVaR95) AS CVaR95, any_value(VaR99) AS VaR99, any_value(CVaR99) AS CVaR99
FROM scopes s LEFT JOIN tails t ON s.Scope = t.Scope AND s.Account IS NOT DISTINCT FROM t.Account
GROUP BY s.Scope, s.Account
"""

DAILY_EXPOSURE_SQL = f"""
WITH latest AS (
  SELECT * FROM ({CLASSIFIED_TRADES_SQL}) QUALIFY row_number() OVER (PARTITION BY TradeID ORDER BY RecordedAt DESC) = 1),
held AS (
  SELECT PairName, Direction, CAST(EntryTs AS DATE) AS a,
    coalesce(CAST(ExitTs AS DATE), CASE WHEN IsOpen THEN (SELECT CAST(max(RecordedAt) AS DATE) FROM trade_log) END) AS b,
    PositionSize * CASE WHEN suffix(PairName, '/USD') THEN EntryPrice ELSE 1 END AS v
  FROM latest
  WHERE (Rule IS NULL OR Rule IN ('exit_price', 'commission', 'position_size')) AND EntryTs IS NOT NULL
    AND PositionSize > 0 AND NOT isnan(PositionSize))
SELECT CAST(d AS DATE) AS HoldDate, PairName, count(*)::BIGINT AS HeldTrades,
  coalesce(sum(v) FILTER (WHERE Direction = 'LONG'), 0) AS Long_USD,
  coalesce(sum(v) FILTER (WHERE Direction = 'SHORT'), 0) AS Short_USD
FROM (SELECT *, unnest(generate_series(a, b, INTERVAL 1 DAY)) AS d FROM held WHERE a <= b) GROUP BY ALL
"""

MONTH_END_RESTATEMENT_SQL = f"""
WITH trades AS (SELECT TradeID, RecordedAt, ExitDateTime, NetPnL_USD FROM ({VALID_TRADES_SQL})),
months AS (SELECT DISTINCT date_trunc('month', ExitDateTime) AS m FROM trades WHERE ExitDateTime IS NOT NULL),
closed AS (
  SELECT m, TradeID, max_by(ExitDateTime, RecordedAt) AS e, max_by(NetPnL_USD, RecordedAt) AS v
  FROM months JOIN (SELECT * REPLACE (coalesce(ExitDateTime, TIMESTAMP '1900-01-01') AS ExitDateTime) FROM trades) t
    ON t.RecordedAt < m + INTERVAL 1 MONTH GROUP BY ALL),
c AS (SELECT m, TradeID, v FROM closed WHERE date_trunc('month', e) = m),
n AS (SELECT date_trunc('month', ExitDateTime) AS m, TradeID, NetPnL_USD AS v FROM trades
      QUALIFY row_number() OVER (PARTITION BY TradeID ORDER BY RecordedAt DESC) = 1),
sides AS (SELECT coalesce(c.m, n.m) AS m, c.TradeID AS ct, n.TradeID AS nt, c.v AS cv, n.v AS nv
         FROM c FULL JOIN (SELECT * FROM n WHERE m IS NOT NULL) n ON c.m = n.m AND c.TradeID = n.TradeID)
SELECT strftime(m, '%Y-%m') AS Month, count(ct)::BIGINT AS ClosedTrades, coalesce(sum(cv), 0) AS ClosedNetPnL_USD,
  count(nt)::BIGINT AS CurrentTrades, coalesce(sum(nv), 0) AS CurrentNetPnL_USD,
  count_if(ct IS NULL)::BIGINT AS AddedTrades, count_if(nt IS NULL)::BIGINT AS RemovedTrades,
  count_if(cv <> nv)::BIGINT AS RevisedTrades, coalesce(sum(nv), 0) - coalesce(sum(cv), 0) AS Restatement_USD
FROM sides GROUP BY m
"""

SIGNAL_RECOMMENDATIONS_SQL = f"""
WITH trades AS (
  SELECT *, round(NetPnL_USD, 2)::DECIMAL(28, 2) AS net FROM ({VALID_TRADES_SQL})),
months AS (
  SELECT CAST(unnest(generate_series(
    (SELECT date_trunc('month', min(ExitDateTime)) FROM trades)::TIMESTAMP,
    (SELECT date_trunc('month', max(RecordedAt)) FROM trade_log)::TIMESTAMP + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS TIMESTAMP) AS m),
books AS (
  SELECT m, t.* FROM months JOIN trades t ON t.RecordedAt < m
  QUALIFY row_number() OVER (PARTITION BY m, TradeID ORDER BY RecordedAt DESC) = 1),
past AS (
  SELECT m, PairName, StrategyName, SignalType, count(*) AS n, sum(net) AS s FROM books
  WHERE ExitDateTime >= m - INTERVAL 3 MONTH AND ExitDateTime < m AND StrategyName IS NOT NULL AND SignalType IS NOT NULL
  GROUP BY ALL HAVING sum(net) > 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY m, PairName ORDER BY s DESC, StrategyName, SignalType) AS r FROM past),
latest AS (SELECT * FROM trades QUALIFY row_number() OVER (PARTITION BY TradeID ORDER BY RecordedAt DESC) = 1),
after AS (
  SELECT date_trunc('month', ExitDateTime) AS m, PairName, StrategyName, SignalType, count(*) AS n, sum(net) AS s
  FROM latest GROUP BY ALL)
SELECT strftime(r.m, '%Y-%m') AS Month, r.PairName, r.r::INTEGER AS Rank, r.StrategyName, r.SignalType,
  r.n::BIGINT AS PastTrades, r.s::DOUBLE AS PastNetPnL_USD, coalesce(a.n, 0)::BIGINT AS NextTrades,
  coalesce(a.s, 0)::DOUBLE AS NextNetPnL_USD
FROM ranked r LEFT JOIN after a ON r.m = a.m AND r.PairName = a.PairName AND r.StrategyName = a.StrategyName
  AND r.SignalType = a.SignalType
WHERE r <= 3
"""


def _statistics_sql(table: str, pair: str, columns: list[str]) -> str:
    cells = " UNION ALL ".join(
        f"SELECT {pair} AS PairName, '{c}' AS ColumnName, "
        f"CASE WHEN CAST({c} AS VARCHAR) NOT ILIKE '%nan' AND CAST({c} AS VARCHAR) NOT ILIKE '%inf%' THEN {c} END AS v "
        f"FROM {table}" for c in columns)
    return f"""
SELECT '{table}' AS Dataset, PairName, ColumnName, count(v)::BIGINT AS UsableValues, avg(v) AS Mean,
  stddev_samp(v) AS StdDev, min(v) AS Minimum, quantile_cont(v, 0.25) AS Quartile1, quantile_cont(v, 0.5) AS Median,
  quantile_cont(v, 0.75) AS Quartile3, max(v) AS Maximum
FROM ({cells}) GROUP BY PairName, ColumnName
"""


_CLEAN_PAIR = f"upper(regexp_replace(PairName, '{_EDGES}', '', 'g'))"
SUMMARY_STATISTICS_SQL = " UNION ALL ".join([
    _statistics_sql("price_bars", _CLEAN_PAIR, ["Open", "High", "Low", "Close", "Volume", "Spread"]),
    _statistics_sql("mc_scenarios", "NULL::VARCHAR", ["ParallelShift", "VolShock", "CorrShock", "EURUSD_PnL", "USDJPY_PnL",
                                             "GBPUSD_PnL", "PortfolioPnL"]),
    _statistics_sql("trade_log", _CLEAN_PAIR, ["EntryPrice", "ExitPrice", "PositionSize", "PnL", "PnL_Pips",
                                               "HoldingDays", "Commission"])])

DAILY_LOSS_ALERTS_SQL = f"""
SELECT AccountID, CAST(ExitDateTime AS DATE) AS ExitDate, count(*)::BIGINT AS Trades,
  sum(round(NetPnL_USD, 2)::DECIMAL(28, 2))::DOUBLE AS NetPnL_USD
FROM ({TRADE_UPSERT_SQL}) WHERE AccountID IS NOT NULL AND ExitDateTime IS NOT NULL
GROUP BY ALL HAVING sum(round(NetPnL_USD, 2)::DECIMAL(28, 2)) <= -10000
"""

#: What is missing comes back as null from text.
CSV_TRADE_IMPORT_SQL = """
SELECT TradeID, AccountID, nullif(PairName, '') AS PairName, nullif(StrategyName, '') AS StrategyName,
  nullif(SignalType, '') AS SignalType, nullif(Direction, '') AS Direction,
  CASE WHEN NOT isnan(EntryPrice) THEN EntryPrice END AS EntryPrice,
  CASE WHEN NOT isnan(ExitPrice) THEN ExitPrice END AS ExitPrice,
  nullif(EntryDateTime, '') AS EntryDateTime, nullif(ExitDateTime, '') AS ExitDateTime,
  CASE WHEN NOT isnan(PositionSize) THEN PositionSize END AS PositionSize, CASE WHEN NOT isnan(PnL) THEN PnL END AS PnL,
  CASE WHEN NOT isnan(PnL_Pips) THEN PnL_Pips END AS PnL_Pips,
  CASE WHEN NOT isnan(HoldingDays) THEN HoldingDays END AS HoldingDays,
  CASE WHEN NOT isnan(Commission) THEN Commission END AS Commission, IsOpen, RecordedAt
FROM trade_log
"""

TAIL_LOSS_CONTRIBUTIONS_SQL = """
WITH rows AS (
  SELECT * FROM mc_scenarios
  WHERE CAST(PortfolioPnL AS VARCHAR) <> 'nan' AND CAST(EURUSD_PnL AS VARCHAR) <> 'nan'
    AND CAST(USDJPY_PnL AS VARCHAR) <> 'nan' AND CAST(GBPUSD_PnL AS VARCHAR) <> 'nan'
), tails AS (
  SELECT 0.05::DOUBLE AS p, rows.* FROM rows WHERE PortfolioPnL <= (SELECT quantile_cont(PortfolioPnL, 0.05) FROM rows)
  UNION ALL
  SELECT 0.01::DOUBLE AS p, rows.* FROM rows WHERE PortfolioPnL <= (SELECT quantile_cont(PortfolioPnL, 0.01) FROM rows)
), long AS (
  SELECT p, 'EURUSD_PnL' AS Book, EURUSD_PnL AS v, PortfolioPnL AS t FROM tails
  UNION ALL SELECT p, 'USDJPY_PnL', USDJPY_PnL, PortfolioPnL FROM tails
  UNION ALL SELECT p, 'GBPUSD_PnL', GBPUSD_PnL, PortfolioPnL FROM tails
)
SELECT p AS TailProbability, Book, count(*) AS TailRows, -avg(v) AS Contribution_USD,
       CASE WHEN avg(t) <> 0 THEN 100 * avg(v) / avg(t) END AS Share_Pct
FROM long GROUP BY p, Book
"""

# Reference statement of each query; streams and reports share the rows of
# the batch query they keep current.
REFERENCE_SQL = {
    "daily_price_bars": DAILY_PRICE_BARS_SQL,
    "open_book_var": OPEN_BOOK_VAR_SQL,
    "daily_loss_alerts_stream": DAILY_LOSS_ALERTS_SQL,
    "csv_trade_import": CSV_TRADE_IMPORT_SQL,
    "daily_exposure": DAILY_EXPOSURE_SQL,
    "tail_loss_contributions": TAIL_LOSS_CONTRIBUTIONS_SQL,
    "pair_performance_stream": PAIR_PERFORMANCE_SQL,
    "price_coverage": PRICE_COVERAGE_SQL,
    "price_invalid_value_counts": PRICE_INVALID_VALUE_COUNTS_SQL,
    "scenario_invalid_value_counts": SCENARIO_INVALID_VALUE_COUNTS_SQL,
    "component_reconciliation": COMPONENT_RECONCILIATION_SQL,
    "price_bar_upsert": CURRENT_BARS_SQL,
    "price_series": PRICE_SERIES_SQL,
    "price_kpis": PRICE_KPIS_SQL,
    "price_kpis_stream": PRICE_KPIS_SQL,
    "tail_risk": TAIL_RISK_SQL,
    "book_tail_risk": BOOK_TAIL_RISK_SQL,
    "risk_metrics": RISK_METRICS_SQL,
    "tail_histogram": TAIL_HISTOGRAM_SQL,
    "scenario_range_kpis": SCENARIO_RANGE_KPIS_SQL,
    "factor_bucket_risk": FACTOR_BUCKET_RISK_SQL,
    "risk_return_grid": RISK_RETURN_GRID_SQL,
}
REFERENCE_SQL = {name: _any_nan(sql) for name, sql in REFERENCE_SQL.items()}
