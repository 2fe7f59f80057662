"""Jobs over latest-bar responses and the daily price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import backtest as B
from tidepool.operators import bars as BR
from tidepool.operators import prices as P
from tidepool.tables import read_table, spread

# Watch list used when the caller gives none: symbols of the bar feed,
# one that is not traded, and a lower-case spelling that never matches.
DEFAULT_WATCH = ["LJWI", "LJWK", "LJWM", "ZZZZ", "ljwj"]


def raw_bars(spark: SparkSession, base: str) -> DataFrame:
    """Valid bar entries of every polled response, one row per (poll, symbol)."""
    return BR.normalize(spread(read_table(spark, base, "bar_polls"), ["poll_id"]))


def bar_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Bars under their record field names, repeats across polls kept."""
    return BR.as_records(raw_bars(spark, base))


def bar_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The one-minute bar table: one row per (symbol, ts) with its first poll time."""
    return BR.distinct_bars(raw_bars(spark, base))


def latest_bar(spark: SparkSession, base: str) -> DataFrame:
    """The newest bar of each symbol."""
    return BR.latest_bars(raw_bars(spark, base))


def symbol_filter(spark: SparkSession, base: str, symbols: list[str] | None = None) -> DataFrame:
    """Deduplicated bars of the symbols on a watch list."""
    kept = BR.only_symbols(raw_bars(spark, base), DEFAULT_WATCH if symbols is None else symbols)
    return BR.distinct_bars(kept).drop("first_polled_at")


def bar_window_rollup(spark: SparkSession, base: str) -> DataFrame:
    """10-second OHLCV windows per symbol, late bars dropped as a 60 s watermark would."""
    return BR.window_rollup(raw_bars(spark, base))


def history(spark: SparkSession, base: str) -> DataFrame:
    """The daily price history as stored, read with its declared schema."""
    return read_table(spark, base, "price_history")


def clean_bars(spark: SparkSession, base: str) -> DataFrame:
    """Clean daily bars, hash-partitioned by symbol so that deduplication
    and every later per-symbol window share one exchange."""
    return P.clean_history(history(spark, base).repartition("symbol"))


def price_history_load(spark: SparkSession, base: str) -> DataFrame:
    """Clean daily bars: price rules checked, exact repeats dropped."""
    return P.clean_history(history(spark, base))


def price_history_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rows that break a price rule, with the first rule broken."""
    return P.rejected_rows(history(spark, base))


def sma(spark: SparkSession, base: str) -> DataFrame:
    """10- and 20-bar simple moving averages of the close for every symbol and day."""
    return B.sma(clean_bars(spark, base))


def crossover_signals(spark: SparkSession, base: str) -> DataFrame:
    """Buy and sell signals where the 10-bar average crosses the 20-bar one."""
    return B.signals(clean_bars(spark, base))


def trade_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Trades of the 10/20 crossover strategy, filled at the next bar's open."""
    return B.trade_ledger(clean_bars(spark, base))


def sma_crossover_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Per-symbol result of the 10/20 crossover strategy from 10,000 cash."""
    return B.backtest(clean_bars(spark, base))


def series_indicator(spark: SparkSession, base: str) -> DataFrame:
    """The 20-bar exponential average of every symbol's closes."""
    return B.series_indicator(clean_bars(spark, base))


def sma_parameter_sweep(spark: SparkSession, base: str) -> DataFrame:
    """The crossover backtest for every (fast, slow) pair of the sweep grid."""
    return B.parameter_sweep(clean_bars(spark, base))


def rolling_volatility(spark: SparkSession, base: str) -> DataFrame:
    """Daily log returns and their 20-bar rolling standard deviation."""
    return B.rolling_volatility(clean_bars(spark, base))


def order_signal_publish(spark: SparkSession, base: str) -> DataFrame:
    """One order message (key symbol, value side) and log line per signal."""
    return B.order_messages(B.signals(clean_bars(spark, base)))


# --- expected results, stated in DuckDB SQL ----------------------------------

_RAW_BARS = """
WITH p AS (
  SELECT poll_id, polled_at, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM bar_polls
), e AS (
  SELECT poll_id, polled_at, unnest(map_entries(json_transform(doc, '"MAP(VARCHAR, JSON)"'))) AS kv
  FROM p WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT'
), b AS (
  SELECT poll_id, polled_at, kv.key AS symbol, kv.value AS bar FROM e
), t AS (
  SELECT poll_id, polled_at, symbol,
    CASE WHEN json_type(bar, '$.t') = 'VARCHAR' THEN bar->>'$.t' END AS t,
    CASE WHEN json_type(bar, '$.o') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (bar->>'$.o')::DOUBLE END AS open,
    CASE WHEN json_type(bar, '$.h') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (bar->>'$.h')::DOUBLE END AS high,
    CASE WHEN json_type(bar, '$.l') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (bar->>'$.l')::DOUBLE END AS low,
    CASE WHEN json_type(bar, '$.c') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (bar->>'$.c')::DOUBLE END AS close,
    CASE WHEN json_type(bar, '$.v') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (bar->>'$.v')::DOUBLE END AS volume
  FROM b
), raw AS (
  SELECT *, try_strptime(t, '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMPTZ AS ts FROM t
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND volume IS NOT NULL
)
"""

BAR_NORMALIZE_SQL = _RAW_BARS + """
SELECT poll_id, symbol AS "Name", t AS datetime, ts, open AS "Open", high AS "High", low AS "Low",
       close AS "Close", volume AS "Volume"
FROM raw WHERE ts IS NOT NULL
"""

BAR_INGEST_SQL = _RAW_BARS + """
SELECT symbol, ts, arg_min(open, (polled_at, poll_id)) AS open, arg_min(high, (polled_at, poll_id)) AS high,
       arg_min(low, (polled_at, poll_id)) AS low, arg_min(close, (polled_at, poll_id)) AS close,
       arg_min(volume, (polled_at, poll_id)) AS volume, min(polled_at) AS first_polled_at
FROM raw WHERE ts IS NOT NULL GROUP BY symbol, ts
"""

LATEST_BAR_SQL = _RAW_BARS + """
SELECT symbol, arg_max(ts, ts) AS ts, arg_max(open, ts) AS open, arg_max(high, ts) AS high,
       arg_max(low, ts) AS low, arg_max(close, ts) AS close, arg_max(volume, ts) AS volume
FROM raw WHERE ts IS NOT NULL GROUP BY symbol
"""

SYMBOL_FILTER_SQL = _RAW_BARS + f"""
SELECT DISTINCT ON (symbol, ts) symbol, ts, open, high, low, close, volume
FROM raw WHERE ts IS NOT NULL AND symbol IN ({", ".join("'" + s + "'" for s in DEFAULT_WATCH)})
ORDER BY symbol, ts, polled_at, poll_id
"""

BAR_WINDOW_ROLLUP_SQL = _RAW_BARS + """
, v AS (SELECT * FROM raw WHERE ts IS NOT NULL)
, first AS (
  SELECT symbol, ts, min(poll_id) AS first_poll, arg_min(open, poll_id) AS open,
         arg_min(high, poll_id) AS high, arg_min(low, poll_id) AS low,
         arg_min(close, poll_id) AS close, arg_min(volume, poll_id) AS volume
  FROM v GROUP BY symbol, ts
), marks AS (
  SELECT poll_id, max(newest) OVER (ORDER BY poll_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - INTERVAL 60 SECOND AS watermark
  FROM (SELECT poll_id, max(ts) AS newest FROM v GROUP BY poll_id)
), kept AS (
  SELECT f.*, time_bucket(INTERVAL 10 SECOND, ts) AS window_start
  FROM first f LEFT JOIN marks m ON m.poll_id = f.first_poll
  WHERE m.watermark IS NULL OR time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 10 SECOND > m.watermark
)
SELECT symbol, window_start, window_start + INTERVAL 10 SECOND AS window_end,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
       sum(volume) AS volume, CAST(count(*) AS BIGINT) AS bars
FROM kept GROUP BY symbol, window_start
"""

PRICE_HISTORY_LOAD_SQL = """
SELECT DISTINCT symbol, ts, open, high, low, close, volume FROM price_history
WHERE open > 0 AND high > 0 AND low > 0 AND close > 0
  AND low <= least(open, close) AND high >= greatest(open, close)
"""

PRICE_HISTORY_REJECTS_SQL = """
SELECT *, CASE
    WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'null_price'
    WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'not_positive'
    WHEN low > least(open, close) THEN 'low_above_body'
    WHEN high < greatest(open, close) THEN 'high_below_body' END AS rule
FROM price_history
WHERE rule IS NOT NULL
"""

_CLEAN = f"WITH clean AS ({PRICE_HISTORY_LOAD_SQL})"

SMA_SQL = _CLEAN + """
SELECT symbol, ts, close,
  CASE WHEN count(*) OVER w10 = 10 THEN avg(close) OVER w10 END AS sma10,
  CASE WHEN count(*) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma20
FROM clean
WINDOW w10 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

_SIGNALS = _CLEAN + """
, sums AS (
  SELECT symbol, ts, open,
    CASE WHEN count(*) OVER w10 = 10 AND count(*) OVER w20 = 20
         THEN sign(2 * sum(CAST(round(close * 100) AS BIGINT)) OVER w10
                   - sum(CAST(round(close * 100) AS BIGINT)) OVER w20) END AS d
  FROM clean
  WINDOW w10 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
), marked AS (
  SELECT *, CASE WHEN lag(d) OVER w < 0 AND d > 0 THEN 'buy'
                 WHEN lag(d) OVER w > 0 AND d < 0 THEN 'sell' END AS side,
         lead(ts) OVER w AS next_ts, lead(open) OVER w AS next_open
  FROM sums WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)
"""

CROSSOVER_SIGNALS_SQL = _SIGNALS + """
SELECT symbol, ts, side FROM marked WHERE side IS NOT NULL
"""

ORDER_SIGNAL_PUBLISH_SQL = _SIGNALS + """
SELECT symbol, ts, symbol AS key, side AS value, 'Send Order ' || symbol || ' to ' || side AS line
FROM marked WHERE side IS NOT NULL
"""

_TRADES = _SIGNALS + """
, fills AS (
  SELECT symbol, next_ts AS entry_ts, CASE WHEN side = 'buy' THEN 1 ELSE -1 END AS side,
         next_open AS entry_price
  FROM marked WHERE side IS NOT NULL AND next_ts IS NOT NULL
), ledger AS (
  SELECT *, lead(entry_ts) OVER w AS exit_ts, lead(entry_price) OVER w AS exit_price
  FROM fills WINDOW w AS (PARTITION BY symbol ORDER BY entry_ts)
), trades AS (
  SELECT *, side * (exit_price / entry_price - 1) - 0.002 * (1 + exit_price / entry_price) AS ret
  FROM ledger
)
"""

TRADE_LEDGER_SQL = _TRADES + """
SELECT symbol, entry_ts, CAST(side AS INTEGER) AS side, entry_price, exit_ts, exit_price, ret FROM trades
"""

SMA_CROSSOVER_BACKTEST_SQL = _TRADES + """
, path AS (
  SELECT symbol, entry_ts, ret,
    CASE WHEN max(CASE WHEN ret <= -1 THEN 1 ELSE 0 END) OVER w = 1 THEN 0.0
         ELSE 10000 * product(1 + ret) OVER w END AS equity
  FROM trades WHERE ret IS NOT NULL
  WINDOW w AS (PARTITION BY symbol ORDER BY entry_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), dd AS (
  SELECT *, 1 - equity / greatest(10000, max(equity) OVER (PARTITION BY symbol ORDER BY entry_ts
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS drawdown FROM path
), closed AS (
  SELECT symbol, count(*) AS closed_trades, avg(CASE WHEN ret > 0 THEN 1.0 ELSE 0.0 END) AS win_rate,
         arg_max(equity, entry_ts) AS final_equity, max(drawdown) AS max_drawdown
  FROM dd GROUP BY symbol
), alltr AS (SELECT symbol, count(*) AS trades FROM trades GROUP BY symbol)
SELECT s.symbol, CAST(coalesce(a.trades, 0) AS BIGINT) AS trades,
       CAST(coalesce(c.closed_trades, 0) AS BIGINT) AS closed_trades, c.win_rate,
       coalesce(c.final_equity, 10000.0) AS final_equity, coalesce(c.max_drawdown, 0.0) AS max_drawdown
FROM (SELECT DISTINCT symbol FROM clean) s
LEFT JOIN alltr a USING (symbol) LEFT JOIN closed c USING (symbol)
"""

WALK_FORWARD_SQL = _CLEAN + """
, pairs(fast, slow) AS (
  VALUES (5, 20), (5, 50), (5, 100), (10, 20), (10, 50), (10, 100), (20, 50), (20, 100)
), sums AS (
  SELECT symbol, ts, open, fast, slow, CASE WHEN count(*) OVER s = slow THEN
    sign(slow * sum(CAST(round(close * 100) AS BIGINT)) OVER f
         - fast * sum(CAST(round(close * 100) AS BIGINT)) OVER s) END AS d
  FROM clean, pairs
  WINDOW f AS (PARTITION BY symbol, fast, slow ORDER BY ts ROWS BETWEEN fast - 1 PRECEDING AND CURRENT ROW),
         s AS (PARTITION BY symbol, fast, slow ORDER BY ts ROWS BETWEEN slow - 1 PRECEDING AND CURRENT ROW)
), marked AS (
  SELECT *, CASE WHEN lag(d) OVER w * d = -1 THEN d END AS side, lead(ts) OVER w AS entry_ts,
         lead(open) OVER w AS price
  FROM sums WINDOW w AS (PARTITION BY symbol, fast, slow ORDER BY ts)
), fills AS (
  SELECT *, lead(entry_ts) OVER w AS exit_ts, lead(price) OVER w / price AS r
  FROM marked WHERE side IS NOT NULL AND entry_ts IS NOT NULL
  WINDOW w AS (PARTITION BY symbol, fast, slow ORDER BY entry_ts)
), trades AS (
  SELECT symbol, fast, slow, year(entry_ts) AS opened, year(exit_ts) AS closed,
         greatest(0, 1 + side * (r - 1) - 0.002 * (1 + r)) AS factor
  FROM fills WHERE r IS NOT NULL
), years AS (
  SELECT DISTINCT symbol, year(ts) AS year FROM clean
  QUALIFY year(ts) > min(year(ts)) OVER (PARTITION BY symbol)
), scored AS (
  SELECT y.symbol, y.year, p.fast, p.slow,
    round(coalesce(product(factor) FILTER (closed < year), 1), 9) AS score,
    count(factor) FILTER (opened = year) AS trades,
    coalesce(product(factor) FILTER (opened = year), 1) AS growth
  FROM years y CROSS JOIN pairs p
  LEFT JOIN trades t ON t.symbol = y.symbol AND t.fast = p.fast AND t.slow = p.slow
  GROUP BY ALL
)
SELECT symbol, CAST(year AS INTEGER) AS year, fast, slow, trades, growth FROM scored
QUALIFY row_number() OVER (PARTITION BY symbol, year ORDER BY score DESC, fast, slow) = 1
"""

ROLLING_VOLATILITY_SQL = _CLEAN + """
, r AS (
  SELECT symbol, ts, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY ts)) AS ret FROM clean
)
SELECT symbol, ts, ret,
  CASE WHEN count(ret) OVER w = 20 THEN stddev_samp(ret) OVER w END AS vol20
FROM r WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

PRICE_HISTORY_REFRESH_SQL = f"""
WITH h AS ({PRICE_HISTORY_LOAD_SQL}), b AS ({BAR_INGEST_SQL}), d AS (
  SELECT symbol, date_trunc('day', ts) + INTERVAL 21 HOUR AS ts, arg_min(open, ts) AS open,
    max(high) AS high, min(low) AS low, arg_max(close, ts) AS close, sum(volume) AS volume
  FROM b GROUP BY symbol, date_trunc('day', ts)
), ok AS (
  SELECT * FROM d WHERE least(open, high, low, close) > 0
    AND low <= least(open, close) AND high >= greatest(open, close)
)
SELECT symbol, ts, open, high, low, close, volume FROM ok
UNION ALL BY NAME
SELECT symbol, ts, open, high, low, close, volume FROM h ANTI JOIN ok USING (symbol, ts)
"""

# Each value is the mean of all closes so far, weighted by age; the first
# close takes the weight of all before it.
SERIES_INDICATOR_SQL = f"""
WITH h AS ({PRICE_HISTORY_LOAD_SQL}), n AS (
  SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS i FROM h
)
SELECT a.symbol, a.ts, a.close,
  sum(b.close * pow(19.0 / 21, a.i - b.i) * CASE WHEN b.i = 1 THEN 1 ELSE 2.0 / 21 END) AS value
FROM n a JOIN n b ON a.symbol = b.symbol AND b.i <= a.i GROUP BY a.symbol, a.ts, a.close
"""
