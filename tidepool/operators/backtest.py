"""Moving-average indicators, crossover signals, trades and backtests.

All of it is window functions over each symbol's bars in time order.  A
symbol's history is one row per trading day, so a window partition is
bounded by the calendar; data grows by adding symbols, which spreads over
partitions.  Every window here partitions by the same keys, so after the
first exchange the plan reuses that partitioning for all later steps.

Crossings are decided on integer cents so that no floating-point rounding
can flip a tie: with sums S_f and S_s of the last ``fast`` and ``slow``
closes, the sign of ``slow * S_f - fast * S_s`` is the sign of
``sma_fast - sma_slow``.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.time import utc_date

COMMISSION = 0.002
START_CASH = 10_000.0
FAST, SLOW = 10, 20
# Grid of average lengths for parameter sweeps: fast in (5, 10, 20) and
# slow in (20, 50, 100), pairs with fast < slow.
SWEEP_PAIRS = [(f, s) for f in (5, 10, 20) for s in (20, 50, 100) if f < s]


def _w(keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("ts")


def cents(price: Column) -> Column:
    """A whole-cent price as an exact integer."""
    return F.round(price * 100).cast("long")


def as_written(price: Column) -> Column:
    """A price as an exact decimal; null if it has more than 16 digits before
    the point or 17 after it."""
    exact = price.try_cast("decimal(33,17)")
    return F.when(exact.cast("double") == price, exact)


def with_moving_sums(bars: DataFrame, lengths: list[int], keys: list[str],
                     exact: Callable[[Column], Column] = cents) -> DataFrame:
    """Add ``n_<k>`` (bars in frame) and ``s_<k>`` (sum of the closes made
    ``exact``) for each length k, over the k most recent bars."""
    cols = []
    for k in sorted(set(lengths)):
        frame = _w(keys).rowsBetween(-(k - 1), 0)
        cols += [F.count(F.lit(1)).over(frame).alias(f"n_{k}"),
                 F.sum(exact(F.col("close"))).over(frame).alias(f"s_{k}")]
    return bars.select("*", *cols)


def cross_sign(fast: int, slow: int) -> Column:
    """Sign of sma_fast - sma_slow, null until both frames are full."""
    full = (F.col(f"n_{fast}") == fast) & (F.col(f"n_{slow}") == slow)
    ahead, behind = F.lit(slow) * F.col(f"s_{fast}"), F.lit(fast) * F.col(f"s_{slow}")
    # A comparison is exact where the difference of two wide decimals is rounded.
    return F.when(full, F.when(ahead > behind, 1).when(ahead < behind, -1).otherwise(0))


def sma(bars: DataFrame, lengths: tuple[int, ...] = (FAST, SLOW),
        keys: list[str] | None = None) -> DataFrame:
    """Mean close over the last k bars for each k; null until k bars exist."""
    keys = keys or ["symbol"]
    cols = []
    for k in lengths:
        frame = _w(keys).rowsBetween(-(k - 1), 0)
        cols.append(F.when(F.count(F.lit(1)).over(frame) == k,
                           F.avg("close").over(frame)).alias(f"sma{k}"))
    return bars.select(*keys, "ts", "close", *cols)


def with_signals(bars: DataFrame, fast: int = FAST, slow: int = SLOW,
                 keys: list[str] | None = None, sign_col: str | None = None) -> DataFrame:
    """Bars with ``side``: 'buy' where the fast average crosses above the
    slow one, 'sell' on the reverse, null elsewhere.  A zero difference is
    no cross on either side of it.  ``sign_col`` names a precomputed sign."""
    keys = keys or ["symbol"]
    if sign_col is None:
        bars = with_moving_sums(bars, [fast, slow], keys).withColumn("_sign", cross_sign(fast, slow))
        sign_col = "_sign"
    prev = F.lag(sign_col).over(_w(keys))
    side = (F.when((prev < 0) & (F.col(sign_col) > 0), "buy")
            .when((prev > 0) & (F.col(sign_col) < 0), "sell"))
    return bars.withColumn("side", side)


def live_signals(bars: DataFrame, fast: int = FAST, slow: int = SLOW) -> DataFrame:
    """Crossover signals of one-minute bars, whose closes may have fractions
    of a cent, with the close of the bar.  Bars whose close has no exact
    decimal (see ``as_written``) are left out."""
    usable = bars.where(as_written(F.col("close")).isNotNull())
    # Spark rounds products of wider decimals.
    sums = {f"s_{k}": F.col(f"s_{k}").cast("decimal(35,17)") for k in (fast, slow)}
    signed = (with_moving_sums(usable, [fast, slow], ["symbol"], as_written).withColumns(sums)
              .withColumn("_sign", cross_sign(fast, slow)))
    return (with_signals(signed, sign_col="_sign").where(F.col("side").isNotNull())
            .select("symbol", "ts", "side", "close"))


def signals(bars: DataFrame, fast: int = FAST, slow: int = SLOW) -> DataFrame:
    """One row per crossover signal."""
    return (with_signals(bars, fast, slow).where(F.col("side").isNotNull())
            .select("symbol", "ts", "side"))


def trades_from_signals(marked: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Trades from bars marked with ``side``: each signal fills at the next
    bar's open; a trade closes when the next one opens; the last stays open.
    A signal on a symbol's last bar never fills."""
    keys = keys or ["symbol"]
    w = _w(keys)
    fills = (marked.select(*keys, "side",
                           F.lead("ts").over(w).alias("entry_ts"),
                           F.lead("open").over(w).alias("entry_price"))
             .where(F.col("side").isNotNull() & F.col("entry_ts").isNotNull())
             .select(*keys, "entry_ts",
                     F.when(F.col("side") == "buy", 1).otherwise(-1).alias("side"),
                     "entry_price"))
    wt = Window.partitionBy(*keys).orderBy("entry_ts")
    ledger = fills.select("*", F.lead("entry_ts").over(wt).alias("exit_ts"),
                          F.lead("entry_price").over(wt).alias("exit_price"))
    r = F.col("exit_price") / F.col("entry_price")
    ret = F.col("side") * (r - 1) - F.lit(COMMISSION) * (1 + r)
    return ledger.withColumn("ret", ret)


def trade_ledger(bars: DataFrame, fast: int = FAST, slow: int = SLOW) -> DataFrame:
    return trades_from_signals(with_signals(bars, fast, slow))


def summarize(trades: DataFrame, universe: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per key: trade count, closed trades, win rate, final equity and
    maximum drawdown, compounding closed trades in entry order from the
    starting cash.  Equity is 0 from the first return of -100% or worse.
    Keys of ``universe`` without trades get the untouched starting cash.

    One running window over the trades and one aggregation: the open last
    trade has no return, which the running product, maximum and the
    closed-only aggregates all skip.
    """
    keys = keys or ["symbol"]
    run = Window.partitionBy(*keys).orderBy("entry_ts") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closed = F.col("ret").isNotNull()
    ruined = F.max((F.col("ret") <= -1).cast("int")).over(run) == 1
    growth = F.product(1 + F.col("ret")).over(run)
    equity = F.when(closed, F.when(ruined, F.lit(0.0)).otherwise(F.lit(START_CASH) * growth))
    path = trades.select(*keys, "entry_ts", "ret", equity.alias("equity"))
    peak = F.greatest(F.lit(START_CASH), F.max("equity").over(run))
    path = path.withColumn("drawdown", 1 - F.col("equity") / peak)
    stats = path.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trades"),
        F.count("ret").alias("closed_trades"),
        F.avg(F.when(closed, (F.col("ret") > 0).cast("double"))).alias("win_rate"),
        F.max_by("equity", F.when(closed, F.col("entry_ts"))).alias("final_equity"),
        F.max("drawdown").alias("max_drawdown"))
    return (universe.select(*keys).distinct()
            .join(stats, keys, "left")
            .select(*keys,
                    F.coalesce("trades", F.lit(0)).cast("bigint").alias("trades"),
                    F.coalesce("closed_trades", F.lit(0)).cast("bigint").alias("closed_trades"),
                    "win_rate",
                    F.coalesce("final_equity", F.lit(START_CASH)).alias("final_equity"),
                    F.coalesce("max_drawdown", F.lit(0.0)).alias("max_drawdown")))


def backtest(bars: DataFrame, fast: int = FAST, slow: int = SLOW) -> DataFrame:
    return summarize(trade_ledger(bars, fast, slow), bars)


def equity_curve(bars: DataFrame, fast: int = FAST, slow: int = SLOW) -> DataFrame:
    """Per bar: the position held, the equity realised by closed trades, the
    equity with the open trade at the bar's close, and the drawdown from the
    highest equity so far.

    A trade opens at the bar after its signal and closes the one before it,
    so every value is a running window over the symbol's bars.
    """
    w = _w(["symbol"])
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    fill = F.lag("side").over(w)
    filled = with_signals(bars, fast, slow).select("symbol", "ts", "close", F.when(
        fill.isNotNull(), F.struct(F.when(fill == "buy", 1).otherwise(-1).alias("side"),
                                   F.col("open").alias("price"))).alias("opened"))
    held = filled.select("*", F.last("opened", ignorenulls=True).over(run).alias("trade"),
                         F.last("opened", ignorenulls=True).over(earlier).alias("closed"))
    r = F.col("opened.price") / F.col("closed.price")
    ret = F.col("closed.side") * (r - 1) - F.lit(COMMISSION) * (1 + r)
    returns = held.withColumn("ret", ret)
    ruined = F.coalesce(F.max((F.col("ret") <= -1).cast("int")).over(run), F.lit(0)) == 1
    growth = F.coalesce(F.product(1 + F.col("ret")).over(run), F.lit(1.0))
    realised = returns.select(
        "symbol", "ts", "close", "trade", F.coalesce("trade.side", F.lit(0)).alias("position"),
        F.when(ruined, F.lit(0.0)).otherwise(F.lit(START_CASH) * growth).alias("realised"))
    open_return = F.col("position") * (F.col("close") / F.col("trade.price") - 1) - F.lit(COMMISSION)
    equity = (F.when(F.col("position") == 0, F.col("realised"))
              .otherwise(F.greatest(F.lit(0.0), F.col("realised") * (1 + open_return))))
    curve = realised.select("symbol", "ts", "position", "realised", equity.alias("equity"))
    peak = F.greatest(F.lit(START_CASH), F.max("equity").over(run))
    return curve.withColumn("drawdown", 1 - F.col("equity") / peak)


def _grid(pairs: list[tuple[int, int]]) -> Column:
    return F.array(*[F.struct(F.lit(f).alias("fast"), F.lit(s).alias("slow")) for f, s in pairs])


def sweep_trades(bars: DataFrame, pairs: list[tuple[int, int]]) -> DataFrame:
    """The trades of every (fast, slow) pair on every symbol in one pass.

    One window pass per symbol computes the moving sums for all lengths,
    the crossing sign of every pair (as an array), the previous bar's signs
    and the next bar's fill.  Only bars where some pair crosses are then
    exploded into per-pair signal rows, so the per-pair windows sort
    signals, not bars.  Hash partitioning on symbol already clusters
    (symbol, fast, slow), so those windows add no shuffle.
    """
    lengths = sorted({n for p in pairs for n in p})
    w = _w(["symbol"])
    summed = with_moving_sums(bars, lengths, ["symbol"])
    signs = F.array(*[cross_sign(f, s) for f, s in pairs])
    marked = summed.select("symbol", "ts", signs.alias("signs"),
                           F.lag(signs).over(w).alias("prev"),
                           F.lead("ts").over(w).alias("entry_ts"),
                           F.lead("open").over(w).alias("entry_price"))
    sides = F.transform(F.arrays_zip("signs", "prev"), lambda z: (
        F.when((z["prev"] < 0) & (z["signs"] > 0), F.lit(1))
        .when((z["prev"] > 0) & (z["signs"] < 0), F.lit(-1))))
    fills = (marked.where(F.col("entry_ts").isNotNull())
             .select("symbol", "entry_ts", "entry_price",
                     F.arrays_zip(_grid(pairs).alias("pair"), sides.alias("side")).alias("z"))
             .where(F.exists("z", lambda e: e["side"].isNotNull()))
             .select("symbol", "entry_ts", "entry_price", F.explode("z").alias("e"))
             .where(F.col("e.side").isNotNull())
             .select("symbol", F.col("e.pair.fast").alias("fast"), F.col("e.pair.slow").alias("slow"),
                     "entry_ts", F.col("e.side").alias("side"), "entry_price"))
    wt = Window.partitionBy("symbol", "fast", "slow").orderBy("entry_ts")
    r = F.lead("entry_price").over(wt) / F.col("entry_price")
    return fills.withColumns({"ret": F.col("side") * (r - 1) - F.lit(COMMISSION) * (1 + r),
                              "exit_ts": F.lead("entry_ts").over(wt)})


def parameter_sweep(bars: DataFrame, pairs: list[tuple[int, int]] | None = None) -> DataFrame:
    """Backtest every (fast, slow) pair on every symbol."""
    pairs = pairs or SWEEP_PAIRS
    keys = ["symbol", "fast", "slow"]
    universe = (bars.select("symbol").distinct()
                .select("symbol", F.explode(_grid(pairs)).alias("p"))
                .select("symbol", "p.fast", "p.slow"))
    return summarize(sweep_trades(bars, pairs), universe, keys).select(*keys, "trades", "final_equity")


def walk_forward(bars: DataFrame, pairs: list[tuple[int, int]] | None = None) -> DataFrame:
    """Trade each year the pair of lengths that did best before it.

    ``symbol, year, fast, slow, trades, growth`` for every UTC year with a bar
    but a symbol's first.  A pair's record is the growth of its trades closed
    before the year, so no choice knows later prices.  Equal records (to nine
    decimals) go to the smaller fast, then the smaller slow length.  ``trades``
    and ``growth`` are those of the chosen pair's trades opened in the year;
    trades that never close are left out.

    Trades become one row for each pair and year before the records are
    added up, so the last window sorts years, not trades.
    """
    pairs = pairs or SWEEP_PAIRS
    keys = ["symbol", "fast", "slow"]

    def year(ts: str) -> Column:
        return F.year(utc_date(F.col(ts))).alias("year")

    def growth(name: str) -> Column:
        """The product of ``name``; 1 without any, 0 from a loss of everything on."""
        return F.when(F.min(name) <= 0, 0.0).otherwise(F.coalesce(F.product(name), F.lit(1.0)))

    factor, none = 1 + F.col("ret"), F.lit(None).cast("double")
    sides = F.array(F.struct(year("exit_ts"), factor.alias("closed"), none.alias("opened")),
                    F.struct(year("entry_ts"), none.alias("closed"), factor.alias("opened")))
    traded = (sweep_trades(bars, pairs).where(F.col("ret").isNotNull())
              .select(*keys, F.explode(sides).alias("t")).select(*keys, "t.*"))
    calendar = (bars.select("symbol", year("ts")).distinct()
                .select("symbol", "year", F.explode(_grid(pairs)).alias("p"))
                .select("symbol", "p.fast", "p.slow", "year", none.alias("closed"), none.alias("opened")))
    yearly = traded.union(calendar).groupBy(*keys, "year").agg(
        growth("closed").alias("closed"), F.count("opened").alias("trades"), growth("opened").alias("growth"))
    before = Window.partitionBy(*keys).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    scored = yearly.withColumn("score", F.round(F.product("closed").over(before), 9))
    best = F.max(F.struct("score", -F.col("fast"), -F.col("slow"), "fast", "slow", "trades", "growth"))
    return (scored.where(F.col("score").isNotNull()).groupBy("symbol", "year").agg(best.alias("best"))
            .select("symbol", "year", "best.fast", "best.slow", "best.trades", "best.growth"))


def rolling_volatility(bars: DataFrame, window: int = 20) -> DataFrame:
    """Daily log return and its sample standard deviation over the last
    ``window`` returns (null until that many exist)."""
    w = _w(["symbol"])
    ret = F.ln(F.col("close") / F.lag("close").over(w))
    with_ret = bars.select("symbol", "ts", ret.alias("ret"))
    frame = w.rowsBetween(-(window - 1), 0)
    vol = F.when(F.count("ret").over(frame) == window, F.stddev_samp("ret").over(frame))
    return with_ret.select("symbol", "ts", "ret", vol.alias(f"vol{window}"))


def order_messages(sigs: DataFrame) -> DataFrame:
    """Order messages keyed by symbol with the side as value, and the log
    line for each."""
    return sigs.select("symbol", "ts", F.col("symbol").alias("key"), F.col("side").alias("value"),
                       F.concat(F.lit("Send Order "), F.col("symbol"), F.lit(" to "),
                                F.col("side")).alias("line"))


def apply_series_indicator(bars: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                           schema: T.StructType | str) -> DataFrame:
    """Run a user function over each symbol's whole series, in time order.

    For indicators that window functions cannot express.  The function
    receives one symbol's bars as a pandas DataFrame sorted by ts and
    returns rows of ``schema``.  Arrow moves each series in batches.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(pdf.sort_values("ts", kind="stable").reset_index(drop=True))
    return bars.groupBy("symbol").applyInPandas(run, schema)


def exponential_average(closes: pd.Series, length: int = 20) -> pd.Series:
    """Exponential average that starts at the first close."""
    return closes.ewm(span=length, adjust=False).mean()


def series_indicator(bars: DataFrame,
                     indicator: Callable[[pd.Series], pd.Series] = exponential_average) -> DataFrame:
    """``symbol, ts, close, value`` with what ``indicator`` returns for a symbol's
    closes in time order: one value, or null, per bar."""
    def add_value(series: pd.DataFrame) -> pd.DataFrame:
        return series.assign(value=indicator(series["close"]))
    return apply_series_indicator(bars.select("symbol", "ts", "close"), add_value,
                                  "symbol string, ts timestamp, close double, value double")
