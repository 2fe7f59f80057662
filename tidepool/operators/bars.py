"""Latest-bar API responses: normalising, deduplicating and rolling up.

A response maps each symbol to its latest one-minute bar
``{"t", "o", "h", "l", "c", "v", ...}``.  The same bar comes back in many
polls until the next minute closes, so the bar table is keyed on
(symbol, ts) and keeps the first poll that returned each bar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions import json as J
from tidepool.operators.frames import bind
from tidepool.operators.sequence import prior_running_max

# Bar times are UTC, written with a trailing Z.
BAR_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"
OHLCV = ["open", "high", "low", "close", "volume"]
_SOURCE_FIELDS = {"open": "o", "high": "h", "low": "l", "close": "c", "volume": "v"}

# Watch lists up to this size are inlined as an IN list; longer ones are
# joined.
INLINE_SYMBOLS_LIMIT = 10_000


def body_entries() -> Column:
    """The bars of a response by symbol; null if ``body`` is not a JSON object."""
    return J.parse_object(F.col("body"), "map<string, variant>")


def normalize(polls: DataFrame) -> DataFrame:
    """One row per valid (poll, symbol) entry: symbol, the ``t`` text, its
    instant ``ts`` and the five prices and volume.

    Bodies that are not JSON objects give nothing.  An entry is valid when
    ``t`` is a UTC time ``yyyy-MM-ddTHH:mm:ssZ`` and o, h, l, c and v are
    all JSON numbers; other entries are dropped one by one.  Each body is
    parsed once and each bar member's type is computed once.
    """
    exploded = polls.select("poll_id", "polled_at", F.explode(body_entries()).alias("symbol", "bar"))
    members = exploded.select("poll_id", "polled_at", "symbol",
                              *[J.member(F.col("bar"), m).alias(m) for m in ["t", *_SOURCE_FIELDS.values()]])
    t = F.when(J.type_is(F.col("t"), "string"), F.variant_get("t", "$", "string"))
    ts = F.when(t.endswith("Z"), F.try_to_timestamp(t, F.lit(BAR_TIME_FORMAT)))
    fields = {"t": t, "ts": ts}
    valid = F.lit(True)
    for dst, src in _SOURCE_FIELDS.items():
        is_num = J.type_is(F.col(src), "number")
        fields[dst] = F.when(is_num, F.variant_get(src, "$", "double"))
        valid = valid & is_num
    typed = bind(members, ["poll_id", "polled_at", "symbol"], **fields, _valid=valid)
    return typed.where(F.col("_valid") & F.col("ts").isNotNull()).drop("_valid")


def as_records(bars: DataFrame) -> DataFrame:
    """Bars with the record field names used on the bar topic."""
    return bars.select("poll_id", F.col("symbol").alias("Name"), F.col("t").alias("datetime"), "ts",
                       F.col("open").alias("Open"), F.col("high").alias("High"),
                       F.col("low").alias("Low"), F.col("close").alias("Close"),
                       F.col("volume").alias("Volume"))


def distinct_bars(bars: DataFrame) -> DataFrame:
    """One row per (symbol, ts): the bar as first polled, with the time of
    that poll.  Copies of a bar are equal, so each value is taken by its
    own ``min_by``; fixed-width buffers keep this a hash aggregation."""
    return (bars.groupBy("symbol", "ts")
            .agg(*[F.min_by(c, "poll_id").alias(c) for c in OHLCV],
                 F.min("polled_at").alias("first_polled_at")))


def latest_bars(bars: DataFrame) -> DataFrame:
    """Newest bar per symbol.  Copies of a bar are equal, so this needs no
    deduplication: one partial ``max_by`` per task, then one row per symbol."""
    return (bars.groupBy("symbol")
            .agg(F.max("ts").alias("ts"), *[F.max_by(c, "ts").alias(c) for c in OHLCV]))


def only_symbols(bars: DataFrame, symbols: list[str]) -> DataFrame:
    """Bars of the listed symbols (exact match).  Applied before
    deduplication, the filter shrinks the shuffle."""
    wanted = sorted({s for s in symbols if s is not None})
    if len(wanted) <= INLINE_SYMBOLS_LIMIT:
        return bars.where(F.col("symbol").isin(wanted))
    spark = bars.sparkSession
    return bars.join(spark.createDataFrame([(s,) for s in wanted], "symbol string"),
                     "symbol", "left_semi")


def roll_up(kept: DataFrame, window: Column) -> DataFrame:
    """Open, high, low, close, volume and number of bars per symbol and window."""
    return (kept.groupBy("symbol", window.alias("w"))
            .agg(F.min_by("open", "ts").alias("open"), F.max("high").alias("high"),
                 F.min("low").alias("low"), F.max_by("close", "ts").alias("close"),
                 F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("bars"))
            .select("symbol", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"),
                    "open", "high", "low", "close", "volume", "bars"))


# Polls per piece when scanning bars in arrival order.
ARRIVAL_PIECE = 1 << 16


def on_time_bars(bars: DataFrame, size: str = "10 seconds", expiry_seconds: int = 60) -> DataFrame:
    """Each bar at its first arrival, without those that came too late for a
    stream that reads one poll at a time.

    The watermark before a poll is the newest bar time of all earlier polls
    less ``expiry_seconds``; a bar whose window has ended by then arrived too
    late.  A bar seen in an earlier poll first arrived in an earlier poll, so
    that newest time is the largest ts among bars whose first arrival is
    earlier: a running maximum over the deduplicated bars in arrival order,
    computed piecewise (see ``prior_running_max``).
    """
    first = (bars.groupBy("symbol", "ts")
             .agg(F.min("poll_id").alias("first_poll"),
                  *[F.min_by(c, "poll_id").alias(c) for c in OHLCV]))
    marked = prior_running_max(first, [], "first_poll", "ts", "newest_before", ARRIVAL_PIECE)
    return (marked.where(F.col("newest_before").isNull()
                         | is_open(F.col("ts"), F.col("newest_before"), size, expiry_seconds))
            .select("symbol", "ts", F.col("first_poll").alias("poll_id"), *OHLCV))


def is_open(ts: Column, newest: Column, size: str = "10 seconds", expiry_seconds: int = 60) -> Column:
    """Whether the window of a bar at ``ts`` still takes bars once ``newest`` was seen."""
    return F.window(ts, size).end > newest - F.make_dt_interval(secs=F.lit(expiry_seconds))


def window_rollup(bars: DataFrame, size: str = "10 seconds",
                  expiry_seconds: int = 60) -> DataFrame:
    """Tumbling OHLCV roll-up per symbol over the bars that came on time."""
    return roll_up(on_time_bars(bars, size, expiry_seconds), F.window("ts", size))


def stream_window_rollup(bars: DataFrame, size: str = "10 seconds",
                         expiry: str = "60 seconds") -> DataFrame:
    """The same roll-up on a stream of bars: the watermark drops windows
    ``expiry`` behind the newest bar and evicts their state."""
    deduped = (bars.withWatermark("ts", expiry)
               .dropDuplicatesWithinWatermark(["symbol", "ts"]))
    return roll_up(deduped, F.window("ts", size))
