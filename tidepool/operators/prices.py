"""Daily price history: validation and deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRICE_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume"]


def broken_rule(open_: Column, high: Column, low: Column, close: Column) -> Column:
    """Name of the first price rule a bar breaks, or null."""
    prices = [open_, high, low, close]
    missing = prices[0].isNull()
    for p in prices[1:]:
        missing = missing | p.isNull()
    not_positive = (open_ <= 0) | (high <= 0) | (low <= 0) | (close <= 0)
    return (F.when(missing, "null_price")
            .when(not_positive, "not_positive")
            .when(low > F.least(open_, close), "low_above_body")
            .when(high < F.greatest(open_, close), "high_below_body"))


def with_rule(history: DataFrame) -> DataFrame:
    return history.withColumn("rule", broken_rule(F.col("open"), F.col("high"),
                                                  F.col("low"), F.col("close")))


def rejected_rows(history: DataFrame) -> DataFrame:
    """Rows that break a price rule, with the rule."""
    return with_rule(history).where(F.col("rule").isNotNull())


def clean_history(history: DataFrame) -> DataFrame:
    """Accepted rows, one per (symbol, ts); rows sharing that pair are equal."""
    return (with_rule(history).where(F.col("rule").isNull())
            .select(*PRICE_COLUMNS).dropDuplicates(["symbol", "ts"]))


def daily_bars(minutes: DataFrame) -> DataFrame:
    """One-minute bars (one per symbol and ts) rolled up per UTC day, stamped
    21:00 UTC like the price history."""
    day = F.floor(F.unix_seconds("ts") / F.lit(86_400))
    return (minutes.groupBy("symbol", day.alias("_day"))
            .agg(F.min_by("open", "ts").alias("open"), F.max("high").alias("high"),
                 F.min("low").alias("low"), F.max_by("close", "ts").alias("close"),
                 F.sum("volume").alias("volume"))
            .withColumn("ts", F.timestamp_seconds(F.col("_day") * 86_400 + 21 * 3_600))
            .select(*PRICE_COLUMNS))


def merge_daily(history: DataFrame, daily: DataFrame) -> DataFrame:
    """``history`` with the accepted rows of ``daily`` in place of its own for
    the same (symbol, ts).  Merging the same bars again changes nothing."""
    both = (clean_history(history).withColumn("_newer", F.lit(0))
            .unionByName(clean_history(daily).withColumn("_newer", F.lit(1))))
    values = [c for c in PRICE_COLUMNS if c not in ("symbol", "ts")]
    return both.groupBy("symbol", "ts").agg(*[F.max_by(c, "_newer").alias(c) for c in values])
