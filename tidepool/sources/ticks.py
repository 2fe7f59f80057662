"""Generated rows on a schedule, for heartbeats, greetings and test load.

``tick_stream`` emits ``rows_per_tick`` rows per trigger interval with the
tick's time and a zero-based index; ``tick_batch`` produces the same rows
for a fixed number of ticks from a fixed clock, so replays repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import utc_instant


def tick_stream(spark: SparkSession, rows_per_tick: int, interval: str = "5 seconds") -> DataFrame:
    """A stream of (tick_time, index) rows; use with
    ``trigger(processingTime=interval)``."""
    return (spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", rows_per_tick)
            .option("advanceMillisPerBatch", _millis(interval))
            .load()
            .select(F.col("timestamp").alias("tick_time"),
                    (F.col("value") % F.lit(rows_per_tick)).alias("index")))


def tick_batch(spark: SparkSession, rows_per_tick: int, ticks: int, start: str,
               interval_seconds: int = 5) -> DataFrame:
    """``ticks`` ticks of ``rows_per_tick`` rows starting at ``start``."""
    n = rows_per_tick * ticks
    tick = F.floor(F.col("id") / F.lit(rows_per_tick))
    return spark.range(n).select(
        (F.lit(utc_instant(start)) + F.make_dt_interval(secs=tick * interval_seconds)).alias("tick_time"),
        (F.col("id") % F.lit(rows_per_tick)).alias("index"))


def greeting(tick_time, name: str = "world"):
    """The greeting text a heartbeat sends: 'Hello <name> at <time>'."""
    return F.format_string("Hello %s at %s", F.lit(name), F.date_format(tick_time, "yyyy-MM-dd HH:mm:ss"))


def _millis(interval: str) -> int:
    amount, unit = interval.split()
    scale = {"millisecond": 1, "second": 1000, "minute": 60_000, "hour": 3_600_000}
    return int(float(amount) * scale[unit.rstrip("s")])
