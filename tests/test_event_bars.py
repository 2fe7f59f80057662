"""The crossover strategy on hourly bars derived from the events table.

Each event type is a symbol; an event's price in cents is
100000 + round(value * 100); an hour's bar takes the first and last price
by event_id, the extremes, and the event count as volume.  The expected
figures were computed independently for these bars.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tidepool.operators import backtest as B


def hourly_bars(spark, base: str):
    ev = spark.read.parquet(f"{base}/events.parquet")
    price = (F.lit(100000) + F.round(F.col("value") * 100)).cast("double")
    hour = F.date_trunc("hour", F.col("ts").cast("timestamp"))
    return (ev.select(F.col("event_type").alias("symbol"), hour.alias("ts"), "event_id", price.alias("p"))
            .groupBy("symbol", "ts")
            .agg(F.min_by("p", "event_id").alias("open"), F.max("p").alias("high"),
                 F.min("p").alias("low"), F.max_by("p", "event_id").alias("close"),
                 F.count(F.lit(1)).cast("double").alias("volume")))


def test_crossover_strategy_on_event_bars(spark, data_dir):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        bars = hourly_bars(spark, f"{data_dir}/sf0.01").persist()
        assert bars.count() == 3385
        sides = {r["side"]: r["count"] for r in B.signals(bars).groupBy("side").count().collect()}
        assert sides == {"buy": 292, "sell": 291}
        ledger = B.trade_ledger(bars)
        assert ledger.count() == 580 and ledger.where("ret IS NOT NULL").count() == 575
        equity = {r["symbol"]: round(r["final_equity"], 2) for r in B.backtest(bars).collect()}
        assert equity == {"click": 2145.17, "error": 2093.34, "purchase": 2616.30,
                          "signup": 1294.73, "view": 22117.45}
        bars.unpersist()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
