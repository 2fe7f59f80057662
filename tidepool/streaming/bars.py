"""Streaming jobs over latest-bar responses."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators import backtest as B
from tidepool.operators import bars as BR
from tidepool.sinks.tables import KeyedTable, append_with_batch, numbered_folders
from tidepool.sinks.topics import as_messages, publish
from tidepool.functions.json import record_json
from tidepool.functions.time import utc_date

BARS = ("poll_id bigint, polled_at timestamp, symbol string, ts timestamp, open double, high double,"
        " low double, close double, volume double, batch_id int, day date")


def rollup_query(polls: DataFrame, root: str, size: str = "10 seconds",
                 expiry: str = "60 seconds", available_now: bool = True):
    """Tumbling OHLCV windows per symbol, updated windows upserted into a
    table keyed by (symbol, window_start).  The watermark trails the newest
    bar by ``expiry``; later bars for closed windows are dropped and the
    windows' state is evicted."""
    rolled = BR.stream_window_rollup(BR.normalize(polls), size, expiry)
    table = KeyedTable(f"{root}/bar_windows", ["symbol", "window_start"])
    w = (rolled.writeStream.outputMode("update")
         .option("checkpointLocation", f"{root}/checkpoints/bar_windows")
         .foreachBatch(table.write_batch))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def poll_windows_query(polls: DataFrame, root: str, size: str = "10 seconds",
                       expiry_seconds: int = 60, available_now: bool = True):
    """Tumbling OHLCV windows whose watermark moves with every poll, however
    the polls are cut into micro-batches.

    A batch writes its bars that came on time to ``root/on_time``, together
    with those of windows that were still open before it; the newest bar is
    always among them and so carries the watermark on.  The windows of these
    bars are upserted into ``root/bar_windows``.
    """
    on_time = f"{root}/on_time"
    table = KeyedTable(f"{root}/bar_windows", ["symbol", "window_start"])

    def roll(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bars = BR.normalize(batch).select("symbol", "ts", "poll_id", *BR.OHLCV)
        earlier = [n for n in numbered_folders(spark, on_time, "batch_id") if n < batch_id]
        if earlier:
            before = spark.read.parquet(f"{on_time}/batch_id={earlier[-1]}")
            newest = F.timestamp_micros(F.lit(before.agg(F.unix_micros(F.max("ts"))).first()[0]).cast("bigint"))
            bars = bars.unionByName(before.where(BR.is_open(F.col("ts"), newest, size, expiry_seconds))
                                    .select(*bars.columns))
        append_with_batch(on_time)(BR.on_time_bars(bars, size, expiry_seconds), batch_id)
        kept = spark.read.parquet(f"{on_time}/batch_id={batch_id}")
        table.write_batch(BR.roll_up(kept, F.window("ts", size)), batch_id)

    w = (polls.writeStream.option("checkpointLocation", f"{root}/checkpoints/poll_windows")
         .foreachBatch(roll))
    return (w.trigger(availableNow=True) if available_now else w).start()


def ingest_query(polls: DataFrame, root: str, kafka_bootstrap: str | None = None,
                 available_now: bool = True):
    """Bar ingestion as one query over the landed polls:

    * bodies that are not a JSON object go to ``root/bad_bodies``;
    * the bar table ``root/bars`` is upserted on (symbol, ts), with the
      earliest poll time of each bar, also when that poll comes late;
    * each bar is published once to the bar topic as JSON.

    A bar is new if the table did not have it before this batch, however long
    ago its time is.  A retried batch leaves out its own earlier rows and so
    writes the same again; Kafka receives its messages a second time.
    """
    table = KeyedTable(f"{root}/bars", ["symbol", "ts"])
    quarantine = append_with_batch(f"{root}/bad_bodies")
    publish_batch = append_with_batch(f"{root}/bars_topic")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        quarantine(batch.where(BR.body_entries().isNull()).select("poll_id", "polled_at", "body"), batch_id)
        found = BR.distinct_bars(BR.normalize(batch))
        known = table.read(batch.sparkSession, before=batch_id)
        if known is not None:
            seen = known.select("symbol", "ts", F.col("first_polled_at").alias("seen_at"))
            found = found.join(seen, ["symbol", "ts"], "left")
        else:
            found = found.withColumn("seen_at", F.lit(None).cast("timestamp"))
        changed = found.where("seen_at IS NULL OR first_polled_at < seen_at")
        table.write_batch(changed.withColumn("is_new", F.col("seen_at").isNull()).drop("seen_at"), batch_id)
        messages = _bar_messages(table.batch(batch.sparkSession, batch_id).where("is_new"))
        if kafka_bootstrap:
            publish(messages, "", kafka_bootstrap)
        else:
            publish_batch(messages, batch_id)

    w = (polls.writeStream.option("checkpointLocation", f"{root}/checkpoints/bars")
         .foreachBatch(ingest))
    return (w.trigger(availableNow=True) if available_now else w).start()


def _bar_messages(bars: DataFrame) -> DataFrame:
    time = F.date_format(F.to_utc_timestamp("ts", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    value = record_json(Name=F.col("symbol"), datetime=time, Open=F.col("open"),
                        High=F.col("high"), Low=F.col("low"), Close=F.col("close"),
                        Volume=F.col("volume"))
    return as_messages(bars, value, value, "bars", keep=("symbol", "ts"))


def bars_to_recompute(stored: DataFrame, added: DataFrame, reach: int = B.SLOW) -> tuple[DataFrame, DataFrame]:
    """The bars around each symbol's ``added`` ones, and the stretch (``symbol, first,
    last``) whose averages or crossings these can move.

    There are ``reach`` bars before and after the added ones, or all that exist.
    ``stored`` is read by ``day``, in a range that grows until it holds enough.
    """
    new = added.groupBy("symbol").agg(F.min("ts").alias("first"), F.max("ts").alias("newest"))
    oldest, latest = stored.agg(F.min("day"), F.max("day")).first()
    start, end = added.agg(F.min("day"), F.max("day")).first()
    if start is None:
        return BR.distinct_bars(stored.limit(0)), new.select("symbol", "first", F.col("newest").alias("last"))
    margin = datetime.timedelta(days=1)
    while True:
        whole = start - margin <= oldest and end + margin >= latest
        days = F.lit(True) if whole else F.col("day").between(start - margin, end + margin)
        near = BR.distinct_bars(stored.where(days & B.as_written(F.col("close")).isNotNull())
                                .join(new.select("symbol"), "symbol", "left_semi"))
        placed = near.join(new, "symbol")
        around = placed.groupBy("symbol").agg(F.count_if(F.col("ts") < F.col("first")).alias("before"),
                                              F.count_if(F.col("ts") > F.col("newest")).alias("after"))
        # Few bars after the new ones are enough where no later day exists.
        short = (F.col("before") < reach) | (F.lit(end + margin < latest)
                                             & (F.col("after") < reach))
        if whole or around.where(short).isEmpty():
            break
        margin *= 4
    later = Window.partitionBy("symbol").orderBy("ts")
    until = (placed.where("ts > newest").withColumn("n", F.row_number().over(later)).where(F.col("n") <= reach)
             .groupBy("symbol").agg(F.max("ts").alias("last")))
    moved = new.join(until, "symbol", "left").select("symbol", "first", F.coalesce("last", "newest").alias("last"))
    return near, moved


def live_orders_query(polls: DataFrame, root: str, available_now: bool = True):
    """Orders for the crossover signals of the live one-minute bars.

    Each micro-batch adds its bars to ``root/bars``, by day, and computes the
    signals that they can move again: from a symbol's first new bar to the last
    average that its last new bar is in.  Only the days around these bars are
    read, however long the history.  Only differences from the order table ``root/orders`` are written and
    published to ``root/orders_topic``, keyed by symbol: a new or turned signal
    with its side, an overturned one with ``cancel``.  A batch leaves its own
    earlier rows out of the comparison, so that a retry publishes the same.
    Bars whose close is too large or too finely divided to be compared exactly
    are written to ``root/rejected_prices`` and give no signal.
    """
    bars = f"{root}/bars"
    orders = KeyedTable(f"{root}/orders", ["symbol", "ts"])

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (BR.normalize(batch).drop("t").withColumn("day", utc_date(F.col("ts")))
         .write.mode("overwrite").partitionBy("day").parquet(f"{bars}/batch_id={batch_id}"))
        stored = (spark.read.schema(BARS).option("basePath", bars).parquet(
            *(f"{bars}/batch_id={n}" for n in numbered_folders(spark, bars, "batch_id") if n <= batch_id)))
        added = stored.where(F.col("batch_id") == batch_id)
        append_with_batch(f"{root}/rejected_prices")(added.where(B.as_written(F.col("close")).isNull()), batch_id)
        near, moved = bars_to_recompute(stored, added.where(B.as_written(F.col("close")).isNotNull()))
        inside = (F.col("ts") >= F.col("first")) & (F.col("ts") <= F.col("last"))
        now = B.live_signals(near).join(moved, "symbol").where(inside).drop("first", "last")
        known = orders.read(spark, before=batch_id)
        if known is None:
            known = now.limit(0)
        known = (known.join(moved, "symbol").where(inside)
                 .select("symbol", "ts", F.col("side").alias("was")))
        changed = (now.join(known, ["symbol", "ts"], "full")
                   .where(~F.col("side").eqNullSafe(F.col("was"))).drop("was"))
        orders.write_batch(changed, batch_id)
        append_with_batch(f"{root}/orders_topic")(
            as_messages(orders.batch(spark, batch_id), F.col("symbol"),
                        F.coalesce("side", F.lit("cancel")), "orders", keep=("ts",)), batch_id)

    w = (polls.writeStream.option("checkpointLocation", f"{root}/checkpoints/orders")
         .foreachBatch(update))
    return (w.trigger(availableNow=True) if available_now else w).start()
