"""Complete jobs: each does its side work (writes tables and quarantines,
publishes to topics, logs, reports progress) under a fresh folder in the
session's checkpoint root and returns its main result read back from what
it wrote.  Reading back the written table also cuts the lineage.

The pure computations these jobs write are in the sibling modules.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.json import record_json
from tidepool.functions.time import instant, utc_date
from tidepool.operators import backtest as B
from tidepool.operators import prices as P
from tidepool.operators import quakes as Q
from tidepool.operators import telemetry as TM
from tidepool.operators import words as W
from tidepool.operators.records import Field, decode_records
from tidepool.plans import market, outputs, quakes, records, telemetry, words
from tidepool.session import rocksdb_state, run_folder
from tidepool.sinks.retries import RetryQueue, recorded_sender
from tidepool.sinks.tables import KeyedTable, append_with_batch, numbered_folders, write_table
from tidepool.sinks.topics import as_messages, publish
from tidepool.sources.backfill import backfill
from tidepool.sources.jdbc import log_rows
from tidepool.sources.topics import stream_topic
from tidepool.streaming import bars as SB
from tidepool.streaming import pageviews as SPV
from tidepool.streaming import quakes as SQ
from tidepool.streaming import telemetry as ST
from tidepool.tables import MESSAGE_KEY, is_dir, read_table, spread, stream_table, table_path

log = logging.getLogger(__name__)


def _polls_stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A stream of landed responses; a table landed as one file (read by
    one task) is spread on poll_id so that bodies are parsed in parallel."""
    polls = stream_table(spark, base, name)
    return polls if is_dir(spark, table_path(base, name)) else polls.repartition("poll_id")


def load_price_history(spark: SparkSession, base: str) -> DataFrame:
    """Clean daily bars written as a table, rejected rows quarantined with
    the rule they break; returns the clean table."""
    out = run_folder(spark, "price_history_load")
    outputs.write_price_history(spark, base, out)
    return spark.read.parquet(f"{out}/price_history")


def run_backtest(spark: SparkSession, base: str) -> DataFrame:
    """The 10/20 crossover backtest with its history, quarantine and trade
    ledger written as tables; returns the per-symbol summary table."""
    out = run_folder(spark, "sma_crossover_backtest")
    outputs.write_backtest(spark, base, out)
    return spark.read.parquet(f"{out}/backtest_summary")


def validate_users(spark: SparkSession, base: str, subject: str = "users") -> DataFrame:
    """Every user message checked against its registered schema, written as
    a table partitioned by ``outcome``: ``accepted`` holds the valid records,
    ``rejected`` the quarantined messages.  Returns the full checked table."""
    out = run_folder(spark, "user_schema_validation")
    checked = records.user_schema_validation(spark, base, subject).withColumn(
        "outcome", F.when(F.col("valid"), "accepted").otherwise("rejected"))
    write_table(checked, f"{out}/{subject}", partition_by=["outcome"])
    return spark.read.schema(checked.schema).parquet(f"{out}/{subject}").drop("outcome")


def snapshot_telemetry(spark: SparkSession, base: str) -> DataFrame:
    """The telemetry snapshot written as a table and as exposition text;
    returns the snapshot table."""
    out = run_folder(spark, "telemetry_exposition")
    outputs.write_exposition(spark, base, out)
    return spark.read.parquet(f"{out}/telemetry_snapshot")


def report_alerts(spark: SparkSession, base: str, start: str = quakes.DEFAULT_START,
                  end: str = quakes.DEFAULT_END, level: str = quakes.DEFAULT_LEVEL) -> DataFrame:
    """The alert report written as a table partitioned by event date;
    returns the report."""
    out = run_folder(spark, "quake_alert_report")
    return outputs.write_alert_report(spark, base, out, start, end, level).drop("event_date")


def publish_orders(spark: SparkSession, base: str, kafka_bootstrap: str | None = None) -> DataFrame:
    """Publish one order per crossover signal to the order topic (keyed by
    symbol), log each order line as the topic is consumed, and return the
    orders."""
    out = run_folder(spark, "order_signal_publish")
    orders = B.order_messages(B.signals(market.clean_bars(spark, base)))
    write_table(orders, f"{out}/orders")
    written = spark.read.parquet(f"{out}/orders")
    publish(as_messages(written, F.col("key"), F.col("value"), "orders"), f"{out}/orders_topic",
            kafka_bootstrap)
    if not kafka_bootstrap:
        log_rows(outputs.order_lines(spark, f"{out}/orders_topic").select("line"), __name__)
    return written


def ingest_bars(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Stream the landed bar responses: quarantine unparseable bodies,
    upsert the bar table on (symbol, ts) and publish each new bar once.
    Returns the bar table.  A run continues where the last one with the same
    ``root`` stopped."""
    root = root or run_folder(spark, "bar_ingest")
    SB.ingest_query(_polls_stream(spark, base, "bar_polls"), root).awaitTermination()
    return KeyedTable(f"{root}/bars", ["symbol", "ts"]).read(spark).drop("is_new")


def ingest_feed(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Stream the landed feed responses: quarantine unusable polls and
    publish one message per record, keyed by the record.  Returns the
    published records with their poll and position.  A run continues where the
    last one with the same ``root`` stopped."""
    root = root or run_folder(spark, "quake_feed_ingest")
    for q in SQ.feed_ingest_queries(_polls_stream(spark, base, "quake_polls"), root):
        q.awaitTermination()
    topic = spark.read.parquet(f"{root}/earthquake_topic")
    return topic.select("poll_id", "pos", F.col("value").cast("string").alias("value"))


def count_kpis(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Stream the telemetry KPI samples into daily counts, reporting the
    running total as the stream runs; returns the daily table.  A run
    continues where the last one with the same ``root`` stopped."""
    root = root or run_folder(spark, "kpi_daily_count")
    ST.kpi_query(stream_table(spark, base, "telemetry"), root).awaitTermination()
    return KeyedTable(f"{root}/kpi_daily", ["day"]).read(spark)


EVENTS = ("event_id string, time bigint, updated bigint, title string, place string, type string, mag double,"
          " magType string, alert string, latitude double, longitude double, event_date date")


def backfill_quakes(spark: SparkSession, base: str, root: str | None = None,
                    start: dt.datetime = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc),
                    end: dt.datetime = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc),
                    slice_days: int = 90) -> DataFrame:
    """Load the earthquakes of a long range of time in consecutive slices, each event
    once, as a table partitioned by event date.  The stored polls answer the
    requests: their latest revisions are laid out by date first, so that a slice
    reads its own days.  A run continues where the last one with the same ``root``
    stopped."""
    root = root or run_folder(spark, "quake_history_backfill")
    feed = f"{root}/feed/version=0"
    if not numbered_folders(spark, f"{root}/feed", "version"):
        latest = Q.latest_revisions(quakes.flat_records(spark, base)).withColumn(
            "event_date", utc_date(instant(F.col("time"))))
        write_table(latest.where("event_date IS NOT NULL").repartition("event_date"), feed, ["event_date"])
    events = spark.read.schema(EVENTS).parquet(feed)

    def request(since: dt.datetime, until: dt.datetime) -> DataFrame:
        first, last = (int(t.timestamp() * 1000) for t in (since, until))
        return events.where(F.col("event_date").between(since.date(), until.date())
                            & (F.col("time") >= first) & (F.col("time") < last))

    return backfill(spark, request, f"{root}/events", start, end, slice_days, ["event_date"]).drop(
        "event_date", "until")


def write_location_history(spark: SparkSession, base: str, tick_seconds: int = 10) -> DataFrame:
    """The history of the location counts, from which the counts as of any tick
    can be read, written as a table."""
    out = run_folder(spark, "quake_location_history")
    flat = Q.flatten(Q.check_polls(read_table(spark, base, "quake_polls")), keep=("polled_at",))
    history = Q.location_history(flat, tick_seconds)
    write_table(history, f"{out}/location_history")
    return spark.read.schema(history.schema).parquet(f"{out}/location_history")


def chart_latencies(spark: SparkSession, base: str, hours: int = 24) -> DataFrame:
    """Latency percentiles of the last 24 hours for every hour, from a table with one
    summary per metric and hour."""
    out = run_folder(spark, "latency_percentiles_rolling")
    summaries = TM.hourly_latencies(telemetry.samples(spark, base))
    write_table(summaries, f"{out}/hourly_latencies")
    return TM.rolling_percentiles(spark.read.schema(summaries.schema).parquet(f"{out}/hourly_latencies"), hours)


def rekey_page_views(spark: SparkSession, base: str, root: str | None = None, partitions: int = 8) -> DataFrame:
    """Stream the page-view topic into one keyed by page id; returns its messages with
    the place that each came from.  A run continues where the last one with the
    same ``root`` stopped."""
    root = root or run_folder(spark, "page_view_rekey")
    SPV.rekey_query(stream_topic(spark, base, "page_views", spread=not is_dir(spark, table_path(base, "page_views"))),
                    root, partitions).awaitTermination()
    return spark.read.parquet(f"{root}/rekeyed").drop("batch_id")


def report_offset_resets(spark: SparkSession, base: str, root: str | None = None, **fold) -> DataFrame:
    """Stream the monitor samples through a stateful function for each topic
    partition, by default one that reports offsets that fall back; returns all
    reports.  ``fold`` may name another function (see ``streaming.telemetry.offset_alerts``).
    A run continues where the last one with the same ``root`` stopped."""
    root = root or run_folder(spark, "offset_reset_alerts")
    alerts = ST.offset_alerts(stream_table(spark, base, "telemetry"), **fold)
    with rocksdb_state(spark):
        (alerts.writeStream.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True)
         .foreachBatch(append_with_batch(f"{root}/alerts")).start().awaitTermination())
    return spark.read.schema(alerts.schema).parquet(f"{root}/alerts").select(alerts.columns)


def run_agents(spark: SparkSession, base: str, suffix: str = "YOLO") -> DataFrame:
    """The two test agents over the posts: the unchanged texts are
    forwarded to a second output table, and the texts with ``suffix``
    appended are returned."""
    out = run_folder(spark, "agent_map_forward")
    _, forwarded = W.map_and_forward(words.post_texts(spark, base), suffix)
    write_table(forwarded, f"{out}/forwarded")
    emitted, _ = W.map_and_forward(spark.read.parquet(f"{out}/forwarded"), suffix, text_col="value")
    write_table(emitted, f"{out}/emitted")
    return spark.read.parquet(f"{out}/emitted")


def publish_bars(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The messages on the bar topic after ingesting the landed bar
    responses: one per bar, with the record as key and value."""
    root = root or run_folder(spark, "bar_topic_messages")
    ingest_bars(spark, base, root)
    return spark.read.parquet(f"{root}/bars_topic").select(
        "symbol", "ts", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def roll_up_bars(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Stream the landed bar responses into 10-second OHLCV windows that
    expire 60 s behind the newest bar; returns the table of windows.  A run
    continues where the last one with the same ``root`` stopped."""
    root = root or run_folder(spark, "bar_window_rollup")
    SB.poll_windows_query(_polls_stream(spark, base, "bar_polls"), root).awaitTermination()
    return KeyedTable(f"{root}/bar_windows", ["symbol", "window_start"]).read(spark)


def publish_live_orders(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Stream the landed bar responses through the 10/20 crossover and publish
    an order per signal; returns the orders that stand.  A run continues
    where the last one with the same ``root`` stopped."""
    root = root or run_folder(spark, "live_crossover_orders")
    SB.live_orders_query(_polls_stream(spark, base, "bar_polls"), root).awaitTermination()
    return KeyedTable(f"{root}/orders", ["symbol", "ts"]).read(spark).where("side IS NOT NULL")


def total_kpis(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The last running total that the KPI stream reported, beside the sum of
    the per-day counts of a batch over the whole table."""
    root = root or run_folder(spark, "kpi_running_total")
    count_kpis(spark, base, root)
    reported = spark.read.parquet(f"{root}/kpi_reports").agg(F.max_by("total", "batch_id").alias("total"))
    daily = telemetry.kpi_daily_count(spark, base).agg(
        F.coalesce(F.sum("kpi"), F.lit(0)).cast("bigint").alias("daily_total"))
    return reported.unionByName(daily, allowMissingColumns=True).agg(
        F.max("total").alias("total"), F.max("daily_total").alias("daily_total"))


def report_health(spark: SparkSession, base: str) -> DataFrame:
    """The hourly health report written as a table."""
    out = run_folder(spark, "monitor_health_hourly")
    write_table(TM.hourly_health(read_table(spark, base, "telemetry")), f"{out}/health")
    return spark.read.parquet(f"{out}/health")


def write_equity_curve(spark: SparkSession, base: str) -> DataFrame:
    """Daily equity and drawdown of the 10/20 crossover strategy, written as a table."""
    out = run_folder(spark, "backtest_equity_curve")
    write_table(B.equity_curve(market.clean_bars(spark, base)), f"{out}/equity_curve")
    return spark.read.parquet(f"{out}/equity_curve")


def write_walk_forward(spark: SparkSession, base: str) -> DataFrame:
    """Every year's trades with the average lengths that did best before it, written as a table."""
    out = run_folder(spark, "walk_forward_backtest")
    write_table(B.walk_forward(market.clean_bars(spark, base)), f"{out}/walk_forward")
    return spark.read.parquet(f"{out}/walk_forward")


def refresh_price_history(spark: SparkSession, base: str) -> DataFrame:
    """The price history with the live bars' days merged in, written as a
    table; history rows and daily bars that break a price rule are
    quarantined with it."""
    out = run_folder(spark, "price_history_refresh")
    write_table(P.daily_bars(market.bar_ingest(spark, base)), f"{out}/daily_bars")
    daily, history = spark.read.parquet(f"{out}/daily_bars"), market.history(spark, base)
    write_table(P.rejected_rows(history), f"{out}/price_history_rejects")
    write_table(P.rejected_rows(daily), f"{out}/daily_bar_rejects")
    write_table(P.merge_daily(history, daily), f"{out}/price_history")
    return spark.read.parquet(f"{out}/price_history")


def log_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """The delivery log of the earthquake notifications, written as a table:
    one row per record, made from the endpoint's answers, so that a replay
    gives the same log.  Failed deliveries are counted in the job's log."""
    out = run_folder(spark, "notification_deliveries")
    write_table(Q.deliveries(quakes.quake_notify(spark, base), read_table(spark, base, "push_responses")),
                f"{out}/deliveries")
    written = spark.read.parquet(f"{out}/deliveries")
    failed = written.where("status = 'failed'").count()
    if failed:
        log.warning("%d notifications were never accepted", failed)
    return written


def retry_notifications(spark: SparkSession, base: str, root: str | None = None, max_attempts: int = 5,
                        delay_seconds: float = 10) -> DataFrame:
    """Stream the earthquake notifications through the retry queue, with the
    endpoint's recorded answers; returns every attempt made.  Records that were
    refused ``max_attempts`` times lie in ``root/dead_letters``.  A run
    continues where the last one with the same ``root`` stopped."""
    root = root or run_folder(spark, "notification_retry")
    keys = ["poll_id", "pos"]
    queue = RetryQueue(recorded_sender(read_table(spark, base, "push_responses"), keys), root, keys,
                       max_attempts, delay_seconds)
    SQ.retry_notifications(_polls_stream(spark, base, "quake_polls"), queue, f"{root}/checkpoint").awaitTermination()
    return queue.attempts(spark)


# The declared record of each topic, and the table its messages land in.
TOPIC_RECORDS = {
    "page_views": ("page_views", {"id": Field(), "user": Field(nullable=True),
                                  "ref": Field(nullable=True, optional=True, default="")}),
    "users": ("user_records", {"first_name": Field(), "last_name": Field(),
                               "email": Field(nullable=True, optional=True, default="")}),
}


def decode_topics(spark: SparkSession, base: str,
                  topics: dict[str, tuple[str, dict[str, Field]]] | None = None) -> DataFrame:
    """Every message of the topics decoded by its topic's declared record.

    Each topic gets a table partitioned by ``outcome``: ``accepted`` holds
    its records in typed columns, ``rejected`` the positions and reasons.
    Returns all messages with the record as JSON, or the error.
    """
    out = run_folder(spark, "record_decode")
    decoded = []
    for topic, (table, record) in (topics or TOPIC_RECORDS).items():
        messages = spread(read_table(spark, base, table).where(F.col("topic") == topic), MESSAGE_KEY)
        rows = decode_records(messages, record).distinct().withColumn(
            "outcome", F.when(F.col("error").isNull(), "accepted").otherwise("rejected"))
        write_table(rows, f"{out}/{topic}", partition_by=["outcome"])
        value = record_json(**{name: F.col(name) for name in record})
        decoded.append(spark.read.schema(rows.schema).parquet(f"{out}/{topic}").select(
            *MESSAGE_KEY, F.when(F.col("error").isNull(), value).alias("record"), "error"))
    return reduce(DataFrame.unionByName, decoded)
