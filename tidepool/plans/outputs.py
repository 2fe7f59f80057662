"""Jobs that write their results as tables under an output folder.

Each writes the accepted rows and, where rows can be rejected, a
quarantine table beside them, so no input row disappears silently.  Writes
replace the target tables, so re-running a job after a failure is safe.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import utc_date
from tidepool.operators import backtest as B
from tidepool.operators import prices as P
from tidepool.operators import quakes as Q
from tidepool.operators import telemetry as TM
from tidepool.plans import market, quakes, records, telemetry
from tidepool.sinks.tables import write_table
from tidepool.sinks.topics import as_messages, publish
from tidepool.tables import read_table

log = logging.getLogger(__name__)


def write_price_history(spark: SparkSession, base: str, out: str) -> None:
    """Clean daily bars to ``out/price_history``; rows breaking a price rule
    to ``out/price_history_rejects`` with the rule."""
    history = read_table(spark, base, "price_history")
    write_table(P.rejected_rows(history), f"{out}/price_history_rejects")
    write_table(P.clean_history(history), f"{out}/price_history")


def write_backtest(spark: SparkSession, base: str, out: str) -> None:
    """Load and quarantine the history, then write the trade ledger and the
    per-symbol summary of the 10/20 crossover strategy."""
    write_price_history(spark, base, out)
    bars = spark.read.parquet(f"{out}/price_history").repartition("symbol")
    write_table(B.trade_ledger(bars), f"{out}/trade_ledger")
    ledger = spark.read.parquet(f"{out}/trade_ledger")
    write_table(B.summarize(ledger, bars), f"{out}/backtest_summary")


def publish_order_messages(spark: SparkSession, base: str, topic_dir: str,
                   kafka_bootstrap: str | None = None) -> DataFrame:
    """Publish one order message per crossover signal to the order topic,
    keyed by symbol, and return the order lines as a consumer logs them."""
    orders = B.order_messages(B.signals(market.clean_bars(spark, base)))
    publish(as_messages(orders, F.col("key"), F.col("value"), "orders"), topic_dir, kafka_bootstrap)
    return order_lines(spark, topic_dir)


def order_lines(spark: SparkSession, topic_dir: str) -> DataFrame:
    """Consume the order topic: one 'Send Order <key> to <value>' line per
    message."""
    msgs = spark.read.parquet(topic_dir)
    key, value = F.col("key").cast("string"), F.col("value").cast("string")
    return msgs.select(key.alias("key"), value.alias("value"),
                       F.concat(F.lit("Send Order "), key, F.lit(" to "), value).alias("line"))


def write_alert_report(spark: SparkSession, base: str, out: str, start: str, end: str,
                       level: str) -> DataFrame:
    """The alert report as a table partitioned by event date; returns the table,
    which is empty after a quiet period."""
    flat = quakes.flat_records(spark, base)
    report = (Q.at_alert_level(Q.in_time_range(flat, start, end), level)
              .select("poll_id", "pos", "time", "place", "cdi", "tsunami",
                      utc_date(F.col("event_time")).alias("event_date")))
    write_table(report, f"{out}/alert_report", partition_by=["event_date"])
    return spark.read.schema(report.schema).parquet(f"{out}/alert_report")


def write_user_validation(spark: SparkSession, base: str, out: str, subject: str = "users") -> None:
    """Valid user records to ``out/users``; invalid messages with position
    and errors to ``out/users_quarantine``."""
    checked = records.user_schema_validation(spark, base, subject)
    write_table(checked.where("valid").drop("valid", "errors"), f"{out}/{subject}")
    write_table(checked.where("NOT valid").select("topic", "partition", "offset", "errors"),
                f"{out}/{subject}_quarantine")


def write_exposition(spark: SparkSession, base: str, out: str) -> None:
    """The telemetry snapshot as a table, and its lines as a text file."""
    snap = TM.snapshot(telemetry.samples(spark, base))
    write_table(snap, f"{out}/telemetry_snapshot")
    spark.read.parquet(f"{out}/telemetry_snapshot").select("line") \
        .write.mode("overwrite").text(f"{out}/telemetry_exposition")
