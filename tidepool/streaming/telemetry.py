"""Streaming telemetry jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.time import utc_date
from tidepool.operators import telemetry as TM
from tidepool.operators.deliveries import first_seen
from tidepool.sinks.tables import KeyedTable, append_with_batch
from tidepool.streaming.folds import fallen_values, fold_in_order

log = logging.getLogger(__name__)


def offset_alerts(telemetry: DataFrame, fold=fallen_values, state_schema: str = "value double",
                  output: str = "previous double, value double", expiry_seconds: float = 7 * 86_400) -> DataFrame:
    """A user's stateful ``fold`` over the offsets of each topic partition, gauge by
    gauge; by default it reports offsets that fall back."""
    topic, partition = (F.col("labels").getItem(name).alias(name) for name in ("topic", "partition"))
    samples = telemetry.select("metric", topic, partition, "seq", "ts", "value").where(
        F.col("metric").isin(TM.LAST_VALUE_METRICS)
        & F.col("topic").isNotNull() & F.col("partition").isNotNull()
        & F.col("value").isNotNull() & ~F.isnan("value"))
    return fold_in_order(samples, ["metric", "topic", "partition"], "seq", "ts", ["value"], fold,
                         state_schema, output, expiry_seconds)


def kpi_query(telemetry: DataFrame, root: str, available_now: bool = True):
    """Daily KPI counts upserted into a table keyed by day; the running total
    is logged after every micro-batch and added to ``root/kpi_reports``.

    A sample counts once by its seq, however late it or its redelivery
    arrives.  That needs one bit of state for each seq from the first KPI sample
    of a block of them to its last.
    """
    samples = first_seen(telemetry.where(F.col("metric") == TM.KPI_METRIC).select("seq", "ts"), "seq", [])
    daily = samples.groupBy(utc_date(F.col("ts")).alias("day")).agg(F.count(F.lit(1)).alias("kpi"))
    table = KeyedTable(f"{root}/kpi_daily", ["day"])

    report = append_with_batch(f"{root}/kpi_reports")

    def write_and_report(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)
        # One row per day, so the running total is a small read.
        total = table.read(batch.sparkSession).agg(F.sum("kpi")).first()[0] or 0
        report(batch.sparkSession.range(1).select(F.lit(total).cast("bigint").alias("total")), batch_id)
        log.info("kpi running total after batch %d: %d", batch_id, total)

    w = (daily.writeStream.outputMode("update")
         .option("checkpointLocation", f"{root}/checkpoints/kpi_daily")
         .foreachBatch(write_and_report))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
