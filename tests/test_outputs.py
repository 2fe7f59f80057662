"""Jobs that write tables, quarantines and topics: what they write equals
the corresponding query result, and nothing is lost or duplicated."""

from __future__ import annotations

import datetime as dt

import tempfile

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tidepool.operators import bars as BR
from tidepool.plans import market, outputs, pageviews, quakes, records, words
from tidepool.streaming import bars as SB
from tidepool.streaming import words as SW
from tidepool.sources.topics import stream_topic
from tidepool.tables import TELEMETRY, read_table, stream_table


def scratch() -> str:
    return tempfile.mkdtemp(prefix="tidepool-out-")


def test_price_history_and_backtest_tables(spark, data_dir):
    base, out = f"{data_dir}/odd", scratch()
    outputs.write_backtest(spark, base, out)
    clean = spark.read.parquet(f"{out}/price_history")
    rejects = spark.read.parquet(f"{out}/price_history_rejects")
    assert rejects.where(F.col("rule").isNull()).count() == 0
    raw = read_table(spark, base, "price_history")
    assert clean.count() + rejects.distinct().count() == raw.distinct().count()
    assert_same_rows(spark.read.parquet(f"{out}/backtest_summary").toPandas(),
                     market.sma_crossover_backtest(spark, base).toPandas(),
                     ["symbol", "trades", "closed_trades", "win_rate", "final_equity", "max_drawdown"])
    assert_same_rows(spark.read.parquet(f"{out}/trade_ledger").toPandas(),
                     market.trade_ledger(spark, base).toPandas(), ["symbol", "entry_ts", "side", "ret"])


def test_orders_published_once_and_logged(spark, data_dir):
    base = f"{data_dir}/odd"
    lines = outputs.publish_order_messages(spark, base, f"{scratch()}/orders")
    expected = market.order_signal_publish(spark, base)
    assert_same_rows(lines.toPandas(), expected.toPandas(), ["key", "value", "line"])


def test_alert_report_partitioned_by_date(spark, data_dir):
    base, out = f"{data_dir}/odd", scratch()
    args = ("2026-03-01T00:00:00", "2026-04-01T00:00:00", "orange")
    outputs.write_alert_report(spark, base, out, *args)
    written = spark.read.parquet(f"{out}/alert_report")
    assert "event_date" in written.columns
    expected = quakes.quake_alert_report(spark, base, *args)
    assert_same_rows(written.toPandas(), expected.toPandas(), ["poll_id", "pos", "time", "place"])


def test_user_validation_split(spark, data_dir):
    base, out = f"{data_dir}/odd", scratch()
    outputs.write_user_validation(spark, base, out)
    valid = spark.read.parquet(f"{out}/users")
    bad = spark.read.parquet(f"{out}/users_quarantine")
    checked = records.user_schema_validation(spark, base)
    assert valid.count() == checked.where("valid").count()
    assert bad.count() == checked.where("NOT valid").count()
    assert bad.where(F.size("errors") == 0).count() == 0


def test_agents_stream_two_outputs(spark, data_dir):
    base, root = f"{data_dir}/sf0.001", scratch()
    SW.map_forward_query(stream_topic(spark, base, "posts"), root).awaitTermination()
    emitted = spark.read.parquet(f"{root}/emitted").drop("batch_id")
    forwarded = spark.read.parquet(f"{root}/forwarded").drop("batch_id")
    assert_same_rows(emitted.toPandas(), words.agent_map_forward(spark, base).toPandas(),
                     ["topic", "partition", "offset", "value"])
    assert forwarded.count() == emitted.count()


def test_kpi_samples_count_however_late(spark):
    from tidepool.plans.jobs import count_kpis
    base = scratch()
    root = f"{base}/run"
    for run, days in enumerate(([20, 20], [1, 20], [2])):  # made-up samples, weeks behind in later runs
        rows = [(10 * d, dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc), m, {}, 1.0)
                for d in days for m in ("kpi", "other")]
        (spark.createDataFrame(rows, TELEMETRY).coalesce(1).write.mode("append")
         .parquet(f"{base}/telemetry.parquet"))
        got = {r.day.day: r.kpi for r in count_kpis(spark, base, root).collect()}
    assert got == {1: 1, 2: 1, 20: 1}


def test_bar_ingest_stream(spark, data_dir):
    base, root = f"{data_dir}/odd", scratch()
    SB.ingest_query(stream_table(spark, base, "bar_polls"), root).awaitTermination()
    from tidepool.sinks.tables import KeyedTable
    table = KeyedTable(f"{root}/bars", ["symbol", "ts"]).read(spark)
    expected = market.bar_ingest(spark, base)
    assert_same_rows(table.toPandas(), expected.toPandas(), ["symbol", "ts", "open", "close", "first_polled_at"])
    assert spark.read.parquet(f"{root}/bars_topic").count() == expected.count()
    polls = read_table(spark, base, "bar_polls")
    unparsed = polls.where(F.from_json("body", "map<string, variant>").isNull()).count()
    assert spark.read.parquet(f"{root}/bad_bodies").count() == unparsed


def test_page_view_count_ignores_user(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    total = pageviews.page_view_count(spark, base).agg(F.sum("views")).first()[0]
    accepted = pageviews.page_view_decode(spark, base).where(F.col("error").isNull()).count()
    assert total == accepted
    assert BR.OHLCV == ["open", "high", "low", "close", "volume"]
