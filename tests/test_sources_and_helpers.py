"""Feed polling source, stateful folds, tick sources and small helpers."""

from __future__ import annotations

import json
import sys
import tempfile

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tidepool.functions.text import stable_random, status_code
from tidepool.functions.time import elapsed_ms, format_iso_seconds, lookback_utc
from tidepool.operators import pageviews as PV
from tidepool.operators.keys import rekey, transform_rows
from tidepool.plans import pageviews
from tidepool.sources.feeds import feed_source
from tidepool.sources.ticks import tick_batch
from tidepool.sources.topics import distinct_messages, stream_topic
from tidepool.streaming.folds import count_fold, keyed_fold

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fake_fetch(start: str, end: str):
    """Made-up feed for the tests: one feature per slice, and a failed
    request for the slice starting at second 10."""
    if start.endswith(":10"):
        return 503, None
    body = {"features": [{"id": f"q-{start}", "properties": {"time": 0}}]}
    return 200, json.dumps(body)


def test_feed_batch_reads_one_response_per_slice(spark):
    spark.dataSource.register(feed_source(fake_fetch, "test_feed_batch"))
    df = (spark.read.format("test_feed_batch").option("start", "2026-03-02T00:00:00")
          .option("end", "2026-03-02T00:00:30").option("slice_seconds", "5").load())
    rows = df.orderBy("slice_start").collect()
    assert len(rows) == 6 and [r.http_status for r in rows].count(503) == 1
    assert df.rdd.getNumPartitions() == 6


def test_feed_stream_resumes_from_its_offset(spark):
    root = tempfile.mkdtemp(prefix="tidepool-feed-")

    def run(now: float):
        # The source is registered with a made-up clock, as a restarted job
        # would see the real clock moved on.
        spark.dataSource.register(feed_source(fake_fetch, "test_feed_stream", clock=lambda: now))
        q = (spark.readStream.format("test_feed_stream").option("start", "2026-03-02T00:00:00")
             .option("slice_seconds", "5").load()
             .writeStream.format("parquet").option("path", f"{root}/out")
             .option("checkpointLocation", f"{root}/ckpt").start())
        q.processAllAvailable()
        q.stop()

    run(1772409620.0)  # 2026-03-02T00:00:20Z: four whole slices have ended
    assert spark.read.parquet(f"{root}/out").count() == 4
    run(1772409632.0)  # twelve seconds later: two more
    got = spark.read.parquet(f"{root}/out")
    assert got.count() == 6 and got.select("slice_start").distinct().count() == 6


def test_keyed_fold_counts_like_batch(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    views = PV.accepted(distinct_messages(PV.decode_page_views(stream_topic(spark, base, "page_views"))))
    folded = keyed_fold(views.select(F.col("id").alias("key")), ["key"], count_fold,
                        "count long", "key string, count long")
    q = folded.writeStream.format("memory").queryName("fold_counts").outputMode("update") \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    got = spark.sql("SELECT key AS id, max(count) AS views FROM fold_counts GROUP BY key")
    assert_same_rows(got.toPandas(), pageviews.page_view_count(spark, base).toPandas(), ["id", "views"])


def test_lookback_and_formats(spark):
    df = spark.createDataFrame([("2022-01-01 08:00:05",)], "t string") \
        .select(F.to_timestamp("t").alias("t"))
    got = df.select(format_iso_seconds(lookback_utc(F.col("t"), 5, "Asia/Shanghai"))).first()[0]
    assert got == "2022-01-01T00:00:00"
    ms = df.select(elapsed_ms(F.col("t"), F.col("t") + F.expr("INTERVAL 1.5 SECONDS"))).first()[0]
    assert ms == 1500.0


def test_small_helpers(spark):
    df = spark.createDataFrame([(" 200 ",), ("oops",)], "s string")
    assert [r[0] for r in df.select(status_code(F.col("s"))).collect()] == [200, None]
    r = spark.range(1000).select(stable_random(F.col("id")).alias("r"))
    lo, hi = r.agg(F.min("r"), F.max("r")).first()
    assert 0.0 <= lo and hi < 1.0
    assert r.collect() == r.collect()
    ticks = tick_batch(spark, 2, 3, "2026-03-02T00:00:00")
    assert ticks.count() == 6 and ticks.select("tick_time").distinct().count() == 3
    keyed = rekey(spark.range(10), F.col("id") % 3, 4)
    assert keyed.rdd.getNumPartitions() == 4

    def double(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([pdf, pdf])
    assert transform_rows(spark.range(5), double, "id long").count() == 10


class Echo:
    """Stand-in endpoint for the tests: 200 for even ids, 404 otherwise."""

    def get(self, url, headers=None):
        return (200 if int(url.rsplit("=", 1)[1]) % 2 == 0 else 404), None


def test_fan_out_records_each_status(spark):
    from tidepool.sinks.http import fan_out, request_url
    reqs = spark.range(50).select("id", request_url("http://items.invalid/x", "id", F.col("id")).alias("url"))
    got = fan_out(reqs, "url", Echo, concurrency=4, max_in_flight=8)
    rows = got.collect()
    assert len(rows) == 50 and all(r.status == (200 if r.id % 2 == 0 else 404) for r in rows)
    assert got.rdd.getNumPartitions() == 2
