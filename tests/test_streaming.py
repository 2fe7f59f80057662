"""Streaming jobs: results equal the batch jobs, and a stopped job resumes
from its checkpoint without losing or double-counting messages."""

from __future__ import annotations

import sys
import tempfile
import uuid

import pandas as pd
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tidepool.operators import quakes as Q
from tidepool.plans import pageviews, quakes, words
from tidepool.sinks.http import Notifier
from tidepool.streaming import bars as SB
from tidepool.streaming import pageviews as SPV
from tidepool.streaming import words as SW
from tidepool.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def split_table(src: str, table: str, parts: int, order_by: str | None = None) -> tuple[str, list[str]]:
    """Write ``table`` as ``parts`` files of a folder table in a new scratch
    folder, optionally in ``order_by`` order (as a live feed would land
    them); returns (base folder, file paths) with nothing yet in place."""
    base = tempfile.mkdtemp(prefix="tidepool-stream-")
    rows = pq.read_table(f"{src}/{table}.parquet")
    if order_by:
        rows = rows.sort_by(order_by)
    step = -(-rows.num_rows // parts)
    staged = []
    for i in range(parts):
        path = f"{base}/staging-{table}-{i}.parquet"
        pq.write_table(rows.slice(i * step, step), path)
        staged.append(path)
    return base, staged


def place(base: str, table: str, staged: list[str]) -> None:
    import os
    os.makedirs(f"{base}/{table}.parquet", exist_ok=True)
    for p in staged:
        os.replace(p, f"{base}/{table}.parquet/{os.path.basename(p)}")


def test_word_count_resumes_after_stop(spark, data_dir):
    src = f"{data_dir}/odd"
    base, staged = split_table(src, "posts", 4)
    root = f"{base}/run"
    place(base, "posts", staged[:2])
    first = SW.run_word_count(spark, base, root, max_files_per_trigger=1)
    assert first.count() > 0
    place(base, "posts", staged[2:])
    final = SW.run_word_count(spark, base, root, max_files_per_trigger=1)
    expected = words.word_count(spark, src)
    assert_same_rows(final.toPandas(), expected.toPandas(), ["word", "count"])
    # Running again with nothing new changes nothing.
    again = SW.run_word_count(spark, base, root)
    assert_same_rows(again.toPandas(), expected.toPandas(), ["word", "count"])
    state = SW.state_entries(spark, SW.WordCountPaths(root).counts_checkpoint)
    assert_same_rows(state.toPandas(), expected.toPandas(), ["word", "count"])
    rejects = spark.read.parquet(SW.WordCountPaths(root).rejects)
    texts = words.decode_text(spark, src)
    assert rejects.count() == texts.where(~F.col("valid")).count()


def test_page_views_resume_and_quarantine(spark, data_dir):
    src = f"{data_dir}/odd"
    base, staged = split_table(src, "page_views", 3)
    root = f"{base}/run"
    place(base, "page_views", staged[:1])
    SPV.run_page_views(spark, base, root)
    place(base, "page_views", staged[1:])
    final = SPV.run_page_views(spark, base, root)
    assert_same_rows(final.toPandas(), pageviews.page_view_count(spark, src).toPandas(), ["id", "views"])
    rejects = spark.read.parquet(f"{root}/page_view_rejects")
    expected = pageviews.page_view_decode(spark, src).where(F.col("error").isNotNull())
    assert_same_rows(rejects.toPandas(), expected.toPandas(), ["topic", "partition", "offset", "error"])


class AcceptAll:
    """Stand-in endpoint that accepts every notification."""

    def get(self, url, headers=None):
        return 200, None


def test_notifier_skips_delivered_keys(spark, data_dir):
    notes = Q.notifications(quakes.flat_records(spark, f"{data_dir}/sf0.001"))
    log_path = f"{tempfile.mkdtemp(prefix='tidepool-notify-')}/deliveries"
    notify = Notifier("http://push.invalid/send", log_path, AcceptAll)
    first = notes.limit(1).withColumn("message", F.lit(None).cast("string")).withColumn("pos", F.lit(-1))
    notes = notes.unionByName(first)  # a record without a title
    for batch_id in (0, 0, 0, 1):  # two retries of the batch, then a replay of the same records
        notify(notes, batch_id)
        log = spark.read.parquet(log_path)
        assert log.count() == log.select("idempotency_key").distinct().count() == notes.count()


def test_bar_rollup_stream_runs(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    root = tempfile.mkdtemp(prefix="tidepool-bars-")
    from tidepool.tables import stream_table
    SB.rollup_query(stream_table(spark, base, "bar_polls"), root).awaitTermination()
    rolled = spark.read.parquet(f"{root}/bar_windows")
    # One micro-batch holds the whole table, so nothing is late: every
    # distinct bar lands in some window.
    from tidepool.operators import bars as BR
    distinct = BR.distinct_bars(BR.normalize(read_table(spark, base, "bar_polls"))).count()
    assert rolled.agg(F.sum("bars")).first()[0] == distinct


def test_bar_ingest_publishes_each_bar_once_across_restart(spark, data_dir):
    from tidepool.plans import market
    from tidepool.sinks.tables import KeyedTable
    from tidepool.tables import stream_table
    src = f"{data_dir}/odd"
    # The newest polls land first, so the second run only has bars from days
    # before, and earlier polls of bars that are already in the table.
    base, staged = split_table(src, "bar_polls", 4, order_by="poll_id")
    root = f"{base}/run"
    for part in (staged[2:], staged[:2]):
        place(base, "bar_polls", part)
        SB.ingest_query(stream_table(spark, base, "bar_polls", max_files_per_trigger=1),
                        root).awaitTermination()
        KeyedTable(f"{root}/bars", ["symbol", "ts"]).compact(spark)
    expected = market.bar_ingest(spark, src)
    assert spark.read.parquet(f"{root}/bars_topic").count() == expected.count()
    table = KeyedTable(f"{root}/bars", ["symbol", "ts"]).read(spark)
    assert_same_rows(table.toPandas(), expected.toPandas(), ["symbol", "ts", "close", "first_polled_at"])


def test_bar_rollup_stream_drops_bars_behind_its_watermark(spark):
    import datetime as dt
    import json
    import os

    base = tempfile.mkdtemp(prefix="tidepool-rollup-")
    os.makedirs(f"{base}/bar_polls.parquet")
    epoch = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # Made-up polls: four arrivals of one symbol's bars, by seconds after
    # the epoch above.
    arrivals = [[0, 9, 10], [100], [5], [6, 45]]
    poll_id = 0
    for i, seconds in enumerate(arrivals):
        rows = []
        for s in seconds:
            t = (epoch + dt.timedelta(seconds=s)).strftime("%Y-%m-%dT%H:%M:%SZ")
            body = json.dumps({"SYMB": {"t": t, "o": 1.0, "h": 2.0, "l": 0.5, "c": 1.5, "v": 10.0}})
            rows.append((poll_id, epoch + dt.timedelta(seconds=s), body))
            poll_id += 1
        path = f"{base}/bar_polls.parquet/part-{i}.parquet"
        pd.DataFrame(rows, columns=["poll_id", "polled_at", "body"]).to_parquet(path)
        # The file stream takes files in modification-time order.
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    root = f"{base}/run"
    from tidepool.tables import stream_table
    SB.rollup_query(stream_table(spark, base, "bar_polls", max_files_per_trigger=1), root).awaitTermination()
    from tidepool.sinks.tables import KeyedTable
    got = KeyedTable(f"{root}/bar_windows", ["symbol", "window_start"]).read(spark)
    start = F.unix_seconds("window_start") - F.lit(int(epoch.timestamp()))
    counts = {r["offset"]: r["bars"] for r in got.select(start.alias("offset"), "bars").collect()}
    assert counts == {0: 3, 10: 1, 40: 1, 100: 1}
