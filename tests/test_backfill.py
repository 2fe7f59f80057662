"""Long ranges of a feed: planned at once, loaded in slices, continued after a stop."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from tests.test_sources_and_helpers import fake_fetch
from tidepool.plans import jobs
from tidepool.sources.backfill import backfill
from tidepool.sources.feeds import feed_source

UTC = dt.timezone.utc


def test_stops_and_slice_lengths_change_no_event(spark, data_dir, tmp_path):
    base = f"{data_dir}/odd"
    expected = sorted(jobs.backfill_quakes(spark, base).collect(), key=str)
    root = str(tmp_path)
    halfway = dt.datetime(2026, 3, 14, 7, 30, tzinfo=UTC)
    first = jobs.backfill_quakes(spark, base, root, end=halfway, slice_days=500).count()
    found = jobs.backfill_quakes(spark, base, root, slice_days=7)
    assert 0 < first < found.count() == len(expected)
    assert sorted(found.collect(), key=str) == expected


def test_a_failed_slice_is_requested_again(spark, tmp_path):
    asked = []

    def request(since, until):
        asked.append((since.day, until.day))
        if asked.count((3, 5)) == 1:
            raise OSError("no answer")
        return spark.range(since.day, until.day)

    start, end = dt.datetime(2026, 3, 1, tzinfo=UTC), dt.datetime(2026, 3, 6, tzinfo=UTC)
    with pytest.raises(OSError):
        backfill(spark, request, str(tmp_path), start, end, slice_days=2)
    loaded = backfill(spark, request, str(tmp_path), start, end, slice_days=2)
    assert asked == [(1, 3), (3, 5), (3, 5), (5, 6), (1, 1)]
    assert sorted(r.id for r in loaded.collect()) == [1, 2, 3, 4, 5]


def test_years_of_slices_are_few_partitions(spark):
    spark.dataSource.register(feed_source(fake_fetch, "test_feed_years"))
    reader = (spark.read.format("test_feed_years").option("start", "2022-01-01T00:00:00")
              .option("end", "2026-01-01T00:00:00").option("max_partitions", "200"))
    years = reader.load()
    began = time.monotonic()
    assert years.rdd.getNumPartitions() == 200
    assert time.monotonic() - began < 5
    before = spark.conf.get("spark.sql.python.filterPushdown.enabled")
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    try:
        at = F.col("slice_start")
        few = reader.option("push_filters", "true").load().where((at >= F.lit("2024-05-01 00:00:00").cast("timestamp"))
                          & (at < F.lit("2024-05-01 00:00:20").cast("timestamp")))
        assert sorted(r.slice_start.second for r in few.collect()) == [0, 5, 10, 15]
    finally:
        spark.conf.set("spark.sql.python.filterPushdown.enabled", before)
