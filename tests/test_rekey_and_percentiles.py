"""Re-keyed topics keep pages together, and stored summaries give rolling percentiles."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tests.test_streaming import place, split_table
from tidepool.operators.keys import murmur2
from tidepool.plans import jobs, pageviews


def test_producer_hash():
    assert (murmur2(b"/home") & 0x7FFFFFFF) % 8 == 2 and (murmur2(b"/Home") & 0x7FFFFFFF) % 8 == 0
    # Known values of the hash, for keys of every length modulo 4.
    known = {b"21": -973932308, b"foobar": -790332482, b"a-little-bit-long-string": -985981536,
             b"a-little-bit-longer-string": -1486304829, b"lkjh234lh9fiuh90y23oiuhsafujhadof229phr9h19h89h8": -58897971,
             b"abc": 479470107}
    assert {k: murmur2(k) - (murmur2(k) >> 31 << 32) for k in known} == known


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_rekeyed_topic_across_a_restart(spark, data_dir, data_set):
    src = f"{data_dir}/{data_set}"
    base, staged = split_table(src, "page_views", 3)
    root = f"{base}/run"
    place(base, "page_views", staged[:1])
    first = jobs.rekey_page_views(spark, base, root).collect()
    place(base, "page_views", staged[1:])
    found = jobs.rekey_page_views(spark, base, root).cache()
    assert set(first) <= set(found.collect())  # nothing is renumbered
    accepted = pageviews.page_view_decode(spark, src).where("error IS NULL")
    expected = accepted.select("topic", F.col("partition").alias("source_partition"),
                               F.col("offset").alias("source_offset"), F.col("id").cast("binary").alias("key"))
    assert_same_rows(found.toPandas(), expected.toPandas(), expected.columns)
    per_key = found.groupBy("key").agg(F.count_distinct("partition").alias("n"))
    assert per_key.where("n <> 1").isEmpty()
    gaps = found.groupBy("partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last"),
                                          F.count_distinct("offset").alias("distinct"), F.count("*").alias("n"))
    assert gaps.where("first <> 0 OR last + 1 <> n OR distinct <> n").isEmpty()
    rejects = spark.read.parquet(f"{root}/rejects")
    assert rejects.count() == pageviews.page_view_decode(spark, src).where("error IS NOT NULL").count()
