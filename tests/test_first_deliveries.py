"""Streams count every message once, with state that follows blocks of offsets."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidepool.operators.deliveries import first_seen

SCHEMA = ("topic string, partition int, offset long, text string, raw binary, at timestamp,"
          " amount double, total long, ok boolean")
AT = dt.datetime(2026, 3, 2, 12, 0, 0, 123456)


def message(partition, offset):
    return ("posts", partition, offset, f"text {offset}", b"\xff", AT, 0.1, 2 ** 62 + 1, True)


def run(spark, folder, batches, **how):
    """Write the batches one by one, restarting the stream for each; returns all rows that came out."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        new = first_seen(spark.readStream.schema(SCHEMA).parquet(f"{folder}/in"), "offset", ["topic", "partition"],
                         **how)
        (new.writeStream.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True)
         .format("parquet").option("path", f"{folder}/out").start().awaitTermination())
    return spark.read.schema(SCHEMA).parquet(f"{folder}/out")


@pytest.mark.parametrize("before_fold", [False, True])
def test_each_message_comes_out_once_and_unchanged(spark, tmp_path, before_fold):
    empty = ("posts", None, None, None, None, None, None, None, None)
    first = [message(p, o) for p in (0, 1) for o in range(5)] + [message(0, 3), empty]
    second = [message(0, o) for o in (4, 5, 40_000)] + [message(1, 2), empty]
    third = [message(0, 40_000), message(0, 39_999), message(2, 0)]
    found = run(spark, tmp_path, [first, second, third], before_fold=before_fold).collect()
    expected = {*first, *second, *third}
    assert len(found) == len(expected)
    assert {(*r[:4], r[4] and bytes(r[4]), *r[5:]) for r in found} == expected


def test_state_grows_with_blocks_of_offsets(spark, tmp_path):
    run(spark, tmp_path, [[message(0, o) for o in range(2000)], [message(1, o) for o in range(500, 3000)]])
    state = spark.read.format("statestore").load(f"{tmp_path}/checkpoint")
    assert state.count() == 2
    held = state.select(F.max(F.octet_length(F.col("value.groupState.seen")))).first()[0]
    assert held <= 3000 / 8


@pytest.mark.parametrize("before_fold", [False, True])
def test_missing_names_are_kept_apart(spark, tmp_path, before_fold):
    rows = [(topic, partition, offset, "text", None, None, None, None, None)
            for topic in ("posts", None) for partition in (0, None) for offset in (0, 1, 40_000, None)]
    found = run(spark, tmp_path, [rows * 2, rows], before_fold=before_fold).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == set(rows)
