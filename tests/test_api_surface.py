"""Smaller public helpers: sessions, sinks, codecs and formatting."""

from __future__ import annotations

import json
import sys
import shutil
import tempfile

from pyspark import cloudpickle
from pyspark.sql import functions as F

from tidepool.functions import json as J
from tidepool.functions.text import random_text
from tidepool.functions.time import format_day, seconds_to_ms
from tidepool.operators.keys import record_key
from tidepool.session import apply_runtime_conf, build_session, checkpoint_root, run_folder
from tidepool.sinks.http import UrllibTransport

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_session_helpers(spark):
    assert build_session(conf={"spark.sql.shuffle.partitions": "8"}) is spark
    apply_runtime_conf(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    root = checkpoint_root(spark)
    assert run_folder(spark, "job").startswith(root + "/tidepool/job/")


def test_json_helpers(spark):
    df = spark.createDataFrame([('{"a": 5.0, "b": "x", "c": [1], "d": true}',)], "t string")
    r = J.parse_members(F.col("t"), ["a", "b", "c", "d", "e"])
    got = df.select(J.is_type(r["a"], "integer"), J.type_is(r["b"], "string"),
                    J.type_is(r["c"], "array"), J.type_is(r["d"], "boolean"),
                    J.type_is(r["e"], "string")).first()
    assert tuple(got) == (True, True, True, True, False)


def test_keys_and_formatting(spark):
    df = spark.createDataFrame([("a", None, 1.5)], "x string, y string, s double")
    row = df.select(record_key("x", "y").alias("k"), format_day(F.lit("2026-03-02 10:00:00").cast("timestamp")),
                    seconds_to_ms(F.col("s")), random_text(7)).first()
    assert json.loads(row[0]) == {"x": "a", "y": None}
    assert row[1] == "2026-03-02" and row[2] == 1500.0 and 0.0 <= float(row[3]) < 1.0


def test_transport_records_failures_without_raising():
    status, error = UrllibTransport(timeout=1).get("unsupported-scheme://nowhere/x")
    assert status is None and "URLError" in error


class AcceptAll:
    """Stand-in endpoint that accepts every notification."""

    def get(self, url, headers=None):
        return 200, None


def made_up_feed(start, end):
    """Made-up feed for the tests: an empty collection for every slice."""
    return 200, '{"features": []}'


def test_spread_only_touches_coarse_scans(spark, data_dir):
    from tidepool.tables import MESSAGE_KEY, read_table, spread
    one_file = read_table(spark, f"{data_dir}/sf0.001", "page_views")
    spread_out = spread(one_file, MESSAGE_KEY)
    assert spread_out is not one_file and spread_out.rdd.getNumPartitions() > 1
    folder = tempfile.mkdtemp(prefix="tidepool-wide-")
    one_file.repartition(32).write.parquet(f"{folder}/page_views.parquet")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes",
                                             "spark.sql.files.openCostInBytes")}
    try:
        # Small read splits, so that each file is read by its own task.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        spark.conf.set("spark.sql.files.openCostInBytes", "4096")
        wide = read_table(spark, folder, "page_views")
        assert wide.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        assert spread(wide, MESSAGE_KEY) is wide
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_keyed_table_compaction_keeps_current_values(spark):
    from tidepool.sinks.tables import KeyedTable
    table = KeyedTable(f"{tempfile.mkdtemp(prefix='tidepool-keyed-')}/t", ["k"])
    table.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], "k string, n long"), 0)
    table.write_batch(spark.createDataFrame([("a", 5)], "k string, n long"), 1)
    table.write_batch(spark.createDataFrame([("a", 5)], "k string, n long"), 1)  # a retried batch
    before = sorted(tuple(r) for r in table.read(spark).collect())
    assert before == [("a", 5), ("b", 1)]
    assert table.compact(spark) == 0  # the latest batch may still be retried
    assert sorted(tuple(r) for r in table.read(spark).collect()) == before
    table.write_batch(spark.createDataFrame([("a", 6)], "k string, n long"), 1)  # such a retry
    table.write_batch(spark.createDataFrame([("c", 7)], "k string, n long"), 2)
    assert table.compact(spark) == 1
    shutil.rmtree(f"{table.path}/batch_id=0")  # the owner removes what the snapshot covers
    shutil.rmtree(f"{table.path}/batch_id=1")
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [("a", 6), ("b", 1), ("c", 7)]
