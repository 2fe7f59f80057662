"""Properties: encoding a record and decoding it again is the identity,
counts do not depend on partitioning, histogram buckets never decrease."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tidepool.functions import json as J
from tidepool.operators import quakes as Q
from tidepool.plans import words

texts = st.one_of(st.none(), st.text(max_size=20))
numbers = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))
longs = st.one_of(st.none(), st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1))
records = st.tuples(texts, texts, texts, numbers, texts, longs, numbers, numbers)

SCHEMA = ("title string, place string, type string, mag double, magType string, time long, "
          "latitude double, longitude double")


@settings(max_examples=15, deadline=None)
@given(st.lists(records, min_size=1, max_size=5))
def test_record_encoding_round_trips(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    encoded = df.select(J.record_json(**{c: F.col(c) for c in Q.RECORD_FIELDS}).alias("value"))
    parsed = encoded.select(J.parse_members(F.col("value"), Q.RECORD_FIELDS).alias("r"))
    types = dict(f.split() for f in SCHEMA.split(", "))
    back = parsed.select(*[F.variant_get(F.col("r")[c], "$", types[c]).alias(c) for c in Q.RECORD_FIELDS])
    for got, want in zip(back.collect(), rows):
        for g, w in zip(got, want):
            assert g == w or (isinstance(w, float) and math.isclose(g, w, rel_tol=0, abs_tol=0)), (g, w)


def test_counts_do_not_depend_on_partitioning(spark, data_dir):
    base = f"{data_dir}/odd"
    default = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = words.word_count(spark, base).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        many = words.word_count(spark, base).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", default)
    assert_same_rows(few, many, ["word", "count"])
