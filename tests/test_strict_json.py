"""Only exactly one standard JSON object counts as a record."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidepool.functions.json import parse_members
from tidepool.operators import bars, pageviews, quakes

# Made-up bodies around one object; %s is the object.
BAD = ["'%s'", "%s oops", "%s {}", "%s,{}", "[%s]", "%s]", "%s}", "{'a': 1}", '{"x": NaN}', "null", "1", "", "{"]
GOOD = ["%s", " %s\n"]


def table(spark, record):
    texts = [t.replace("%s", record) for t in BAD + GOOD]
    return spark.createDataFrame(list(enumerate(texts)), "id long, text string")


@pytest.mark.parametrize("read", ["members", "page_views", "quakes", "bars"])
def test_malformed_text_is_rejected(spark, read):
    bar = '{"ABCD": {"t": "2026-03-02T15:00:00Z", "o": 1, "h": 1, "l": 1, "c": 1, "v": 1}}'
    rows = table(spark, {"page_views": '{"id": "/a", "user": null}', "quakes": '{"features": []}',
                         "bars": bar, "members": '{"a": {"b": [1]}}'}[read])
    if read == "members":
        good = rows.where(parse_members(F.col("text"), ["a"]).isNotNull())
    elif read == "page_views":
        messages = rows.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
                               F.col("text").cast("binary").alias("value"))
        decoded = pageviews.decode_page_views(messages)
        assert decoded.where("error = 'bad_json'").count() == len(BAD)
        good = decoded.where("error IS NULL").select(F.col("offset").alias("id"))
    else:
        polls = rows.select(F.col("id").alias("poll_id"), F.current_timestamp().alias("polled_at"),
                            F.lit("").alias("start_time"), F.lit(200).alias("http_status"), F.col("text").alias("body"))
        checked = quakes.check_polls(polls).where("reason IS NULL") if read == "quakes" else bars.normalize(polls)
        good = checked.select(F.col("poll_id").alias("id"))
    assert sorted(r.id for r in good.collect()) == [len(BAD), len(BAD) + 1]
