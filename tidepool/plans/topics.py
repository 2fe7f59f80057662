"""Jobs over all landed topic logs together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators.topics import partition_audit
from tidepool.sources.topics import fan_in as merge_logs
from tidepool.sources.topics import read_topic

TOPIC_TABLES = ("page_views", "posts", "user_records")


def all_logs(spark: SparkSession, base: str) -> DataFrame:
    """Every delivery of the three topic logs as one DataFrame."""
    return merge_logs(*[read_topic(spark, base, t) for t in TOPIC_TABLES])


def fan_in(spark: SparkSession, base: str) -> DataFrame:
    """The topic logs merged, repeated deliveries kept."""
    return all_logs(spark, base)


def topic_partition_audit(spark: SparkSession, base: str) -> DataFrame:
    """Deliveries, messages, redeliveries, gaps and late messages per topic partition."""
    return partition_audit(all_logs(spark, base))


# --- expected results, stated in DuckDB SQL ----------------------------------

FAN_IN_SQL = """
SELECT * FROM page_views UNION ALL SELECT * FROM posts UNION ALL SELECT * FROM user_records
"""

TOPIC_PARTITION_AUDIT_SQL = f"""
WITH logs AS ({FAN_IN_SQL}),
m AS (
  SELECT topic, "partition", "offset", count(*) AS copies, max("timestamp") AS ts
  FROM logs GROUP BY ALL
), s AS (
  SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM m
)
SELECT topic, "partition",
       CAST(sum(copies) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS messages,
       CAST(sum(copies) - count(*) AS BIGINT) AS duplicates,
       min("offset") AS min_offset, max("offset") AS max_offset,
       CAST(max("offset") - min("offset") + 1 - count(*) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE ts < prior_max) AS BIGINT) AS late
FROM s GROUP BY topic, "partition"
"""
