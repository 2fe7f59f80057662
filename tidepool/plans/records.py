"""Jobs that check topic messages against registered record schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators.records import latest_schema, validate
from tidepool.sources.topics import read_topic
from tidepool.tables import MESSAGE_KEY, read_table, spread


def user_schema_validation(spark: SparkSession, base: str, subject: str = "users") -> DataFrame:
    """Each user message checked against the subject's latest registered
    schema: the decoded fields when valid, the sorted errors otherwise."""
    fields = latest_schema(read_table(spark, base, "subject_schemas"), subject)
    messages = spread(read_topic(spark, base, "user_records"), MESSAGE_KEY)
    return validate(messages, fields).distinct()


# --- expected results, stated in DuckDB SQL ----------------------------------

# The users schema at its latest version: first_name and last_name, both
# required strings.
USER_SCHEMA_VALIDATION_SQL = """
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value FROM user_records
), t AS (
  SELECT *, try(decode(value)) AS text FROM m
), j AS (
  SELECT *, CASE WHEN text IS NOT NULL AND json_valid(text) THEN text::JSON END AS doc FROM t
), e AS (
  SELECT *, CASE WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN ['bad_json']
    ELSE list_sort(list_filter([
      CASE WHEN NOT json_exists(doc, '$.first_name') THEN 'missing:first_name' END,
      CASE WHEN json_exists(doc, '$.first_name') AND json_type(doc, '$.first_name') <> 'VARCHAR'
           THEN 'type:first_name' END,
      CASE WHEN NOT json_exists(doc, '$.last_name') THEN 'missing:last_name' END,
      CASE WHEN json_exists(doc, '$.last_name') AND json_type(doc, '$.last_name') <> 'VARCHAR'
           THEN 'type:last_name' END], lambda x: x IS NOT NULL)) END AS errors
  FROM j
)
SELECT topic, "partition", "offset",
  CASE WHEN len(errors) = 0 THEN doc->>'$.first_name' END AS first_name,
  CASE WHEN len(errors) = 0 THEN doc->>'$.last_name' END AS last_name,
  len(errors) = 0 AS valid, errors
FROM e
"""
