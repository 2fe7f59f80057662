"""Jobs over the page-view topic: decoding, counts, windows, visitors and
per-user folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import pageviews as PV
from tidepool.sources.topics import read_topic
from tidepool.tables import MESSAGE_KEY, spread


def decoded(spark: SparkSession, base: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One decoded row per message.  Messages are decoded first and then
    deduplicated: redelivered copies are equal rows, so ``distinct`` over
    the narrow decoded columns keeps one per message.  On a wide scan the
    deduplication shuffle carries decoded columns, not raw payloads."""
    views = spread(read_topic(spark, base, "page_views"), MESSAGE_KEY)
    return PV.decode_page_views(views, keep).distinct()


def page_view_decode(spark: SparkSession, base: str) -> DataFrame:
    """Every page-view message decoded, or the reason it was rejected."""
    return decoded(spark, base)


def page_view_count(spark: SparkSession, base: str) -> DataFrame:
    """All-time views per page id over accepted messages."""
    return PV.count_views(PV.accepted(decoded(spark, base)))


def page_view_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Views per page id in hourly windows of message time."""
    return PV.hourly_views(PV.accepted(decoded(spark, base, ("timestamp",))))


def page_unique_visitors_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct users per page id."""
    return PV.unique_visitors_approx(PV.accepted(decoded(spark, base)))


def page_view_sessions(spark: SparkSession, base: str, gap_seconds: int = 30 * 60) -> DataFrame:
    """Each user's visits, separated by inactivity, with entry and exit page."""
    return PV.sessions(PV.accepted(decoded(spark, base, ("timestamp",))), gap_seconds)


def page_view_transitions(spark: SparkSession, base: str, gap_seconds: int = 30 * 60) -> DataFrame:
    """From each page, the pages that visitors open next, or null where they leave."""
    return PV.transitions(PV.accepted(decoded(spark, base, ("timestamp",))), gap_seconds)


def page_view_top_daily(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k most viewed pages of each UTC day."""
    return PV.top_pages_daily(PV.accepted(decoded(spark, base, ("timestamp",))), k)


def page_view_user_fold(spark: SparkSession, base: str) -> DataFrame:
    """Per user: views, distinct pages, first and last page seen."""
    return PV.fold_users(PV.accepted(decoded(spark, base, ("timestamp",))))


# --- expected results, stated in DuckDB SQL ----------------------------------

PAGE_VIEW_DECODE_SQL = """
WITH msgs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
  FROM page_views
), t AS (
  SELECT *, try(decode(value)) AS text FROM msgs
), j AS (
  SELECT *, CASE WHEN text IS NOT NULL AND json_valid(text) THEN text::JSON END AS doc FROM t
), k AS (
  SELECT *, json_type(doc) AS root, json_type(doc, '$.id') AS id_t, json_type(doc, '$.user') AS user_t,
         json_exists(doc, '$.id') AS has_id, json_exists(doc, '$.user') AS has_user
  FROM j
), e AS (
  SELECT *, CASE
    WHEN value IS NULL THEN 'null_value'
    WHEN text IS NULL THEN 'bad_utf8'
    WHEN doc IS NULL OR root <> 'OBJECT' THEN 'bad_json'
    WHEN NOT has_id OR NOT has_user THEN 'missing_field'
    WHEN id_t <> 'VARCHAR' OR user_t NOT IN ('VARCHAR', 'NULL') THEN 'wrong_type'
  END AS error FROM k
)
SELECT topic, "partition", "offset",
       CASE WHEN error IS NULL THEN doc->>'$.id' END AS id,
       CASE WHEN error IS NULL THEN doc->>'$.user' END AS "user",
       error
FROM e
"""

_ACCEPTED = f"""
WITH d AS (
  SELECT x.*, m."timestamp" FROM ({PAGE_VIEW_DECODE_SQL}) x
  JOIN (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM page_views) m
  USING (topic, "partition", "offset")
  WHERE x.error IS NULL
)
"""

PAGE_VIEW_COUNT_SQL = _ACCEPTED + """
SELECT id, CAST(count(*) AS BIGINT) AS views FROM d GROUP BY id
"""

PAGE_VIEW_HOURLY_SQL = _ACCEPTED + """
SELECT id, date_trunc('hour', "timestamp") AS window_start,
       date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS views
FROM d GROUP BY ALL
"""

PAGE_VIEW_USER_FOLD_SQL = _ACCEPTED + """
SELECT "user", CAST(count(*) AS BIGINT) AS views, CAST(count(DISTINCT id) AS BIGINT) AS pages,
       arg_min(id, ("timestamp", "partition", "offset")) AS first_page,
       arg_max(id, ("timestamp", "partition", "offset")) AS last_page
FROM d WHERE "user" IS NOT NULL GROUP BY "user"
"""

PAGE_VIEW_TOP_DAILY_SQL = _ACCEPTED + """
SELECT day, CAST(rank AS INTEGER) AS rank, id, views FROM (
  SELECT day, id, views, row_number() OVER (PARTITION BY day ORDER BY views DESC, id) AS rank
  FROM (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, id, CAST(count(*) AS BIGINT) AS views
        FROM d GROUP BY ALL)
) WHERE rank <= 10
"""

# Exact distinct counts; the approximate job must stay within its error bound.
PAGE_UNIQUE_VISITORS_EXACT_SQL = _ACCEPTED + """
SELECT id, CAST(count(DISTINCT "user") AS DOUBLE) AS visitors FROM d GROUP BY id
"""

PAGE_VIEW_SESSIONS_SQL = f"""
WITH d AS ({PAGE_VIEW_DECODE_SQL}), v AS (
  SELECT DISTINCT d.*, p."timestamp" AS seen FROM d
  JOIN page_views p USING (topic, "partition", "offset") WHERE d.error IS NULL AND d."user" IS NOT NULL
), g AS (
  SELECT *, coalesce(seen - lag(seen) OVER o >= INTERVAL 30 MINUTE, true)::INT AS opens FROM v
  WINDOW o AS (PARTITION BY "user" ORDER BY seen, "partition", "offset")
), s AS (
  SELECT *, sum(opens) OVER (PARTITION BY "user" ORDER BY seen, "partition", "offset") AS session FROM g
)
SELECT "user", min(seen) AS session_start, max(seen) AS session_end, count(*) AS views,
  count(DISTINCT id) AS pages, arg_min(id, (seen, "partition", "offset")) AS entry_page,
  arg_max(id, (seen, "partition", "offset")) AS exit_page
FROM s GROUP BY "user", session
"""

PAGE_VIEW_TRANSITIONS_SQL = f"""
WITH d AS ({PAGE_VIEW_DECODE_SQL}), v AS (
  SELECT DISTINCT d.*, p."timestamp" AS seen FROM d
  JOIN page_views p USING (topic, "partition", "offset") WHERE d.error IS NULL AND d."user" IS NOT NULL
), n AS (
  SELECT id AS from_page, CASE WHEN lead(seen) OVER o - seen < INTERVAL 30 MINUTE THEN lead(id) OVER o END AS to_page
  FROM v WINDOW o AS (PARTITION BY "user" ORDER BY seen, "partition", "offset")
)
SELECT *, steps / sum(steps) OVER (PARTITION BY from_page) AS share
FROM (SELECT from_page, to_page, count(*) AS steps FROM n GROUP BY ALL)
"""
