"""Jobs over stored earthquake feed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import quakes as Q
from tidepool.tables import read_table, spread

# Report window and level used when the caller gives none.
DEFAULT_START = "2026-03-05T00:00:00"
DEFAULT_END = "2026-03-25T00:00:00"
DEFAULT_LEVEL = "orange"


def checked_polls(spark: SparkSession, base: str) -> DataFrame:
    """Stored feed responses with the reason each unusable one is set aside."""
    return Q.check_polls(spread(read_table(spark, base, "quake_polls"), ["poll_id"]))


def flat_records(spark: SparkSession, base: str) -> DataFrame:
    """One typed record per feature of every usable response."""
    return Q.flatten(checked_polls(spark, base))


def quake_flatten(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per feature: properties and coordinates."""
    return flat_records(spark, base).select(*Q.FLAT_COLUMNS)


def quake_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Responses that cannot be used, with the first reason that applies."""
    return Q.rejected_polls(checked_polls(spark, base))


def quake_feed_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Each record as the JSON message published to the earthquake topic."""
    return Q.record_values(flat_records(spark, base))


def location_count(spark: SparkSession, base: str) -> DataFrame:
    """Records per exact coordinate pair."""
    return Q.location_counts(flat_records(spark, base))


def location_key_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Each location as 'latitude,longitude' text and parsed back."""
    return Q.location_key_roundtrip(location_count(spark, base))


def last_feature_per_poll(spark: SparkSession, base: str) -> DataFrame:
    """The last feature of each non-empty response, by position."""
    return Q.last_feature(checked_polls(spark, base))


def quake_notify(spark: SparkSession, base: str) -> DataFrame:
    """One notification (the record's title) per record."""
    return Q.notifications(flat_records(spark, base))


def quake_alert_report(spark: SparkSession, base: str, start: str = DEFAULT_START,
                       end: str = DEFAULT_END, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Time, place, intensity and tsunami flag at one alert level in a time range."""
    return Q.alert_report(flat_records(spark, base), start, end, level)


def quake_time_range(spark: SparkSession, base: str, start: str = DEFAULT_START,
                     end: str | None = DEFAULT_END) -> DataFrame:
    """Records whose event time falls in a half-open range."""
    return (Q.in_time_range(flat_records(spark, base), start, end)
            .select("poll_id", "pos", "event_id", "time"))


def quake_alert_level(spark: SparkSession, base: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Records at one alert level."""
    return (Q.at_alert_level(flat_records(spark, base), level)
            .select("poll_id", "pos", "event_id", "alert"))


def quake_event_latest(spark: SparkSession, base: str) -> DataFrame:
    """The latest revision of each event and how often it was received."""
    return Q.latest_events(flat_records(spark, base))


def feed_coverage_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Stretches of time no successful request covered."""
    return Q.coverage_gaps(read_table(spark, base, "quake_polls"))


def quake_magnitude_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day and event type: records, events, largest and mean magnitude."""
    return Q.magnitude_daily(flat_records(spark, base))


# --- expected results, stated in DuckDB SQL ----------------------------------

QUAKE_REJECTS_SQL = """
WITH p AS (
  SELECT poll_id, http_status, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN body::JSON END AS doc
  FROM quake_polls
)
SELECT poll_id, CASE
    WHEN http_status <> 200 THEN 'http_status'
    WHEN body IS NULL THEN 'no_body'
    ELSE 'bad_json' END AS reason
FROM p
WHERE NOT (http_status = 200 AND doc IS NOT NULL AND json_type(doc) = 'OBJECT'
           AND coalesce(json_type(doc, '$.features') = 'ARRAY', false))
"""

_FEATURES = """
WITH p AS (
  SELECT poll_id, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body::JSON END AS doc
  FROM quake_polls WHERE http_status = 200
), acc AS (
  SELECT poll_id, json_extract(doc, '$.features[*]') AS fs FROM p
  WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT'
    AND coalesce(json_type(doc, '$.features') = 'ARRAY', false)
), f AS (
  SELECT poll_id, CAST(generate_subscripts(fs, 1) - 1 AS INTEGER) AS pos, unnest(fs) AS feat FROM acc
), flat AS (
  SELECT poll_id, pos,
    feat->>'$.id' AS event_id,
    feat->>'$.properties.title' AS title,
    feat->>'$.properties.place' AS place,
    feat->>'$.properties.type' AS type,
    TRY_CAST(feat->>'$.properties.mag' AS DOUBLE) AS mag,
    feat->>'$.properties.magType' AS "magType",
    TRY_CAST(feat->>'$.properties.time' AS BIGINT) AS time,
    epoch_ms(TRY_CAST(feat->>'$.properties.time' AS BIGINT)) AS event_time,
    feat->>'$.properties.alert' AS alert,
    TRY_CAST(feat->>'$.properties.cdi' AS DOUBLE) AS cdi,
    TRY_CAST(feat->>'$.properties.tsunami' AS BIGINT) AS tsunami,
    TRY_CAST(feat->>'$.properties.updated' AS BIGINT) AS updated,
    CASE WHEN NOT json_exists(feat, '$.geometry') THEN 0.0
         ELSE TRY_CAST(feat->>'$.geometry.coordinates[1]' AS DOUBLE) END AS latitude,
    CASE WHEN NOT json_exists(feat, '$.geometry') THEN 0.0
         ELSE TRY_CAST(feat->>'$.geometry.coordinates[0]' AS DOUBLE) END AS longitude
  FROM f
)
"""

QUAKE_FLATTEN_SQL = _FEATURES + """
SELECT poll_id, pos, event_id, title, place, type, mag, "magType", time, event_time, alert,
       cdi, tsunami, latitude, longitude FROM flat
"""

LOCATION_COUNT_SQL = _FEATURES + """
SELECT latitude + 0.0 AS latitude, longitude + 0.0 AS longitude, CAST(count(*) AS BIGINT) AS count
FROM flat WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
"""

LOCATION_HISTORY_SQL = _FEATURES + """
, t AS (
  SELECT latitude + 0.0 AS latitude, longitude + 0.0 AS longitude,
    make_timestamptz(((epoch_us(polled_at) + 9999999) // 10000000) * 10000000) AS valid_from, count(*) AS added
  FROM flat JOIN quake_polls USING (poll_id) WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
)
SELECT latitude, longitude, valid_from, lead(valid_from) OVER w AS valid_to,
  CAST(sum(added) OVER w AS BIGINT) AS occurrence
FROM t WINDOW w AS (PARTITION BY latitude, longitude ORDER BY valid_from)
"""

LAST_FEATURE_PER_POLL_SQL = _FEATURES + """
SELECT poll_id, pos, event_id, title, time FROM flat
QUALIFY pos = max(pos) OVER (PARTITION BY poll_id)
"""

QUAKE_NOTIFY_SQL = _FEATURES + """
SELECT poll_id, pos, title AS message FROM flat
"""

QUAKE_ALERT_REPORT_SQL = _FEATURES + f"""
SELECT poll_id, pos, time, place, cdi, tsunami FROM flat
WHERE time >= epoch_ms(TIMESTAMP '{DEFAULT_START}') AND time < epoch_ms(TIMESTAMP '{DEFAULT_END}')
  AND alert = '{DEFAULT_LEVEL}'
"""

QUAKE_TIME_RANGE_SQL = _FEATURES + f"""
SELECT poll_id, pos, event_id, time FROM flat
WHERE time >= epoch_ms(TIMESTAMP '{DEFAULT_START}') AND time < epoch_ms(TIMESTAMP '{DEFAULT_END}')
"""

QUAKE_ALERT_LEVEL_SQL = _FEATURES + f"""
SELECT poll_id, pos, event_id, alert FROM flat WHERE alert = '{DEFAULT_LEVEL}'
"""

QUAKE_EVENT_LATEST_SQL = _FEATURES + """
SELECT event_id,
       arg_max(updated, (updated, poll_id, pos)) AS updated,
       arg_max(mag, (updated, poll_id, pos)) AS mag,
       arg_max(title, (updated, poll_id, pos)) AS title,
       arg_max(time, (updated, poll_id, pos)) AS time,
       arg_max(latitude, (updated, poll_id, pos)) AS latitude,
       arg_max(longitude, (updated, poll_id, pos)) AS longitude,
       CAST(count(*) AS BIGINT) AS received
FROM flat WHERE event_id IS NOT NULL GROUP BY event_id
"""

QUAKE_HISTORY_BACKFILL_SQL = _FEATURES + """
, r AS (
  SELECT * FROM flat WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated DESC NULLS LAST, poll_id DESC, pos DESC) = 1
)
SELECT event_id, time, updated, title, place, type, mag, "magType", alert, latitude, longitude FROM r
WHERE time >= epoch_ms(TIMESTAMP '2022-01-01') AND time < epoch_ms(TIMESTAMP '2026-04-01')
"""

QUAKE_MAGNITUDE_DAILY_SQL = _FEATURES + """
SELECT CAST(event_time AS DATE) AS day, type, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT event_id) AS BIGINT) AS events, max(mag) AS max_mag, avg(mag) AS avg_mag
FROM flat WHERE time IS NOT NULL GROUP BY ALL
"""

FEED_COVERAGE_GAPS_SQL = """
WITH ok AS (
  SELECT poll_id, polled_at, strptime(start_time, '%Y-%m-%dT%H:%M:%S')::TIMESTAMPTZ AS covered_from
  FROM quake_polls WHERE http_status = 200
), n AS (
  SELECT *, lead(poll_id) OVER w AS next_poll_id, lead(covered_from) OVER w AS next_from
  FROM ok WINDOW w AS (ORDER BY polled_at, poll_id)
)
SELECT poll_id, next_poll_id, polled_at AS gap_start, next_from AS gap_end,
       CAST(floor((epoch_us(next_from) - epoch_us(polled_at)) / 1000) AS BIGINT) AS gap_ms
FROM n WHERE next_from > polled_at
"""

LOCATION_SNAPSHOT_SQL = f"""
SELECT latitude, longitude, count AS occurrence FROM ({LOCATION_COUNT_SQL})
"""

NOTIFICATION_DELIVERIES_SQL = f"""
WITH n AS ({QUAKE_NOTIFY_SQL}), r AS (
  SELECT DISTINCT poll_id, pos, attempt, status FROM push_responses
), d AS (
  SELECT poll_id, pos, min(attempt) FILTER (status BETWEEN 200 AND 299) AS done FROM r GROUP BY ALL
), m AS (
  SELECT r.* FROM r JOIN d USING (poll_id, pos) WHERE done IS NULL OR attempt <= done
), a AS (
  SELECT poll_id, pos, count(*) AS attempts, max(attempt) AS last FROM m GROUP BY ALL
)
SELECT n.poll_id, n.pos, concat(n.poll_id, ':', n.pos) AS idempotency_key, n.message,
  coalesce(a.attempts, 0) AS attempts, r.status AS last_status,
  CASE WHEN d.done IS NOT NULL THEN 'delivered' WHEN a.attempts > 0 THEN 'failed' ELSE 'pending' END AS status
FROM n LEFT JOIN d USING (poll_id, pos) LEFT JOIN a USING (poll_id, pos)
LEFT JOIN r ON r.poll_id = n.poll_id AND r.pos = n.pos AND r.attempt = a.last
"""
