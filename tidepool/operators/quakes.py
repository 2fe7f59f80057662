"""Earthquake feed responses: checking, flattening and the jobs on records.

A feed response is a GeoJSON FeatureCollection.  A poll is usable when the
request returned 200 and the body is a JSON object whose ``features``
member is an array; anything else is set aside with a reason and the rest
continue.  Features become one record each by ``posexplode`` of the array,
which needs no shuffle.

GeoJSON writes coordinates as [longitude, latitude, depth]; records use that
standard order.  ``swap_axes=True`` reads coordinate 0 as latitude instead,
for data produced by tools that used that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions import json as J
from tidepool.functions.time import instant, parse_utc, utc_date, utc_instant
from tidepool.operators.frames import bind
from tidepool.operators.sequence import next_in_order

# Fields of one earthquake record as published to the earthquake topic.
RECORD_FIELDS = ["title", "place", "type", "mag", "magType", "time", "latitude", "longitude"]


def check_polls(polls: DataFrame) -> DataFrame:
    """Each poll with ``reason`` (null when usable) and ``features``, the
    feature array as VARIANT elements.  The body is parsed once, keeping
    only the feature array."""
    parsed = J.parse_object(F.col("body"), "struct<features: array<variant>, _end: variant>")
    staged = polls.select("poll_id", "polled_at", "start_time", "http_status", "body",
                          parsed.alias("_p"))
    checked = staged.select("poll_id", "polled_at", "start_time", "http_status", "body",
                            F.col("_p.features").alias("features"))
    reason = (F.when(F.col("http_status") != 200, "http_status")
              .when(F.col("body").isNull(), "no_body")
              .when(F.col("features").isNull(), "bad_json"))
    return bind(checked, ["poll_id", "polled_at", "start_time", "http_status"],
                reason=reason, features=F.col("features"))


def rejected_polls(checked: DataFrame) -> DataFrame:
    """Polls that cannot be used, with the first reason that applies."""
    return checked.where(F.col("reason").isNotNull()).select("poll_id", "reason")


def _coordinate(f: Column, index: int) -> Column:
    # Absent geometry means the default location 0.0; a null geometry or
    # null coordinates mean unknown.
    return (F.when(J.member(f, "geometry").isNull(), F.lit(0.0))
            .otherwise(J.get(f, "geometry", "coordinates", index, as_type="double")))


def flatten(checked: DataFrame, swap_axes: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per feature of every usable poll, with the poll's columns ``keep``."""
    lat_i, lon_i = (0, 1) if swap_axes else (1, 0)
    exploded = (checked.where(F.col("reason").isNull())
                .select("poll_id", *keep, F.posexplode("features").alias("pos", "f")))
    f = F.col("f")

    def prop(name: str, as_type: str) -> Column:
        return J.get(f, "properties", name, as_type=as_type).alias(name)

    time = J.get(f, "properties", "time", as_type="bigint")
    return exploded.select(
        "poll_id", *keep, F.col("pos").cast("int").alias("pos"),
        J.get(f, "id").alias("event_id"),
        prop("title", "string"), prop("place", "string"), prop("type", "string"),
        prop("mag", "double"), prop("magType", "string"),
        time.alias("time"), instant(time).alias("event_time"),
        prop("alert", "string"), prop("cdi", "double"), prop("tsunami", "bigint"),
        J.get(f, "properties", "updated", as_type="bigint").alias("updated"),
        _coordinate(f, lat_i).alias("latitude"),
        _coordinate(f, lon_i).alias("longitude"))


FLAT_COLUMNS = ["poll_id", "pos", "event_id", "title", "place", "type", "mag", "magType",
                "time", "event_time", "alert", "cdi", "tsunami", "latitude", "longitude"]


def record_values(flat: DataFrame) -> DataFrame:
    """Each record as the JSON object published to the earthquake topic;
    the record is its own key."""
    value = J.record_json(**{c: F.col(c) for c in RECORD_FIELDS})
    return flat.select("poll_id", "pos", value.alias("value"))


def _plain_zero(c: str) -> Column:
    # -0.0 and 0.0 group together; show the group as 0.0.
    return F.when(F.col(c) == 0.0, F.lit(0.0)).otherwise(F.col(c)).alias(c)


def location_counts(flat: DataFrame) -> DataFrame:
    """Records per exact (latitude, longitude); unknown locations left out."""
    return (flat.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select(_plain_zero("latitude"), _plain_zero("longitude"))
            .groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("count")))


def location_history(flat: DataFrame, tick_seconds: int = 10) -> DataFrame:
    """Every location's running count, as stretches of ticks with the same count.

    ``flat`` has ``latitude``, ``longitude`` and ``polled_at``; a record counts from
    the first tick at or after its poll.  ``valid_to`` is the tick of the next
    change, null for the last stretch.  The history grows with the changes,
    not with the ticks.
    """
    width = tick_seconds * 1_000_000
    tick = F.ceil(F.unix_micros("polled_at") / F.lit(width)) * width
    added = (flat.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
             .select(_plain_zero("latitude"), _plain_zero("longitude"), F.timestamp_micros(tick).alias("valid_from"))
             .groupBy("latitude", "longitude", "valid_from").agg(F.count(F.lit(1)).alias("added")))
    place = Window.partitionBy("latitude", "longitude").orderBy("valid_from")
    return added.select("latitude", "longitude", "valid_from", F.lead("valid_from").over(place).alias("valid_to"),
                        F.sum("added").over(place).alias("occurrence"))


def decimal_text(x: Column) -> Column:
    """A double as plain decimal text that parses back to the same double.

    Spark prints doubles with the shortest digits that round-trip, in
    scientific notation when very small or large ("1.0E-4").  Those digits
    are kept and only the decimal point is moved, so the text is exact.
    """
    s = x.cast("string")
    pattern = r"^(-?)([0-9]+)\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, pattern, 1)
    whole = F.regexp_extract(s, pattern, 2)
    digits = F.concat(whole, F.regexp_extract(s, pattern, 3))
    point = F.length(whole) + F.regexp_extract(s, pattern, 4).cast("int")
    n = F.length(digits)
    plain = (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
             .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
             .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."),
                                 F.substr(digits, point + 1))))
    plain = F.regexp_replace(plain, r"(\.[0-9]*?[0-9])0+$", "$1")
    return F.when(s.contains("E"), F.concat(sign, plain)).otherwise(s)


def format_location_key(lat: Column, lon: Column) -> Column:
    """'latitude,longitude' text."""
    return F.concat(decimal_text(lat), F.lit(","), decimal_text(lon))


def parse_location_key(key: Column) -> tuple[Column, Column, Column]:
    """(latitude, longitude, ok) from 'latitude,longitude' text; both null
    and ok false unless there are exactly two parts that parse as doubles."""
    parts = F.split(key, ",")
    a = F.get(parts, 0).try_cast("double")
    b = F.get(parts, 1).try_cast("double")
    ok = (F.size(parts) == 2) & a.isNotNull() & b.isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    return F.when(ok, a), F.when(ok, b), ok


def location_key_roundtrip(counts: DataFrame) -> DataFrame:
    key = format_location_key(F.col("latitude"), F.col("longitude"))
    keyed = counts.select("latitude", "longitude", key.alias("key"))
    plat, plon, ok = parse_location_key(F.col("key"))
    return keyed.select("latitude", "longitude", "key", plat.alias("parsed_latitude"),
                        plon.alias("parsed_longitude"), ok.alias("ok"))


def last_feature(checked: DataFrame) -> DataFrame:
    """The feature at the highest position of each usable, non-empty poll,
    read in place from the array (no shuffle)."""
    f = F.element_at(F.col("features"), -1)
    return (checked.where(F.col("reason").isNull() & (F.size("features") > 0))
            .select("poll_id", (F.size("features") - 1).alias("pos"),
                    J.get(f, "id").alias("event_id"),
                    J.get(f, "properties", "title").alias("title"),
                    J.get(f, "properties", "time", as_type="bigint").alias("time")))


def epoch_ms(instant: str) -> Column:
    """Epoch milliseconds of an ISO instant (UTC when it names no zone)."""
    return F.lit(int(utc_instant(instant).timestamp() * 1000))


def in_time_range(flat: DataFrame, start: str, end: str | None = None) -> DataFrame:
    """Records with start <= time and, when given, time < end (half-open, so
    consecutive ranges tile).  Records without a time are dropped."""
    cond = F.col("time") >= epoch_ms(start)
    if end is not None:
        cond = cond & (F.col("time") < epoch_ms(end))
    return flat.where(cond)


def at_alert_level(flat: DataFrame, level: str) -> DataFrame:
    """Records whose alert equals ``level`` exactly; null never matches."""
    return flat.where(F.col("alert") == F.lit(level))


def alert_report(flat: DataFrame, start: str, end: str, level: str) -> DataFrame:
    return (at_alert_level(in_time_range(flat, start, end), level)
            .select("poll_id", "pos", "time", "place", "cdi", "tsunami"))


def latest_events(flat: DataFrame) -> DataFrame:
    """Latest revision of each event (largest updated, then poll_id, then
    pos) and how many times it was received."""
    order = F.struct("updated", "poll_id", "pos")
    latest = F.max_by(F.struct("updated", "mag", "title", "time", "latitude", "longitude"), order)
    return (flat.where(F.col("event_id").isNotNull())
            .groupBy("event_id")
            .agg(latest.alias("r"), F.count(F.lit(1)).alias("received"))
            .select("event_id", "r.updated", "r.mag", "r.title", "r.time",
                    "r.latitude", "r.longitude", "received"))


def latest_revisions(flat: DataFrame) -> DataFrame:
    """Every column of each event's latest revision (see ``latest_events``)."""
    columns = ["time", "updated", "title", "place", "type", "mag", "magType", "alert", "latitude", "longitude"]
    latest = F.max_by(F.struct(*columns), F.struct("updated", "poll_id", "pos"))
    return (flat.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(latest.alias("r"))
            .select("event_id", *(f"r.{c}" for c in columns)))


def coverage_gaps(polls: DataFrame) -> DataFrame:
    """Stretches no successful request covered.

    A successful poll covers [start_time, polled_at).  Polls are put in
    (polled_at, poll_id) order; where the next poll starts after this one
    was made, the stretch between is a gap.
    """
    ok = (polls.where(F.col("http_status") == 200)
          .select("poll_id", "polled_at",
                  parse_utc(F.col("start_time")).alias("covered_from")))
    paired = next_in_order(ok, ["polled_at", "poll_id"], ["poll_id", "covered_from"])
    gaps = paired.where(F.col("next_covered_from") > F.col("polled_at"))
    gap_us = F.unix_micros("next_covered_from") - F.unix_micros("polled_at")
    return gaps.select("poll_id", F.col("next_poll_id").alias("next_poll_id"),
                       F.col("polled_at").alias("gap_start"),
                       F.col("next_covered_from").alias("gap_end"),
                       F.floor(gap_us / 1000).cast("bigint").alias("gap_ms"))


def magnitude_daily(flat: DataFrame) -> DataFrame:
    """Per UTC day and event type: records, distinct events, largest and
    mean magnitude.

    Aggregated in two steps (per event, then per day and type) so distinct
    counting needs no row expansion and a busy day is combined map side.
    """
    per_event = (flat.where(F.col("time").isNotNull())
                 .select(utc_date(F.col("event_time")).alias("day"), "type", "event_id", "mag")
                 .groupBy("day", "type", "event_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.max("mag").alias("mx"),
                      F.sum("mag").alias("s"), F.count("mag").alias("c")))
    return per_event.groupBy("day", "type").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count("event_id").cast("bigint").alias("events"),
        F.max("mx").alias("max_mag"),
        (F.sum("s") / F.sum("c")).alias("avg_mag"))


def notifications(flat: DataFrame) -> DataFrame:
    """One notification per record: its title, with no threshold."""
    return flat.select("poll_id", "pos", F.col("title").alias("message"))


def deliveries(notes: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per notification with its idempotency key, the attempts made,
    the last status and the outcome.

    ``notes`` has ``poll_id, pos, message``; ``responses`` one row per attempt,
    accepted when its status is 200 to 299.  Attempts after an acceptance are
    second deliveries and do not count.
    """
    keys = ["poll_id", "pos"]
    tries = responses.select(*keys, "attempt", "status").distinct()
    ok = F.coalesce(F.col("status").between(200, 299), F.lit(False))
    done_at = F.min(F.when(ok, F.col("attempt"))).over(Window.partitionBy(*keys))
    made = (tries.withColumn("done_at", done_at).where("done_at IS NULL OR attempt <= done_at")
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("attempts"),
                                F.max_by("status", "attempt").alias("last_status"),
                                F.max(ok).alias("accepted")))
    return notes.join(made, keys, "left").select(
        *keys, F.concat_ws(":", *keys).alias("idempotency_key"), "message",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "last_status",
        F.when(F.col("accepted"), "delivered").when(F.col("attempts") > 0, "failed")
        .otherwise("pending").alias("status"))
