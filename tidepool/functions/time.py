"""Time helpers: look-back windows, ISO formatting and elapsed times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"
ISO_DAY = "yyyy-MM-dd"


def lookback_utc(local_time: Column, seconds: int, zone: str) -> Column:
    """The UTC instant ``seconds`` before a wall-clock time read in ``zone``
    (for example the start of a feed request window)."""
    return F.to_utc_timestamp(local_time - F.make_dt_interval(secs=F.lit(seconds)), zone)


def format_iso_seconds(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` in the session time zone, whole seconds."""
    return F.date_format(ts, ISO_SECONDS)


def format_day(ts: Column) -> Column:
    return F.date_format(ts, ISO_DAY)


def seconds_to_ms(seconds: Column) -> Column:
    return seconds * F.lit(1000.0)


def elapsed_ms(start: Column, end: Column) -> Column:
    """Milliseconds from ``start`` to ``end`` (microsecond precision)."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1000.0)


def stamp(df, column: str = "stamped_at", clock: str | None = None):
    """Attach the current time, or a fixed ``clock`` instant for replays."""
    now = F.lit(utc_instant(clock)) if clock else F.current_timestamp()
    return df.withColumn(column, now)


_MICROS_PER_DAY = 86_400_000_000


def instant(millis: Column) -> Column:
    """Epoch milliseconds as a timestamp; null outside the years 1 to 9999."""
    return F.when(millis.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(millis))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_text(ts: Column) -> Column:
    """An instant as UTC ``yyyy-MM-ddTHH:mm:ss`` text, whatever the session
    time zone (built from the epoch value, so daylight-saving changes in
    the session zone cannot shift it)."""
    micros = F.unix_micros(ts)
    days = F.floor(micros / F.lit(_MICROS_PER_DAY))
    secs = F.floor((micros - days * F.lit(_MICROS_PER_DAY)) / F.lit(1_000_000)).cast("int")
    text = F.format_string("%sT%02d:%02d:%02d", F.date_from_unix_date(days.cast("int")).cast("string"),
                           (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int"), secs % 60)
    return F.when(ts.isNotNull(), text)


def parse_utc(text: Column, pattern: str = ISO_SECONDS) -> Column:
    """Wall-clock text in UTC (no zone designator) as an instant, whatever
    the session time zone; null when it does not match ``pattern``."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(pattern + "X"))


def utc_instant(iso: str):
    """A Python datetime for an ISO instant; text without a zone is UTC."""
    import datetime as dt
    t = dt.datetime.fromisoformat(iso.replace("Z", "+00:00"))
    return t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
