"""Page-view messages: decoding against the record schema and counting.

A page view is the JSON object ``{"id": string, "user": string or null}``;
extra members are ignored.  Decoding never raises: every message gets
either a typed record or the first reason it was rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.time import utc_date
from tidepool.operators.records import Field, decode_records
from tidepool.operators.sequence import next_in_order, prior_running_max
from tidepool.tables import MESSAGE_KEY

PAGE_VIEW = {"id": Field(), "user": Field(nullable=True)}

# Rejection reasons, in the order they are checked.
REJECT_REASONS = ("null_value", "bad_utf8", "bad_json", "missing_field", "wrong_type")

# DataSketches HLL precision for visitor estimates: 2^14 buckets give a
# relative standard error near 0.8%, and small sets are counted exactly.
HLL_LG_K = 14


def decode_page_views(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Message position, ``id``, ``user`` and ``error`` for each message.

    ``error`` is null for accepted messages; rejected ones have null id and
    user.  Columns named in ``keep`` (for example ``timestamp``) are carried
    through.  The JSON is parsed once, keeping only ``id`` and ``user``.
    """
    return decode_records(messages, PAGE_VIEW, [*MESSAGE_KEY, *keep])


def accepted(decoded: DataFrame) -> DataFrame:
    """Only the messages that decoded into a page view."""
    return decoded.where(F.col("error").isNull())


def count_views(views: DataFrame) -> DataFrame:
    """All-time views per page id; repeat visits count."""
    return views.groupBy("id").agg(F.count(F.lit(1)).alias("views"))


def hourly_views(views: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Views per page id in hourly tumbling windows aligned to UTC hours."""
    return (views.groupBy(F.window(time_col, "1 hour").alias("w"), "id")
            .agg(F.count(F.lit(1)).alias("views"))
            .select("id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "views"))


def unique_visitors_approx(views: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null users per page id (HLL sketch).

    Sketches merge map side, so a hot page costs one sketch per task.
    """
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user"), lg_k))
    return views.groupBy("id").agg(est.cast("double").alias("visitors"))


def fold_users(views: DataFrame) -> DataFrame:
    """Per-user views, distinct pages, and first and last page by
    (timestamp, partition, offset).

    Two aggregations with map-side combining: first per (user, page), then
    per user, so a hot user never gathers its raw rows in one task.
    """
    order = F.struct("timestamp", "partition", "offset")
    per_page = (views.where(F.col("user").isNotNull())
                .groupBy("user", "id")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.min(order).alias("first_key"),
                     F.max(order).alias("last_key")))
    return per_page.groupBy("user").agg(
        F.sum("n").cast("bigint").alias("views"),
        F.count(F.lit(1)).cast("bigint").alias("pages"),
        F.min_by("id", "first_key").alias("first_page"),
        F.max_by("id", "last_key").alias("last_page"))


# Microseconds per piece when a user's views are scanned in time order.
SESSION_PIECE = 3_600_000_000


def sessions(views: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """Visits of each user: views with less than ``gap_seconds`` between them.

    Views without a user are left out.  A visit starts at a view with no
    earlier view of that user within the gap; every view belongs to the latest
    start up to it.  Both are running maxima over time, computed piecewise, so
    one busy user is spread over many tasks.
    """
    timed = views.where(F.col("user").isNotNull()).withColumn("_at", F.unix_micros("timestamp"))
    spaced = prior_running_max(timed, ["user"], "_at", "_at", "_previous", SESSION_PIECE)
    opens = F.col("_previous").isNull() | (F.col("_at") - F.col("_previous") >= gap_seconds * 1_000_000)
    marked = spaced.withColumn("_start", F.when(opens, F.col("_at"))).drop("_previous")
    placed = prior_running_max(marked, ["user"], "_at", "_start", "_open", SESSION_PIECE)
    order = F.struct("timestamp", "partition", "offset")
    per_page = (placed.groupBy("user", F.coalesce("_start", "_open").alias("_session"), "id")
                .agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("first_key"),
                     F.max(order).alias("last_key")))
    return per_page.groupBy("user", "_session").agg(
        F.min("first_key.timestamp").alias("session_start"),
        F.max("last_key.timestamp").alias("session_end"),
        F.sum("n").alias("views"), F.count(F.lit(1)).alias("pages"),
        F.min_by("id", "first_key").alias("entry_page"),
        F.max_by("id", "last_key").alias("exit_page")).drop("_session")


# Buckets per day when ranking pages; each bucket keeps only its own top k.
TOP_BUCKETS = 64


def top_pages_daily(views: DataFrame, k: int = 10, time_col: str = "timestamp") -> DataFrame:
    """The ``k`` most viewed pages of each UTC day (ties by page id).

    Ranked in two exact steps: the top ``k`` within each (day, hash bucket
    of the id), then the top ``k`` of those per day.  A page in the day's
    top ``k`` is in its bucket's top ``k``, so nothing is lost, and a busy
    day is ranked by many tasks.
    """
    daily = (views.groupBy(utc_date(F.col(time_col)).alias("day"), "id")
             .agg(F.count(F.lit(1)).alias("views")))
    order = [F.col("views").desc(), F.col("id").asc()]
    bucket = F.pmod(F.xxhash64("id"), F.lit(TOP_BUCKETS))
    local = (daily.withColumn("_bucket", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("day", "_bucket").orderBy(*order)))
             .where(F.col("_r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "id", "views")


def transitions(views: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """How often visitors go from one page to the next, and the share of all steps
    from that page.  A visit's last view steps to null; visits are as in ``sessions``.

    Each view finds the next one in the order of all users' views, so that one
    busy user is spread over many tasks.
    """
    order = ["user", "timestamp", "partition", "offset"]
    followed = next_in_order(views.where(F.col("user").isNotNull()).select(*order, "id"), order,
                             ["user", "timestamp", "id"])
    gap = F.unix_micros("next_timestamp") - F.unix_micros("timestamp")
    stays = (F.col("next_user") == F.col("user")) & (gap < gap_seconds * 1_000_000)
    steps = (followed.groupBy(F.col("id").alias("from_page"), F.when(stays, F.col("next_id")).alias("to_page"))
             .agg(F.count(F.lit(1)).alias("steps")))
    total = F.sum("steps").over(Window.partitionBy("from_page"))
    return steps.withColumn("share", F.col("steps") / total)
