"""Loading a long range of time from a feed, slice after slice."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidepool.sinks.tables import numbered_folders


def backfill(spark: SparkSession, request: Callable[[dt.datetime, dt.datetime], DataFrame], path: str,
             start: dt.datetime, end: dt.datetime, slice_days: int = 90,
             partition_by: list[str] | None = None) -> DataFrame:
    """Write ``request(from, to)`` for consecutive slices of [start, end) to ``path``.

    Each slice is a folder named by the minute it ends at; one that failed
    half-way is requested again.  A later call continues after the last finished
    slice, also with slices of another length.  Returns all slices so far.
    """
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    minute = dt.timedelta(minutes=1)
    done = [epoch + n * minute for n in numbered_folders(spark, path, "until")]
    at = max([start, *done])
    while at < end:
        until = min(at + dt.timedelta(days=slice_days), end)
        (request(at, until).write.mode("overwrite").partitionBy(*(partition_by or []))
         .parquet(f"{path}/until={(until - epoch) // minute}"))
        at = until
    return spark.read.schema(request(start, start).schema).option("basePath", path).parquet(
        *(f"{path}/until={n}" for n in numbered_folders(spark, path, "until")))
