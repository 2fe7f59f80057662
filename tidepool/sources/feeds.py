"""Polling HTTP feeds from Spark: one request per time slice, on executors.

``feed_source(fetch)`` builds a Python data source whose rows are the
responses to ``fetch(start_iso, end_iso) -> (http_status, body)`` for
consecutive time slices.  As a batch source it covers [start, end); as a
stream its offset is the end of the last slice fetched, so a restarted
query continues where it stopped instead of re-polling or skipping time.
Requests run in the read tasks, in up to ``max_partitions`` runs of consecutive
slices, so that a range of years is planned at once and fetched in parallel.
Conditions on ``slice_start`` shorten the range of a batch read with the option
``push_filters``, which needs ``spark.sql.python.filterPushdown.enabled``.  The responses are the same rows the landed-table
jobs read (``poll_id`` aside), so landing them and computing from the
landed copy gives repeatable results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader,
                                    GreaterThan, GreaterThanOrEqual, InputPartition, LessThan,
                                    LessThanOrEqual)

RESPONSE_SCHEMA = "slice_start timestamp, slice_end timestamp, http_status int, body string"


def feed_source(fetch: Callable[[str, str], tuple[int, str | None]],
                name: str = "tidepool_feed", clock: Callable[[], float] | None = None) -> type:
    """A data source class for ``spark.dataSource.register``.

    Options: ``start`` and ``end`` (ISO instants, UTC; ``end`` only for
    batch reads), ``slice_seconds`` (default 5) and ``max_partitions`` (default 1000).  ``clock`` returns the
    current epoch seconds for streams (default: the real clock).
    """
    import datetime as dt
    import math
    import time

    def parse(s: str) -> float:
        at = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
        return (at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)).timestamp()

    def iso(t: float) -> str:
        return dt.datetime.fromtimestamp(t, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")

    class Run(InputPartition):
        """Consecutive slices: those numbered ``first`` to ``last`` - 1 from ``lo`` on."""

        def __init__(self, lo: float, hi: float, step: float, first: int, last: int):
            self.lo, self.hi, self.step, self.first, self.last = lo, hi, step, first, last

    def runs(lo: float, hi: float, step: float, most: int) -> list:
        n = max(0, math.ceil((hi - lo) / step))
        parts = min(n, most)
        return [Run(lo, hi, step, n * i // parts, n * (i + 1) // parts) for i in range(parts)]

    def fetch_rows(run):
        utc = dt.timezone.utc
        for i in range(run.first, run.last):
            start, end = run.lo + i * run.step, min(run.lo + (i + 1) * run.step, run.hi)
            status, body = fetch(iso(start), iso(end))
            yield dt.datetime.fromtimestamp(start, utc), dt.datetime.fromtimestamp(end, utc), status, body

    class Reader(DataSourceReader):
        def __init__(self, options):
            self.lo, self.hi = parse(options["start"]), parse(options["end"])
            self.step = float(options.get("slice_seconds", 5))
            self.most = int(options.get("max_partitions", 1000))

        def partitions(self):
            return runs(self.lo, self.hi, self.step, self.most)

        def read(self, partition):
            yield from fetch_rows(partition)

    class FilteringReader(Reader):
        def pushFilters(self, filters):
            """Leave out slices that no row can come from; Spark still tests the rows."""
            start = self.lo
            for f in filters:
                if getattr(f, "attribute", None) != ("slice_start",) or not isinstance(getattr(f, "value", None), dt.datetime):
                    continue
                place = (f.value.timestamp() - start) / self.step
                if isinstance(f, (GreaterThan, GreaterThanOrEqual)):
                    self.lo = max(self.lo, start + math.floor(place) * self.step)
                elif isinstance(f, (LessThan, LessThanOrEqual)):
                    self.hi = min(self.hi, start + (math.floor(place) + 1) * self.step)
            return filters

    class StreamReader(DataSourceStreamReader):
        def __init__(self, options):
            self.start = parse(options["start"])
            self.step = float(options.get("slice_seconds", 5))
            self.most = int(options.get("max_partitions", 1000))
            self.now = clock or time.time

        def initialOffset(self):
            return {"until": self.start}

        def latestOffset(self):
            # Only whole slices that have ended are fetched.
            done = self.start + ((self.now() - self.start) // self.step) * self.step
            return {"until": max(self.start, done)}

        def partitions(self, start, end):
            return runs(start["until"], end["until"], self.step, self.most)

        def read(self, partition):
            yield from fetch_rows(partition)

        def commit(self, end):
            pass

    class Feed(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return RESPONSE_SCHEMA

        def reader(self, schema):
            filtering = self.options.get("push_filters", "false") == "true"
            return (FilteringReader if filtering else Reader)(self.options)

        def streamReader(self, schema):
            return StreamReader(self.options)

    return Feed
