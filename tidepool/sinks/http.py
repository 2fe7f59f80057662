"""HTTP calls from Spark tasks.

Requests are made inside ``mapInPandas``: each task opens one client and
runs a bounded pool of ``concurrency`` workers over its rows, so the total
in flight is bounded per task and no row passes through the driver.  The
transport is injected, which lets tests and dry runs avoid the network.
"""

from __future__ import annotations

import logging
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.tables import is_dir

log = logging.getLogger(__name__)


class UrllibTransport:
    """GET requests with the standard library; one instance per task."""

    def __init__(self, timeout: float = 10.0):
        self.timeout = timeout

    def get(self, url: str, headers: dict[str, str] | None = None) -> tuple[int | None, str | None]:
        try:
            req = urllib.request.Request(url, headers=headers or {})
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return int(resp.status), None
        except urllib.error.HTTPError as e:
            return int(e.code), None
        except Exception as e:  # network failures are recorded, not raised
            return None, f"{type(e).__name__}: {e}"


def request_url(base: str, param: str, value) -> F.Column:
    """``base?param=value`` with the value URL-encoded."""
    return F.concat(F.lit(base + ("&" if "?" in base else "?") + param + "="),
                    F.url_encode(value.cast("string")))


def fan_out(requests: DataFrame, url_col: str, transport_factory: Callable[[], object],
            concurrency: int = 10, key_col: str | None = None,
            max_in_flight: int | None = None) -> DataFrame:
    """One GET per row, at most ``concurrency`` at a time in each task.
    Adds ``status`` (null when no response) and ``error``.  When
    ``key_col`` is given its value is sent as the Idempotency-Key header.

    ``max_in_flight`` bounds the requests in flight over the whole job for
    an endpoint with a global limit: the rows are spread over
    ``max_in_flight // concurrency`` tasks (at least one)."""
    if max_in_flight is not None:
        tasks = max(1, max_in_flight // concurrency)
        requests = requests.repartition(tasks)
    schema = T.StructType(requests.schema.fields + [
        T.StructField("status", T.IntegerType()), T.StructField("error", T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for pdf in batches:
                keys = pdf[key_col].astype(str) if key_col else [None] * len(pdf)

                def call(args):
                    url, key = args
                    headers = {"Idempotency-Key": key} if key is not None else {}
                    return transport.get(url, headers)
                results = list(pool.map(call, zip(pdf[url_col], keys)))
                out = pdf.copy()
                out["status"] = pd.array([r[0] for r in results], dtype="Int32")
                out["error"] = [r[1] for r in results]
                yield out
    return requests.mapInPandas(run, schema)


class Notifier:
    """foreachBatch target that sends each record's message to ``endpoint``.

    Each notification carries an idempotency key made from ``key_cols``.
    Every attempt is added to the log in ``log_path``; a retried or replayed
    batch skips keys already delivered.  Failed deliveries are logged and
    recorded, and the stream continues.  A record without a message is sent
    with an empty text.
    """

    def __init__(self, endpoint: str, log_path: str, transport_factory: Callable[[], object],
                 key_cols: tuple[str, ...] = ("poll_id", "pos"), message_col: str = "message",
                 concurrency: int = 10):
        self.endpoint = endpoint
        self.log_path = log_path.rstrip("/")
        self.transport_factory = transport_factory
        self.key_cols = key_cols
        self.message_col = message_col
        self.concurrency = concurrency

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keyed = batch.withColumn("idempotency_key",
                                 F.concat_ws(":", *[F.col(c).cast("string") for c in self.key_cols]))
        if is_dir(spark, self.log_path):
            done = spark.read.parquet(self.log_path).where(F.col("status").between(200, 299))
            keyed = keyed.join(done.select("idempotency_key"), "idempotency_key", "left_anti")
        reqs = keyed.withColumn("url", request_url(
            self.endpoint, "text", F.coalesce(F.col(self.message_col), F.lit(""))))
        sent = fan_out(reqs, "url", self.transport_factory, self.concurrency, "idempotency_key")
        attempt = uuid.uuid4().hex
        entries = f"{self.log_path}/batch_id={int(batch_id)}"
        (sent.select("idempotency_key", "status", "error", F.lit(attempt).alias("attempt"))
         .write.mode("append").parquet(entries))
        failed = (spark.read.parquet(entries).where(F.col("attempt") == attempt)
                  .where(F.col("status").isNull() | (F.col("status") >= 300)).count())
        if failed:
            log.warning("batch %s: %d notifications failed", batch_id, failed)
