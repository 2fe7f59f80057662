"""Sending records until the receiver accepts them.

A refused record waits in a queue and is sent again after a delay that
doubles each time.  One that is refused too often becomes a dead letter.
Everything is kept in tables, so that a restarted job neither forgets a
record nor sends an accepted one again.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sinks.http import fan_out, request_url
from tidepool.sinks.tables import append_with_batch, numbered_folders

log = logging.getLogger(__name__)
PASSES = 1_000_000  # step numbers for each batch


def http_sender(endpoint: str, transport_factory: Callable[[], object], keys: list[str],
                concurrency: int = 10) -> Callable[[DataFrame], DataFrame]:
    """Sends each ``message`` to ``endpoint`` with an idempotency key made from
    ``keys``, so that the receiver knows a record that is sent again."""
    def send(records: DataFrame) -> DataFrame:
        requests = records.withColumns({
            "idempotency_key": F.concat_ws(":", *(F.col(k).cast("string") for k in keys)),
            "url": request_url(endpoint, "text", F.coalesce("message", F.lit("")))})
        return fan_out(requests, "url", transport_factory, concurrency, "idempotency_key").drop(
            "url", "idempotency_key", "error")
    return send


def recorded_sender(answers: DataFrame, keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Gives each attempt the ``status`` recorded for it in ``answers``."""
    known = answers.groupBy(*keys, "attempt").agg(F.max("status").alias("status"))
    return lambda records: records.join(known, [*keys, "attempt"], "left")


class RetryQueue:
    """foreachBatch target that sends records (``keys``, ``message`` and the time
    ``due_at``) through ``send``, which adds a ``status``; 200 to 299 accepts.

    A batch sends its own records and those in the queue that are due by
    ``clock``; without a clock nothing waits.  Under ``root`` lie ``attempts``
    (one row per attempt), ``queue`` (what waits after each step) and
    ``dead_letters``.  A step reads the queue that the last one left, not the
    attempts so far.  A step that failed half-way is taken up where it stopped.
    Records must differ in ``keys``.
    """

    def __init__(self, send: Callable[[DataFrame], DataFrame], root: str, keys: list[str],
                 max_attempts: int = 5, delay_seconds: float = 10,
                 clock: Callable[[], dt.datetime] | None = None):
        self.send, self.root, self.keys = send, root.rstrip("/"), list(keys)
        self.max_attempts, self.delay_seconds, self.clock = max_attempts, delay_seconds, clock

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, step = batch.sparkSession, batch_id * PASSES
        if step not in self._steps(spark):
            self._take(spark, step, batch.select(*self.keys, F.lit(1).alias("attempt"), "message", "due_at"))
        self.send_due(spark)

    def send_due(self, spark: SparkSession) -> None:
        """Send what has become due since the last step.  To be called now and then
        while no new records arrive, but not beside a running batch."""
        while steps := self._steps(spark):
            if self._due(self._waiting(spark, steps[-1])).isEmpty():
                return
            self._take(spark, steps[-1] + 1, None)

    def attempts(self, spark: SparkSession) -> DataFrame:
        """One row per attempt made, with its ``status`` and ``outcome``."""
        return spark.read.parquet(f"{self.root}/attempts").drop("batch_id")

    def _steps(self, spark: SparkSession) -> list[int]:
        return numbered_folders(spark, f"{self.root}/queue", "batch_id")

    def _waiting(self, spark: SparkSession, step: int) -> DataFrame:
        return spark.read.parquet(f"{self.root}/queue/batch_id={step}")

    def _due(self, waiting: DataFrame) -> DataFrame:
        return waiting if self.clock is None else waiting.where(F.col("due_at") <= F.lit(self.clock()))

    def _take(self, spark: SparkSession, step: int, new: DataFrame | None) -> None:
        before = [s for s in self._steps(spark) if s < step]
        waiting = self._waiting(spark, before[-1]) if before else new.limit(0)
        if step not in numbered_folders(spark, f"{self.root}/attempts", "batch_id"):
            due = self._due(waiting)
            accepted = F.coalesce(F.col("status").between(200, 299), F.lit(False))
            outcome = (F.when(accepted, "delivered").when(F.col("attempt") >= self.max_attempts, "dead")
                       .otherwise("retry"))
            sent = self.send(due if new is None else due.unionByName(new))
            append_with_batch(f"{self.root}/attempts")(
                sent.select(*self.keys, "attempt", "message", "due_at", "status", outcome.alias("outcome")), step)
        made = spark.read.parquet(f"{self.root}/attempts/batch_id={step}")
        dead = made.where("outcome = 'dead'")
        append_with_batch(f"{self.root}/dead_letters")(dead.drop("outcome"), step)
        wait = F.make_dt_interval(secs=F.lit(self.delay_seconds) * F.pow(F.lit(2), F.col("attempt") - 1))
        again = made.where("outcome = 'retry'").select(
            *self.keys, (F.col("attempt") + 1).alias("attempt"), "message", (F.col("due_at") + wait).alias("due_at"))
        left = waiting.join(made.select(*self.keys), self.keys, "left_anti")
        append_with_batch(f"{self.root}/queue")(left.unionByName(again), step)
        if given_up := dead.count():
            log.warning("step %d: %d records were refused %d times", step, given_up, self.max_attempts)
