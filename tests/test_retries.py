"""Refused notifications are sent again until accepted or given up.

Endpoints and their answers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tests.test_streaming import place, split_table
from tidepool.plans import jobs, quakes
from tidepool.sinks.retries import RetryQueue, http_sender
from tidepool.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

START = dt.datetime(2026, 3, 2, 12)
COLUMNS = ["poll_id", "pos", "attempt", "message", "due_at", "status", "outcome"]


class ByMessage:
    """Accepts a message unless it says 'never'."""

    def get(self, url, headers=None):
        return (500, None) if "never" in url else (200, None)


def records(spark, *rows):
    return spark.createDataFrame([(*r, START) for r in rows], "poll_id long, pos int, message string, due_at timestamp")


def plain_attempts(spark, base, polls, max_attempts=5, delay=10):
    """Every attempt, worked out one record at a time."""
    answers = {(r.poll_id, r.pos, r.attempt): r.status for r in read_table(spark, base, "push_responses").collect()}
    polled = {r.poll_id: r.polled_at for r in read_table(spark, polls, "quake_polls").collect()}
    rows = []
    for note in quakes.quake_notify(spark, polls).collect():
        due = polled[note.poll_id]
        for attempt in range(1, max_attempts + 1):
            status = answers.get((note.poll_id, note.pos, attempt))
            done = status is not None and 200 <= status < 300
            outcome = "delivered" if done else "dead" if attempt == max_attempts else "retry"
            rows.append((note.poll_id, note.pos, attempt, note.message, due, status, outcome))
            if done:
                break
            due += dt.timedelta(seconds=delay * 2 ** (attempt - 1))
    return pd.DataFrame(rows, columns=COLUMNS)


def test_attempts_follow_the_recorded_answers_across_restarts(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    base, staged = split_table(src, "quake_polls", 2)
    (spark.read.parquet(f"{src}/push_responses.parquet").write.parquet(f"{base}/push_responses.parquet"))
    place(base, "quake_polls", staged[:1])
    first = jobs.retry_notifications(spark, base, f"{base}/run").count()
    place(base, "quake_polls", staged[1:])
    found = jobs.retry_notifications(spark, base, f"{base}/run")
    again = jobs.retry_notifications(spark, base, f"{base}/run")
    expected = plain_attempts(spark, src, src)
    assert 0 < first < found.count() == again.count()
    assert_same_rows(found.toPandas(), expected, COLUMNS)
    dead = spark.read.parquet(f"{base}/run/dead_letters")
    assert dead.count() == (expected["outcome"] == "dead").sum() > 0


def test_records_wait_until_they_are_due(spark, tmp_path):
    now = [START]
    attempts = []

    def refuses_twice(rows):
        attempts.append(rows.count())
        return rows.withColumn("status", F.when(F.col("attempt") > 2, 200))

    queue = RetryQueue(refuses_twice, str(tmp_path), ["poll_id", "pos"], clock=lambda: now[0])
    queue(records(spark, (1, 0, "a"), (1, 1, None)), 0)
    queue.send_due(spark)
    assert attempts == [2]
    now[0] += dt.timedelta(seconds=10)
    queue.send_due(spark)
    assert attempts == [2, 2]
    for _ in range(2):  # the batch is run again
        queue(records(spark, (2, 0, "b")), 1)
        assert attempts == [2, 2, 1, 1]  # b's second attempt is due as well, the others' third is not
    now[0] += dt.timedelta(minutes=5)
    queue.send_due(spark)
    made = queue.attempts(spark)
    assert made.groupBy("poll_id", "pos").count().where("count <> 3").count() == 0
    assert made.where("outcome = 'delivered' AND attempt = 3").count() == 3


def test_dead_letters_over_http(spark, tmp_path):
    keys = ["poll_id", "pos"]
    queue = RetryQueue(http_sender("http://push.invalid/send", ByMessage, keys), str(tmp_path), keys, max_attempts=3)
    queue(records(spark, (1, 0, "fine"), (1, 1, "never"), (1, 2, None)), 0)
    letters = spark.read.parquet(f"{tmp_path}/dead_letters").collect()
    assert [(r.poll_id, r.pos, r.attempt, r.message, r.status) for r in letters] == [(1, 1, 3, "never", 500)]
    assert queue.attempts(spark).where("outcome = 'delivered'").count() == 2
