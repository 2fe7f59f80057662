"""Topic logs: the message envelope read as a batch or a stream.

A landed topic log holds one row per delivery.  A message is named by
(topic, partition, offset); a redelivered message repeats its row exactly,
so ``distinct_messages`` keeps one row per name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators.deliveries import first_seen
from tidepool.tables import ENVELOPE_COLUMNS, MESSAGE_KEY, read_table, stream_table


def read_topic(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of a landed topic log."""
    return read_table(spark, base, name)


def stream_topic(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None, spread: bool = False) -> DataFrame:
    """Streaming read of a landed topic log with the envelope schema.

    ``spread`` hash-partitions the messages on their name before any
    decoding, for logs landed as a single file (which one task would read);
    a later deduplication on the name reuses that partitioning.
    """
    stream = stream_table(spark, base, name, max_files_per_trigger)
    return stream.repartition(*MESSAGE_KEY) if spread else stream


def kafka_topic(spark: SparkSession, bootstrap: str, topics: str,
                options: dict[str, str] | None = None) -> DataFrame:
    """Streaming read of live topics from Kafka (needs the Kafka connector).

    ``options`` carries security settings such as
    ``kafka.security.protocol`` and ``kafka.sasl.jaas.config``.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", topics))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*ENVELOPE_COLUMNS)


def distinct_messages(stream: DataFrame, before_fold: bool = True) -> DataFrame:
    """One row per message name; redeliveries are equal rows, so any copy
    stands for the message.  Decode and select first: the rows pass through
    Python, and state holds one bit for each offset.

    Any step may follow, ``keyed_fold`` too, in a query with
    ``session.rocksdb_state``.  Without ``before_fold`` any state store will
    do, but no fold that updates its output may follow."""
    return first_seen(stream, "offset", ["topic", "partition"], before_fold=before_fold)


def fan_in(*logs: DataFrame) -> DataFrame:
    """Merge topic logs into one, keeping every delivery and all envelope
    columns (a multiset union, so no shuffle)."""
    return reduce(lambda a, b: a.unionByName(b),
                  [d.select(*ENVELOPE_COLUMNS) for d in logs])
