"""Publishing rows to topics.

With a Kafka bootstrap address the rows go to Kafka (the connector must be
on the classpath).  Without one, they are appended to a Parquet folder in
envelope form (key, value, topic, timestamp), which a file stream can read
back as the topic; the streaming file sink is exactly-once per checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_messages(df: DataFrame, key: Column | None, value: Column, topic: str,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows as topic messages: binary key and value, topic and send time.
    Columns in ``keep`` ride along into a file-landed topic (Kafka receives
    key, value and topic only)."""
    k = key.cast("binary") if key is not None else F.lit(None).cast("binary")
    return df.select(k.alias("key"), value.cast("binary").alias("value"),
                     F.lit(topic).alias("topic"), F.current_timestamp().alias("timestamp"), *keep)


def publish_stream(messages: DataFrame, target: str, checkpoint: str,
                   kafka_bootstrap: str | None = None, kafka_options: dict[str, str] | None = None,
                   available_now: bool = True):
    """Start a streaming query that publishes ``messages`` (from
    ``as_messages``) to Kafka or to the Parquet folder ``target``."""
    if kafka_bootstrap:
        w = (messages.select("key", "value", "topic").writeStream.format("kafka")
             .option("kafka.bootstrap.servers", kafka_bootstrap))
        for k, v in (kafka_options or {}).items():
            w = w.option(k, v)
    else:
        w = messages.writeStream.format("parquet").option("path", target)
    w = w.option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def publish(messages: DataFrame, target: str, kafka_bootstrap: str | None = None,
            kafka_options: dict[str, str] | None = None) -> None:
    """Batch publish of ``messages`` to Kafka or the Parquet folder."""
    if kafka_bootstrap:
        w = (messages.select("key", "value", "topic").write.format("kafka")
             .option("kafka.bootstrap.servers", kafka_bootstrap))
        for k, v in (kafka_options or {}).items():
            w = w.option(k, v)
        w.save()
    else:
        messages.write.mode("append").parquet(target)
