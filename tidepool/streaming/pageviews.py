"""Streaming page-view counts.

Messages are deduplicated by position, decoded against the page-view
record schema, and split: accepted views update the all-time count per
page id (upserted into a keyed table), rejected messages go to a
quarantine with their position and reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import pageviews as PV
from tidepool.operators.keys import topic_partition
from tidepool.operators.sequence import number_in_order
from tidepool.sinks.tables import KeyedTable, append_with_batch, numbered_folders
from tidepool.sources.topics import distinct_messages, stream_topic
from tidepool.tables import MESSAGE_KEY


def page_view_queries(views: DataFrame, root: str, available_now: bool = True):
    # Decode first, then deduplicate each output on its own: copies of a
    # message are equal, so both are accepted or both rejected, and the
    # quarantine keeps state only for rejected messages.
    decoded = PV.decode_page_views(views)
    counts = PV.count_views(distinct_messages(PV.accepted(decoded).select(*MESSAGE_KEY, "id"), before_fold=False))
    table = KeyedTable(f"{root}/page_view_counts", ["id"])

    def trig(w):
        return w.trigger(availableNow=True) if available_now else w

    q_counts = trig(counts.writeStream.outputMode("update")
                    .option("checkpointLocation", f"{root}/checkpoints/page_view_counts")
                    .foreachBatch(table.write_batch)).start()
    rejects = distinct_messages(decoded.where(F.col("error").isNotNull()).select(*MESSAGE_KEY, "error"),
                                before_fold=False)
    q_rejects = trig(rejects.writeStream.outputMode("append")
                     .option("checkpointLocation", f"{root}/checkpoints/page_view_rejects")
                     .foreachBatch(append_with_batch(f"{root}/page_view_rejects"))).start()
    return q_counts, q_rejects


def rekey_query(views: DataFrame, root: str, partitions: int = 8, available_now: bool = True):
    """Republish accepted page views keyed by page id, to ``root/rekeyed``.

    All views of a page go to the partition that Kafka's producers choose for
    its key, in the order of their source partition.  Offsets continue without
    gaps after those of the batches before; a retried batch takes the same ones
    again.  Rejected messages go to ``root/rejects`` with their reason.
    """
    messages = distinct_messages(PV.decode_page_views(views, keep=("value", "timestamp")), before_fold=False)
    place = ["source_partition", "source_offset"]

    def republish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        append_with_batch(f"{root}/rejects")(
            batch.where("error IS NOT NULL").select(*MESSAGE_KEY, "error"), batch_id)
        key = F.col("id").cast("binary")
        keyed = PV.accepted(batch).select(
            "topic", F.col("partition").alias(place[0]), F.col("offset").alias(place[1]), key.alias("key"),
            "value", "timestamp", topic_partition(key, partitions).alias("partition"))
        numbered = number_in_order(keyed, ["partition"], ["topic", place[0]], place[1], "offset")
        earlier = [n for n in numbered_folders(spark, f"{root}/next_offsets", "batch_id") if n < batch_id]
        if earlier:
            free = spark.read.parquet(f"{root}/next_offsets/batch_id={earlier[-1]}")
        else:
            free = spark.range(partitions).select(F.col("id").cast("int").alias("partition"),
                                                  F.lit(0).cast("bigint").alias("free"))
        append_with_batch(f"{root}/rekeyed")(
            numbered.join(F.broadcast(free), "partition")  # one row per partition
            .withColumn("offset", F.col("offset") + F.col("free"))
            .select("topic", *place, "key", "value", "timestamp", "partition", "offset"), batch_id)
        added = (spark.read.parquet(f"{root}/rekeyed/batch_id={batch_id}").groupBy("partition")
                 .agg((F.max("offset") + 1).alias("after")))
        append_with_batch(f"{root}/next_offsets")(
            free.join(added, "partition", "left").select("partition", F.coalesce("after", "free").alias("free")),
            batch_id)

    w = (messages.writeStream.option("checkpointLocation", f"{root}/checkpoints/rekey")
         .foreachBatch(republish))
    return (w.trigger(availableNow=True) if available_now else w).start()


def run_page_views(spark: SparkSession, base: str, root: str,
                   max_files_per_trigger: int | None = None, spread: bool = False) -> DataFrame:
    """Consume the page-view topic available in ``base`` and return the
    current view counts; re-running with the same ``root`` resumes."""
    views = stream_topic(spark, base, "page_views", max_files_per_trigger, spread)
    for q in page_view_queries(views, root):
        q.awaitTermination()
    return KeyedTable(f"{root}/page_view_counts", ["id"]).read(spark)
