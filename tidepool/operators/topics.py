"""Audits of landed topic logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.sequence import DEFAULT_BUCKET, prior_running_max, with_piece
from tidepool.tables import MESSAGE_KEY

PARTITION_KEY = ["topic", "partition"]


def partition_audit(logs: DataFrame, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Per topic partition: deliveries, distinct messages, redeliveries,
    offset extremes, missing offsets and late messages.

    A message is late when its timestamp is earlier than the largest
    timestamp among messages of lower offset in its partition.  The scan in
    offset order is cut into pieces (see ``prior_running_max``), so a hot
    partition is spread over many tasks.
    """
    # One exchange on (topic, partition, piece) serves both the per-message
    # aggregation and the offset-order scan.
    pieced = with_piece(logs.select(*MESSAGE_KEY, "timestamp"), PARTITION_KEY, "offset", bucket_size)
    per_message = (pieced.groupBy(*PARTITION_KEY, "_piece", "offset")
                   .agg(F.count(F.lit(1)).alias("copies"),
                        F.max("timestamp").alias("timestamp")))
    scanned = prior_running_max(per_message, PARTITION_KEY, "offset", "timestamp",
                                "prior_max_ts", bucket_size)
    late = F.col("timestamp") < F.col("prior_max_ts")
    return (scanned.groupBy(*PARTITION_KEY)
            .agg(F.sum("copies").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).cast("bigint").alias("messages"),
                 F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"),
                 F.count_if(F.coalesce(late, F.lit(False))).cast("bigint").alias("late"))
            .select(*PARTITION_KEY, "rows", "messages",
                    (F.col("rows") - F.col("messages")).alias("duplicates"),
                    "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
                    "late"))
