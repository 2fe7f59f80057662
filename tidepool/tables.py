"""Declared schemas and table loading.

Tables are read with their declared schema, never inferred, so a job fails
fast when the input changes shape and Parquet column pruning applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One delivered topic message, as a Kafka consumer sees it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]
MESSAGE_KEY = ["topic", "partition", "offset"]

SUBJECT_SCHEMAS = T.StructType([
    T.StructField("subject", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("field", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("required", T.BooleanType()),
])

QUAKE_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

BAR_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PRICE_HISTORY = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

TELEMETRY = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("metric", T.StringType()),
    T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
    T.StructField("value", T.DoubleType()),
])

PUSH_RESPONSES = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("answered_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "page_views": ENVELOPE,
    "posts": ENVELOPE,
    "user_records": ENVELOPE,
    "subject_schemas": SUBJECT_SCHEMAS,
    "quake_polls": QUAKE_POLLS,
    "bar_polls": BAR_POLLS,
    "price_history": PRICE_HISTORY,
    "telemetry": TELEMETRY,
    "push_responses": PUSH_RESPONSES,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` from ``base`` as a stream of its files.

    A file stream watches a folder.  A table stored as a folder of part
    files is watched directly; a single-file table is selected from its
    parent folder with a glob filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    return (reader.option("pathGlobFilter", f"{name}.parquet")
            .parquet(base.rstrip("/")))


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing folder (on any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` when its scan is coarser than the
    cluster's parallelism.

    A table stored as a few large files (or one row group) is read by a
    few tasks, which would then do all per-row decoding alone.  Spreading
    on the message key also places redelivered copies together, so a later
    deduplication on those keys needs no second shuffle.  A scan that is
    already wide is returned unchanged and decodes in its own tasks.  The
    spread is capped at the session's shuffle partitions, so a small table
    on a large cluster is not cut into thousands of tiny tasks.
    """
    spark = df.sparkSession
    target = min(spark.sparkContext.defaultParallelism,
                 int(spark.conf.get("spark.sql.shuffle.partitions")))
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys)
