"""Table sinks for streaming results.

``KeyedTable`` is an upsert table built on plain Parquet: every micro-batch
writes its changed rows into its own ``batch_id=N`` folder, overwriting that
folder if the batch is retried, so a retry never duplicates rows.  The
current value of a key is its row from the highest batch.  ``compact``
folds the batches so far into a snapshot beside them, which readers then
use in place of those batches.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class KeyedTable:
    """An upsert table keyed on ``keys`` under ``path``."""

    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch target: replace this batch's rows."""
        (batch.write.mode("overwrite")
         .parquet(f"{self.path}/batch_id={int(batch_id)}"))

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows one batch wrote."""
        return spark.read.parquet(f"{self.path}/batch_id={int(batch_id)}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """Current rows: for each key, the row written by the latest batch.

        With ``before``, only batches below it count.  None if there are none.
        """
        snapshots = [n for n in numbered_folders(spark, self.path + "_snapshots", "upto")
                     if before is None or n < before]
        start = max(snapshots, default=-1)
        batches = [n for n in numbered_folders(spark, self.path, "batch_id")
                   if n > start and (before is None or n < before)]
        parts = []
        if snapshots:
            parts.append(spark.read.parquet(f"{self.path}_snapshots/upto={start}")
                         .withColumn("batch_id", F.lit(start)))
        if batches:
            parts.append(spark.read.option("basePath", self.path)
                         .parquet(*(f"{self.path}/batch_id={n}" for n in batches)))
        if not parts:
            return None
        rows = reduce(DataFrame.unionByName, parts)
        values = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        # A key appears once per batch, so per-column max_by picks one row.
        return rows.groupBy(*self.keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])

    def compact(self, spark: SparkSession) -> int:
        """Write the current rows as a snapshot and return the last batch it
        covers; the table's owner may then remove batches up to that one.
        The latest batch is left out, because a stream may still retry it."""
        last = max(numbered_folders(spark, self.path, "batch_id"))
        current = self.read(spark, before=last)
        if current is None:
            return -1
        current.write.mode("overwrite").parquet(f"{self.path}_snapshots/upto={last - 1}")
        return last - 1


def numbered_folders(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers N of the complete folders ``name=N`` under ``path``."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(int(f.getPath().getParent().getName().partition("=")[2])
                  for f in fs.globStatus(pattern) or [])


def append_with_batch(path: str):
    """foreachBatch target that writes each batch into ``batch_id=N``
    (replaced on retry), for append-only outputs such as quarantines."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={int(batch_id)}")
    return write


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write a batch result as a Parquet table, optionally partitioned."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
