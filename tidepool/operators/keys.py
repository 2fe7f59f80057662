"""Re-keying rows ahead of a keyed sink."""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rekey(df: DataFrame, key: Column, partitions: int | None = None) -> DataFrame:
    """Set the message key from ``key`` and hash-partition on it, so that a
    keyed sink (a topic, an upsert table) receives each key from one task.
    Aggregations do not need this: ``groupBy`` shuffles on its keys."""
    keyed = df.withColumn("key", key)
    return keyed.repartition(partitions, "key") if partitions else keyed.repartition("key")


@lru_cache(maxsize=1 << 16)
def murmur2(key: bytes) -> int:
    """32-bit MurmurHash2 with the seed that Kafka producers use for keys."""
    factor, mask = 0x5BD1E995, 0xFFFFFFFF
    state = 0x9747B28C ^ len(key)
    whole = len(key) & ~3
    for i in range(0, whole, 4):
        word = int.from_bytes(key[i:i + 4], "little") * factor & mask
        state = state * factor & mask ^ (word ^ word >> 24) * factor & mask
    if whole < len(key):
        state = (state ^ int.from_bytes(key[whole:], "little")) * factor & mask
    state = (state ^ state >> 13) * factor & mask
    return state ^ state >> 15


def topic_partition(key: Column, partitions: int) -> Column:
    """The partition that a producer sends a binary ``key`` to."""
    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: (murmur2(bytes(k)) & 0x7FFFFFFF) % partitions)
    return place(key)


def transform_rows(df: DataFrame, fn, schema) -> DataFrame:
    """Run user code with zero or more outputs per input row.

    ``fn`` receives a pandas DataFrame (an Arrow batch of rows) and returns
    a pandas DataFrame of ``schema``; prefer Column expressions where they
    can express the work."""
    def run(batches):
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


def record_key(*cols: str) -> Column:
    """A record used as its own key: its fields as JSON text."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
