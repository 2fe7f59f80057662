"""Consecutive row numbers for tables of any size, with built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 4096


def number_rows(df: DataFrame, key: str, name: str, group: str | None = None,
                blocks: int = BLOCKS, ties: list[Column] | None = None) -> DataFrame:
    """Add ``name``, gapless from 0 within ``group``, and ``<name>_total``.

    Rows are dealt into ``blocks`` by the hash of ``key`` and ``ties``, so that
    rows with one key spread, and numbered by key and ties inside each block;
    block offsets come from a count per block.  The order is a fixed shuffle: it
    depends on the rows alone, not on files or partitions.  Only the table of
    counts (``blocks`` rows a group) is broadcast.
    """
    groups = [group] if group else []
    block, n, offset = f"{name}_block", f"{name}_n", f"{name}_offset"
    dealt = df.withColumn(block, F.pmod(F.xxhash64(F.col(key), *(ties or [])), F.lit(blocks)))
    counts = dealt.groupBy(*groups, block).agg(F.count(F.lit(1)).alias(n))
    earlier = (Window.partitionBy(*groups).orderBy(block)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(
        *groups, block, F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(offset),
        F.sum(n).over(Window.partitionBy(*groups)).alias(f"{name}_total"))
    inside = Window.partitionBy(*groups, block).orderBy(key, *(ties or []))
    return (dealt.withColumn(n, F.row_number().over(inside) - 1)
            .join(F.broadcast(offsets), [*groups, block])
            .withColumn(name, F.col(offset) + F.col(n))
            .drop(block, n, offset))
