"""Reproducible shuffle into shards by a Feistel permutation of row numbers.

The permutation is computed from the row number alone, so any row's shard
and slot can be found without reading or sorting the others, and another
seed gives another shuffle.  All steps are built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.numbering import number_rows

ROUNDS = 6
LONGEST_WALK = 64


def _feistel(row: Column, height: Column, width: Column, seed: int) -> Column:
    """A permutation of 0 .. height * width - 1: two halves in turn take the
    hash of the other half on top, modulo their own size."""
    low, high = row % height, F.floor(row / height).cast("bigint")
    for i in range(ROUNDS):
        if i % 2:
            high = F.pmod(high + F.pmod(F.xxhash64(F.lit(seed), F.lit(i), low), width), width)
        else:
            low = F.pmod(low + F.pmod(F.xxhash64(F.lit(seed), F.lit(i), high), height), height)
    return high * height + low


def permuted(row: Column, total: Column, seed: int = 0) -> Column:
    """``row``'s place in a permutation of 0 .. total - 1.

    The Feistel network permutes the smallest rectangle of numbers that holds
    all rows; a result outside 0 .. total - 1 is permuted again until it is
    inside (cycle walking).  Fewer than sqrt(total) + 1 numbers lie outside,
    so walks end at once or after a few steps.  A walk of over
    ``LONGEST_WALK`` steps is impossible below 4,096 rows and has a chance
    under 64^-64 above; it would raise an error, not misplace a row.
    """
    height = F.ceil(F.sqrt(total.cast("double"))).cast("bigint")
    width = F.floor((total + height - 1) / height).cast("bigint")
    first = _feistel(row, height, width, seed)

    def onward(place: Column, _: Column) -> Column:
        return F.when(place < total, place).otherwise(_feistel(place, height, width, seed))

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(LONGEST_WALK)), first, onward)
    return (F.when(first < total, first).when(walked < total, walked)
            .otherwise(F.raise_error(F.lit("cycle walk did not end")).cast("bigint")))


def shard_and_slot(place: Column, shards: int) -> tuple[Column, Column]:
    """Places dealt in turn to the shards: sizes differ by one row at most."""
    return ((place % shards).cast("int").alias("shard"),
            F.floor(place / shards).cast("bigint").alias("slot"))


def shuffle_into_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        shards: int = 16, seed: int = 0) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1 and ``text_crc32`` its unsigned
    CRC-32; a null text counts as empty.  Slots run from 0 without gaps in
    every shard.  The shuffle depends on the ids, checksums and sizes,
    ``shards`` and ``seed``; rows with equal or null ids take places of their own.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_col).alias("doc_id"),
                       (F.octet_length(text) + 1).cast("bigint").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    numbered = number_rows(rows, "doc_id", "row", ties=[F.col("text_crc32"), F.col("size")])
    placed = numbered.select("doc_id", "size", "text_crc32",
                             permuted(F.col("row"), F.col("row_total"), seed).alias("place"))
    return placed.select("doc_id", "size", "text_crc32",
                         *shard_and_slot(F.col("place"), shards))
