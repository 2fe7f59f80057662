"""Length buckets with least padding, and token-budget batches inside them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.numbering import number_rows
from tidepool.llm.texts import written
from tidepool.session import run_folder


def best_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least total padding.

    ``lengths`` ascend, each with its number of sequences.  Dynamic
    programming over the histogram: the best split of the first j lengths
    into b buckets extends the best split of the first i into b - 1.  The best
    i never falls as j rises, so each level needs about m log m steps.
    """
    m = len(lengths)
    size = np.array(lengths, float)
    rows = np.concatenate([[0.0], np.cumsum(np.array(counts, float))])
    tokens = np.concatenate([[0.0], np.cumsum(np.array(counts, float) * size)])
    padding = np.where(np.arange(m + 1) == 0, 0.0, np.inf)
    choices: list[np.ndarray] = []
    for _ in range(min(buckets, m)):
        better, choice = np.full(m + 1, np.inf), np.zeros(m + 1, int)
        todo = [(1, m, 0, m - 1)]
        while todo:
            first, last, low, high = todo.pop()
            if first > last:
                continue
            j = (first + last) // 2
            i = np.arange(low, min(high, j - 1) + 1)
            cost = padding[i] + size[j - 1] * (rows[j] - rows[i]) - (tokens[j] - tokens[i])
            best = int(cost.argmin())
            better[j], choice[j] = cost[best], i[best]
            todo += [(first, j - 1, low, choice[j]), (j + 1, last, choice[j], high)]
        padding = better
        choices.append(choice)
    ends, j = [], m
    for choice in reversed(choices):
        if j == 0:
            break
        ends.append(lengths[j - 1])
        j = int(choice[j])
    return ends[::-1]


def pack(docs: DataFrame, length: Column, id_col: str = "doc_id", longest: int = 4096,
         buckets: int = 16, budget: int = 65536, folder: str | None = None) -> DataFrame:
    """``doc_id, piece, start, length, bucket, batch, slot`` for every sequence.

    ``length`` gives a row's tokens.  Rows over ``longest`` tokens are cut into
    pieces of that length and a rest, ``start`` tokens into the row; others
    are one piece.  ``bucket`` is the length a piece is padded to.  A batch
    holds pieces of one bucket, as many as fit ``budget`` padded tokens (at
    least one); batches count from 0 in each bucket, and only a bucket's last
    one is not full.  Pieces are in a fixed random order.  Rows of length 0 or
    null keep one piece of length 0.  The driver sees the histogram only, at
    most ``longest`` + 1 rows.
    """
    folder = folder or run_folder(docs.sparkSession, "pack")
    tokens = F.coalesce(length.cast("bigint"), F.lit(0))
    sized = docs.select(F.col(id_col).alias("doc_id"), tokens.alias("tokens"))
    last = F.greatest(F.floor((F.col("tokens") - 1) / longest), F.lit(0)).cast("bigint")
    pieces = written(
        sized.select("doc_id", "tokens", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("piece"))
        .select("doc_id", "piece", (F.col("piece") * longest).alias("start"),
                F.least(F.col("tokens") - F.col("piece") * longest, F.lit(longest)).alias("length")),
        folder, "pieces")
    histogram = sorted(tuple(r) for r in pieces.groupBy("length").count().collect())
    if not histogram:
        return pieces.select("*", *(F.lit(0).cast("bigint").alias(c) for c in ("bucket", "batch", "slot")))
    ends = best_boundaries(*map(list, zip(*histogram)), buckets)
    bucket = F.element_at(F.filter(F.array(*map(F.lit, ends)), lambda e: e >= F.col("length")), 1)
    numbered = number_rows(
        pieces.withColumn("bucket", bucket.cast("bigint"))
        .withColumn("order", F.xxhash64("doc_id", "piece")),
        "order", "row", group="bucket", ties=[F.col("doc_id"), F.col("piece")])
    room = F.greatest(F.floor(F.lit(budget) / F.greatest("bucket", F.lit(1))), F.lit(1))
    return numbered.select("doc_id", "piece", "start", "length", "bucket",
                           F.floor(F.col("row") / room).alias("batch"),
                           (F.col("row") % room).alias("slot"))
