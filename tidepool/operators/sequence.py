"""Order-dependent helpers that stay parallel when one group is huge.

A plain window over a whole group (``Window.partitionBy(topic, partition)``)
sends that group to one task.  Topic partitions and global orders can hold
a large share of all rows, so these helpers split the order into bounded
pieces and stitch the pieces together through a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets per piece when scanning a topic partition in offset order.
DEFAULT_BUCKET = 1 << 20


def with_piece(df: DataFrame, group_cols: list[str], order_col: str,
               bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``_piece`` (the order position divided by ``bucket_size``) and
    hash-partition on the group and piece.  Aggregations keyed by
    (group, _piece, ...) and windows partitioned by (group, _piece) then
    share this one exchange."""
    return (df.withColumn("_piece", F.floor(F.col(order_col) / F.lit(bucket_size)))
            .repartition(*group_cols, "_piece"))


def prior_running_max(df: DataFrame, group_cols: list[str], order_col: str,
                      value_col: str, out_col: str,
                      bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows of the same group
    with a strictly smaller ``order_col`` (null when there is none).

    ``order_col`` must be a non-negative integer, such as a topic offset;
    rows may share a value.  Input that already went through
    ``with_piece`` is used as it is.  Rows are cut into pieces of ``bucket_size``
    consecutive positions; each piece is scanned by a window, and the
    maxima of earlier pieces come from a per-piece table of
    (rows / bucket_size) entries.
    """
    keyed = df if "_piece" in df.columns else with_piece(df, group_cols, order_col, bucket_size)
    inside = Window.partitionBy(*group_cols, "_piece").orderBy(order_col) \
        .rangeBetween(Window.unboundedPreceding, -1)
    scanned = keyed.withColumn("_inside", F.max(value_col).over(inside))
    earlier = Window.partitionBy(*group_cols).orderBy("_piece") \
        .rowsBetween(Window.unboundedPreceding, -1)
    pieces = (keyed.groupBy(*group_cols, "_piece").agg(F.max(value_col).alias("_pmax"))
              .select(*[F.col(c).alias("_p_" + c) for c in [*group_cols, "_piece"]],
                      F.max("_pmax").over(earlier).alias("_before")))
    # Null-safe keys keep the optimizer from adding not-null filters to one
    # side only, so both sides reuse the same exchange of the input.
    on = [F.col(c).eqNullSafe(F.col("_p_" + c)) for c in [*group_cols, "_piece"]]
    return (scanned.join(pieces, on, "left")
            .withColumn(out_col, F.greatest("_inside", "_before"))
            .drop("_piece", "_inside", "_before", *["_p_" + c for c in [*group_cols, "_piece"]]))


def next_in_order(df: DataFrame, order_cols: list[str], carry_cols: list[str],
                  ranges: int | None = None, prefix: str = "next_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry_cols``: the value from the
    following row in the global order of ``order_cols`` (null for the last
    row).

    The rows are range-partitioned on the order (Spark samples the bounds,
    so ranges are balanced), each range is scanned with ``lead``, and the
    last row of each range takes the first row of the next non-empty range
    from a table with one row per range.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_cols)
              .withColumn("_range", F.spark_partition_id()))
    w = Window.partitionBy("_range").orderBy(*order_cols)
    scanned = ranged.select(
        "*", F.row_number().over(w).alias("_rn"),
        F.lead(F.lit(1)).over(w).isNull().alias("_last"),
        *[F.lead(c).over(w).alias(prefix + c) for c in carry_cols])
    heads = scanned.where(F.col("_rn") == 1).select(
        "_range", *[F.col(c).alias("_head_" + c) for c in carry_cols])
    # One row per non-empty range, so this global window is over at most n rows.
    following = Window.orderBy("_range")
    successors = heads.select(
        "_range", *[F.lead("_head_" + c).over(following).alias("_succ_" + c) for c in carry_cols])
    out = scanned.join(F.broadcast(successors), "_range", "left")
    for c in carry_cols:
        out = out.withColumn(prefix + c, F.when(F.col("_last"), F.col("_succ_" + c))
                             .otherwise(F.col(prefix + c)))
    return out.drop("_range", "_rn", "_last", *["_succ_" + c for c in carry_cols])


def number_in_order(df: DataFrame, group_cols: list[str], order_cols: list[str], position: str,
                    out_col: str, bucket_size: int = 1 << 16) -> DataFrame:
    """Add ``out_col``: 0, 1, 2 and so on within each group, in the order of
    ``order_cols`` and then ``position``, a whole number without ties.

    Rows are numbered in pieces of ``bucket_size`` positions, and each piece
    starts after the rows of the pieces before it, so that one busy group is
    spread over many tasks.
    """
    piece = [*group_cols, *order_cols, "_piece"]
    keyed = df.withColumn("_piece", F.floor(F.col(position) / F.lit(bucket_size)))
    earlier = (Window.partitionBy(*group_cols).orderBy(*order_cols, "_piece")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = (keyed.groupBy(*piece).agg(F.count(F.lit(1)).alias("_n"))
              .select(*piece, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    inside = F.row_number().over(Window.partitionBy(*piece).orderBy(position)) - 1
    return (keyed.withColumn("_inside", inside).join(starts, piece)
            .withColumn(out_col, F.col("_start") + F.col("_inside")).drop("_piece", "_inside", "_start"))
