"""First deliveries on a stream, remembered as bitmaps.

A message that is delivered again must count once, however late it comes.
Numbers such as offsets are dense, so the ones seen are kept as one bitmap for
each block of numbers: at most 4 KB of state for 32,768 messages.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupStateTimeout

BLOCK = 1 << 15


def _as_text(field: T.StructField) -> Column:
    """A column as pandas can hold it unchanged: with nulls it would turn whole
    numbers into doubles, and it knows only some times."""
    column = F.col(field.name)
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return column
    return (F.unix_micros(column) if isinstance(field.dataType, T.TimestampType) else column).cast(
        "string").alias(field.name)


def _from_text(field: T.StructField) -> Column:
    column = F.col(field.name)
    if isinstance(field.dataType, T.TimestampType):
        column = F.timestamp_micros(column.cast("bigint"))
    return column.cast(field.dataType).alias(field.name)


def _new_rows(batches: Iterator[pd.DataFrame], held: bytes, columns: list[str],
              block: int) -> Generator[pd.DataFrame, None, tuple[bytes]]:
    """Yields the rows whose bit is not in the bitmap ``held``; returns the new state, which has them."""
    seen = np.unpackbits(np.frombuffer(held, np.uint8), count=block)
    for rows in batches:
        bits = rows["_bit"].to_numpy()
        new = (seen[bits] == 0) & ~rows["_bit"].duplicated().to_numpy()
        seen[bits] = 1
        yield rows.loc[new, columns]
    return np.packbits(seen).tobytes().rstrip(b"\0"),


class _FirstSeen(StatefulProcessor):
    """Keeps the rows of a block whose bit is new."""

    def __init__(self, received: list[str], columns: list[str], block: int):
        self.received, self.columns, self.block = received, columns, block

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "seen binary")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timers) -> Iterator[pd.DataFrame]:
        held, = self.seen.get() or (b"\0",)
        named = (r.set_axis(self.received, axis=1) for r in rows)  # Spark renames columns such as _bit here
        self.seen.update((yield from _new_rows(named, held, self.columns, self.block)))

    def close(self) -> None:
        pass


def first_seen(stream: DataFrame, number: str, within: list[str], block: int = BLOCK,
               before_fold: bool = False) -> DataFrame:
    """Rows of ``stream`` whose ``number`` is new for the columns ``within``.

    State grows by one bitmap for each block of ``block`` numbers in use, and a
    restarted query continues with it.  Blocks are handled apart, so that one
    busy topic partition spreads over many tasks.  Rows without a number count
    as one number.  Columns hold plain values: texts, bytes, numbers, times or
    truth values.

    With ``before_fold`` a fold that updates its output, such as ``keyed_fold``,
    may follow; the query then needs ``session.rocksdb_state``.  The two ways
    keep their state differently, so a query must restart with the same one.
    """
    fields = stream.schema.fields
    names = [f.name for f in fields]
    keyed = stream.select(
        *map(_as_text, fields),
        *(F.col(c).cast("string").alias(f"_{c}") for c in within),
        F.floor(F.col(number) / block).cast("bigint").alias("_block"),
        F.coalesce(F.pmod(F.col(number), F.lit(block)), F.lit(0)).cast("int").alias("_bit"))

    def keep_new(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        held = state.get[0] if state.exists else b"\0"
        state.update((yield from _new_rows(batches, held, names, block)))

    carried = T.StructType([keyed.schema[n] for n in names])
    name = [*(f"_{c}" for c in within), "_block"]
    if before_fold:
        # As text, because a null number in the key would reach the processor as 0.
        keyed = keyed.withColumn("_name", F.to_json(F.struct(*name)))
        new = keyed.groupBy("_name").transformWithStateInPandas(
            _FirstSeen(keyed.columns, names, block), carried, "Append", "None")
    else:
        new = keyed.groupBy(*name).applyInPandasWithState(
            keep_new, carried, "seen binary", "append", GroupStateTimeout.NoTimeout)
    return new.select(*map(_from_text, fields))
