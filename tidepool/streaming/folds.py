"""User-defined per-key state on streams.

``keyed_fold`` runs user code that reads and rewrites the state of one key
per call (Spark's ``applyInPandasWithState``): the state is checkpointed
with the query, so a restarted job continues from it.  ``fold_in_order`` calls
user code for one row after the other and forgets state after a silence
(Spark's ``transformWithState``).  Keep the state per key bounded; built-in
aggregations are faster where they fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupStateTimeout


def keyed_fold(stream: DataFrame, keys: list[str],
               fold: Callable[[tuple, pd.DataFrame, tuple | None], tuple[pd.DataFrame, tuple]],
               state_schema: T.StructType | str, output_schema: T.StructType | str) -> DataFrame:
    """Apply ``fold(key, rows, state) -> (output rows, new state)`` to each
    key's new rows in every micro-batch; ``state`` is None the first time."""
    def run(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True)
        out, new_state = fold(key, rows, state.get if state.exists else None)
        state.update(new_state)
        yield out
    return stream.groupBy(*keys).applyInPandasWithState(
        run, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout)


def count_fold(key: tuple, rows: pd.DataFrame, state: tuple | None) -> tuple[pd.DataFrame, tuple]:
    """The running-count fold: add the new rows to the key's count."""
    total = (state[0] if state else 0) + len(rows)
    return pd.DataFrame({"key": [key[0]], "count": [total]}), (total,)


class _InOrder(StatefulProcessor):
    """Calls ``fold`` for each row of a key in order."""

    def __init__(self, fold: Callable[[tuple | None, tuple], tuple[tuple, list[tuple]]],
                 state_schema: T.StructType, columns: list[str], expiry_micros: int):
        self.fold, self.state_schema = fold, state_schema
        self.columns, self.expiry_micros = columns, expiry_micros

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("state", self.state_schema)
        self.last = handle.getValueState("last", "number bigint, time bigint")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timers) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows)).sort_values("order_number", kind="stable")
        number, time = self.last.get() or (None, None)
        state = self.state.get()
        out = []
        for row in new.itertuples(index=False, name=None):
            *_, at, when = row
            if number is not None and at <= number:
                continue  # delivered again
            if time is not None and when - time >= self.expiry_micros:
                state = None
            state, found = self.fold(state, row[len(key):-2])
            out += [(*key, at, when, *values) for values in found]
            number, time = at, when
        self.state.update(state)
        self.last.update((number, time))
        yield pd.DataFrame(out, columns=self.columns)

    def close(self) -> None:
        pass


def fold_in_order(stream: DataFrame, keys: list[str], number: str, time: str, values: list[str],
                  fold: Callable[[tuple | None, tuple], tuple[tuple, list[tuple]]],
                  state_schema: str, output: str, expiry_seconds: float) -> DataFrame:
    """Call ``fold(state, values) -> (new state, output rows)`` for every row of a key
    in order of ``number``; the output rows come beside the key, number and time.

    ``state`` is None at first, and again after ``expiry_seconds`` or more without a
    row by ``time``.  Rows that repeat a number count once.  Keys are independent.
    A micro-batch is sorted, and later ones must not go back behind it: rows
    numbered below the key's last one are taken as repeats.  ``keys``, ``number``
    and ``time`` are never null.  The query needs ``session.rocksdb_state``.
    """
    kept = stream.select(*keys, *values, F.col(number).cast("bigint").alias("order_number"),
                         F.unix_micros(time).alias("order_micros"))
    found = T.StructType([*(kept.schema[k] for k in [*keys, "order_number", "order_micros"]),
                          *T.StructType.fromDDL(output).fields])
    processor = _InOrder(fold, T.StructType.fromDDL(state_schema), found.names, int(expiry_seconds * 1e6))
    return (kept.groupBy(*keys).transformWithStateInPandas(processor, found, "Append", "None")
            .select(*keys, F.col("order_number").alias(number), F.timestamp_micros("order_micros").alias(time),
                    *found.names[len(keys) + 2:]))


def fallen_values(state: tuple | None, values: tuple) -> tuple[tuple, list[tuple]]:
    """Reports a value that is below the one before it, with both."""
    value, = values
    return (value,), [(state[0], value)] if state and value < state[0] else []
