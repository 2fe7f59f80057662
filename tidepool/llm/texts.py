"""Run a Python function over whole texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARROW_TYPES = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64()),
}


def map_texts(docs: DataFrame, id_col: str, text_col: str, fields: dict[str, str],
              rows: Callable[[bytes | None], Iterable[tuple]]) -> DataFrame:
    """``doc_id`` beside each tuple that ``rows`` returns for the row's text.

    ``rows`` gets the text as UTF-8 bytes (None for a null text) and may
    return any number of tuples shaped like ``fields`` (name to Spark type).
    One text at a time is turned into Python objects, so memory follows the
    longest text rather than the batch.
    """
    picked = docs.select(F.col(id_col).alias("doc_id"),
                         F.col(text_col).cast("binary").alias("text"))
    id_type = picked.schema["doc_id"].dataType.simpleString()
    types = [ARROW_TYPES[t] for t in fields.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at: list[int] = []
            found: list[tuple] = []
            for i, text in enumerate(batch.column(1)):
                for row in rows(text.as_py()):
                    at.append(i)
                    found.append(row)
            columns = zip(*found) if found else [[] for _ in types]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())),
                 *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["doc_id", *fields])

    ddl = ", ".join(f"`{n}` {t}" for n, t in {"doc_id": id_type, **fields}.items())
    return picked.mapInArrow(run, ddl)


def written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written as a table under ``folder`` and read again: later steps
    start from the files, also when an executor is lost."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
