"""Lines that repeat across documents, removed in a way that can be taken back.

An index remembers which documents hold which lines.  Each change to it is
appended, so that a document's removal gives its lines back to the others.
Cuckoo filters beside the exact table tell whether a line is held by no, one
or more documents; only lines that may matter are looked up in the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.texts import map_texts, written
from tidepool.tables import is_dir

BUCKETS = 1 << 16
SLOTS = 4
FULL = 0.75  # share of a filter's slots in use before the filters are rebuilt
KICKS = 500
SPACE = b" \t\n\x0b\x0c\r"
LOG = "step int, references string, filters string, shards int"
FILTER = "shard int, slots binary, stash binary, used bigint"


class CuckooFilter:
    """How often keys were added, judged by 16-bit fingerprints in two buckets each.

    Works on whole arrays of 128-bit digests.  Counts are never too low.
    Fingerprints that find no slot wait in a stash.
    """

    def __init__(self, slots: bytes | None = None, stash: bytes | None = None):
        self.slots = (np.zeros((BUCKETS, SLOTS), np.uint16) if slots is None
                      else np.frombuffer(slots, np.uint16).reshape(BUCKETS, SLOTS).copy())
        self.stash = np.frombuffer(stash or b"", np.int64)

    @property
    def used(self) -> int:
        return int(np.count_nonzero(self.slots)) + len(self.stash)

    @staticmethod
    def _places(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low = digests[:, 0]
        return ((low & np.uint64(BUCKETS - 1)).astype(np.int64),
                np.maximum(low >> np.uint64(48), 1).astype(np.uint16))

    @staticmethod
    def _other(bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        """The second bucket of a fingerprint, from either of its buckets."""
        return bucket ^ (mark.astype(np.int64) * 0x5BD1E995 >> 8 & BUCKETS - 1)

    def _names(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return np.minimum(bucket, self._other(bucket, mark)) << 16 | mark

    def count(self, digests: np.ndarray) -> np.ndarray:
        bucket, mark = self._places(digests)
        other = self._other(bucket, mark)
        found = (self.slots[bucket] == mark[:, None]).sum(axis=1)
        found += np.where(other != bucket, (self.slots[other] == mark[:, None]).sum(axis=1), 0)
        if len(self.stash):
            names, n = np.unique(self.stash, return_counts=True)
            at = np.searchsorted(names, self._names(bucket, mark)).clip(max=len(names) - 1)
            found += np.where(names[at] == self._names(bucket, mark), n[at], 0)
        return found

    def add(self, digests: np.ndarray) -> None:
        bucket, mark = self._places(digests)
        for kick in range(KICKS):
            for _ in range(2):
                for slot in range(SLOTS):
                    free = np.flatnonzero(self.slots[bucket, slot] == 0)
                    at = free[np.unique(bucket[free], return_index=True)[1]]
                    self.slots[bucket[at], slot] = mark[at]
                    bucket, mark = np.delete(bucket, at), np.delete(mark, at)
                bucket = self._other(bucket, mark)
            if not len(mark):
                return
            # One newcomer a bucket takes a slot; the fingerprint there moves on.
            at = np.unique(bucket, return_index=True)[1]
            moved = self.slots[bucket[at], kick % SLOTS]
            self.slots[bucket[at], kick % SLOTS] = mark[at]
            mark[at] = moved
            bucket[at] = self._other(bucket[at], moved)
        self.stash = np.concatenate([self.stash, self._names(bucket, mark)])

    def remove(self, digests: np.ndarray) -> None:
        """Take back digests that were added."""
        bucket, mark = self._places(digests)
        for _ in range(2):
            for slot in range(SLOTS):
                held = np.flatnonzero(self.slots[bucket, slot] == mark)
                at = held[np.unique(bucket[held], return_index=True)[1]]
                self.slots[bucket[at], slot] = 0
                bucket, mark = np.delete(bucket, at), np.delete(mark, at)
            bucket = self._other(bucket, mark)
        stash = self.stash.tolist()
        for name in self._names(bucket, mark).tolist():
            stash.remove(name)
        self.stash = np.array(stash, np.int64)


def _numbers(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 2)


def line_digest(line: bytes, min_chars: int) -> bytes | None:
    """What equal lines share: trimmed, A to Z in lower case.  None for short ones."""
    key = line.strip(SPACE).lower()
    if len(key) < min_chars or not key.isascii() and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard")


class LineIndex:
    """The lines of a collection of documents, kept as tables under ``folder``.

    ``add`` and ``remove`` change the collection and ``clean`` drops lines by
    what it holds at the time.  The index continues where it was left when
    opened again; a change that failed half-way has not happened.  One change
    at a time.  Rows with one id, and all rows without an id, are one document.
    """

    def __init__(self, spark: SparkSession, folder: str, min_chars: int = 10):
        self.spark, self.folder, self.min_chars = spark, folder, min_chars

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Take documents in.  One that is added twice counts once."""
        lines = self._lines(docs, id_col, text_col)
        self._change(lines.select("digest", "doc_id", F.lit(1).alias("change")))

    def remove(self, docs: DataFrame, id_col: str = "doc_id") -> None:
        """Take out the documents with the ids in ``docs``; unknown ids change nothing."""
        references = self._references(self._log())
        if references is None:
            return
        gone = docs.select(F.col(id_col).alias("gone")).distinct()
        self._change(references.join(gone, F.col("doc_id").eqNullSafe(F.col("gone")), "left_semi")
                     .groupBy("digest", "doc_id").agg((-F.sum("change")).cast("int").alias("change")))

    def clean(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``doc_id, text, n_lines, n_dropped`` for every row of ``docs``.

        A line of at least ``min_chars`` characters that several documents of
        the index hold stays only in the one with the smallest id.  Lines end
        at newlines; case and space around a line make no difference.  Null
        texts come back as one empty line.
        """
        log = self._log()
        work = f"{self.folder}/work/{uuid.uuid4().hex}"
        lines = written(self._lines(docs, id_col, text_col), work, "lines")
        repeated = written(self._known(lines, log).where("copies > 1").select("digest"), work, "repeated")
        references = self._references(log)
        if references is None:
            references = lines.select("digest", "doc_id", F.lit(1).alias("change")).limit(0)
        owners = (self._holders(references.join(repeated, "digest", "left_semi"))
                  .where("copies > 1").select("digest", "owner"))
        dropped = (lines.join(owners, "digest").where(~F.col("doc_id").eqNullSafe(F.col("owner")))
                   .groupBy(F.col("doc_id").alias("in_doc"), F.col("text_key").alias("in_text"))
                   .agg(F.collect_set("digest").alias("dropped")))
        texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
        both = texts.join(dropped.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("in_doc"))
                          & (F.xxhash64("text") == F.col("in_text")), "left")
        min_chars = self.min_chars

        def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for text, gone in zip(batch.column(1), batch.column(2)):
                    found = (text.as_py() or b"").split(b"\n")
                    gone = set(gone.as_py() or ())
                    kept = [x for x in found if line_digest(x, min_chars) not in gone] if gone else found
                    rows.append((b"\n".join(kept), len(found), len(found) - len(kept)))
                texts, n, less = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(texts, pa.binary()), pa.array(n, pa.int64()),
                     pa.array(less, pa.int64())], names=["doc_id", "text", "n_lines", "n_dropped"])

        kind = texts.schema["doc_id"].dataType.simpleString()
        return (both.select("doc_id", "text", "dropped")
                .mapInArrow(rewrite, f"doc_id {kind}, text binary, n_lines bigint, n_dropped bigint")
                .withColumn("text", F.col("text").cast("string")))

    def _lines(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """Every row's different lines."""
        min_chars = self.min_chars

        def rows(text: bytes | None) -> list[tuple]:
            key = xxhash.xxh64_intdigest(text or b"", 42)
            key -= (key >> 63) << 64
            found = {line_digest(line, min_chars) for line in (text or b"").split(b"\n")}
            return [(key, digest) for digest in found - {None}]
        return map_texts(docs, id_col, text_col, {"text_key": "bigint", "digest": "binary"}, rows)

    def _log(self) -> list:
        """Every change so far, in order: one row each."""
        path = f"{self.folder}/log"
        if not is_dir(self.spark, path):
            return []
        return self.spark.read.schema(LOG).parquet(path).orderBy("step").collect()

    def _references(self, log: list) -> DataFrame | None:
        if not log:
            return None
        found = [self.spark.read.parquet(row.references) for row in log]
        return found[0] if len(found) == 1 else self.spark.read.schema(found[0].schema).parquet(
            *(row.references for row in log))

    @staticmethod
    def _holders(references: DataFrame) -> DataFrame:
        """Each line's number of documents, 2 for more, and the smallest id among them."""
        return (references.groupBy("digest", "doc_id").agg(F.sum("change").alias("held")).where("held > 0")
                .groupBy("digest").agg(F.least(F.count("*"), F.lit(2)).cast("int").alias("copies"),
                                       F.min("doc_id").alias("owner")))

    def _known(self, lines: DataFrame, log: list) -> DataFrame:
        """``digest, copies`` as the filters count them, for lines that they know."""
        if not log:
            return self.spark.createDataFrame([], "digest binary, copies int")

        def look(keys: pa.Table, held: pa.Table) -> pa.Table:
            if not len(keys) or not len(held):
                return pa.table({"digest": pa.array([], pa.binary()), "copies": pa.array([], pa.int32())})
            row = held.to_pylist()[0]
            copies = CuckooFilter(row["slots"], row["stash"]).count(_numbers(keys["digest"]))
            table = pa.table({"digest": keys["digest"], "copies": pa.array(copies, pa.int32())})
            return table.filter(pa.array(copies > 0))

        keys = lines.select("digest").distinct().withColumn("shard", _shard(log[-1].shards))
        filters = self.spark.read.schema(FILTER).parquet(log[-1].filters)
        return (keys.groupBy("shard").cogroup(filters.groupBy("shard"))
                .applyInArrow(look, "digest binary, copies int"))

    def _change(self, references: DataFrame) -> None:
        """Append references and bring the filters up to date."""
        log = self._log()
        folder = f"{self.folder}/changes/{uuid.uuid4().hex}"
        new = written(references, folder, "references")
        earlier, everything = self._references(log), new
        changes = self._holders(new).select("digest", "copies")
        shards, used = 1, 0
        if log:
            shards = log[-1].shards
            used = self.spark.read.schema(FILTER).parquet(log[-1].filters).agg(F.sum("used")).first()[0] or 0
            known = written(self._known(new, log).select("digest"), folder, "known")
            before = earlier.join(known, "digest", "left_semi")
            everything = earlier.unionByName(new)
            old = self._holders(before).select("digest", F.col("copies").alias("old"))
            now = self._holders(before.unionByName(new)).select("digest", "copies")
            changes = now.join(old, "digest", "full").select(
                "digest", (F.coalesce("copies", F.lit(0)) - F.coalesce("old", F.lit(0))).alias("copies"))
        changes = written(changes.where("copies <> 0"), folder, "copies")
        room = BUCKETS * SLOTS * FULL
        total = used + (changes.agg(F.sum("copies")).first()[0] or 0)
        filters = self.spark.read.schema(FILTER).parquet(log[-1].filters) if log else None
        if total > shards * room:
            while total > shards * room / 2:
                shards *= 2
            filters, changes = None, self._holders(everything).select("digest", "copies") if log else changes
        if filters is None:
            filters = self.spark.createDataFrame([], FILTER)

        def update(shard: tuple, keys: pa.Table, held: pa.Table) -> pa.Table:
            row = held.to_pylist()[0] if len(held) else {"slots": None, "stash": None}
            table = CuckooFilter(row["slots"], row["stash"])
            digests, copies = _numbers(keys["digest"]), keys["copies"].to_numpy()
            table.remove(np.repeat(digests, np.maximum(-copies, 0), axis=0))
            table.add(np.repeat(digests, np.maximum(copies, 0), axis=0))
            return pa.table({"shard": pa.array([shard[0].as_py()], pa.int32()),
                             "slots": [table.slots.tobytes()], "stash": [table.stash.tobytes()],
                             "used": [table.used]})

        dealt = changes.withColumn("shard", _shard(shards))
        written(dealt.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(update, FILTER),
                folder, "filters")
        step = self.spark.createDataFrame(
            [(len(log), f"{folder}/references", f"{folder}/filters", shards)], LOG)
        step.coalesce(1).write.mode("append").parquet(f"{self.folder}/log")


def drop_repeated_lines(docs: DataFrame, folder: str, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``docs`` taken into a new index in ``folder`` and cleaned by it."""
    index = LineIndex(docs.sparkSession, folder)
    index.add(docs, id_col, text_col)
    return index.clean(docs, id_col, text_col)
