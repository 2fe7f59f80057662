"""Token counts through a cache keyed by content and tokenizer digests.

A text is encoded once per tokenizer version, however often it occurs and in
however many runs.  Counts live in a Parquet table; new ones are appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.texts import map_texts, written
from tidepool.session import run_folder


class TokenCounter:
    """Counts tokens with the tokenizer in a file, without special tokens.

    The file's bytes travel with the object, so executors need no copy of it.
    ``.model`` files are read by sentencepiece, ``.json`` files by tokenizers;
    strings of special tokens inside a text are handled as the library does
    by default.
    """

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.data = f.read()
        self.kind = path.rpartition(".")[2]
        if self.kind not in ("model", "json"):
            raise ValueError(f"no tokenizer library for {path}")
        self.version = hashlib.sha256(self.data).hexdigest()
        self._encode = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_encode": None}

    def count(self, text: bytes | None) -> int:
        if self._encode is None:
            if self.kind == "model":
                from sentencepiece import SentencePieceProcessor
                self._encode = SentencePieceProcessor(model_proto=self.data).encode
            else:
                from tokenizers import Tokenizer
                tokenizer = Tokenizer.from_buffer(self.data)
                tokenizer.no_truncation()
                tokenizer.no_padding()
                self._encode = lambda s: tokenizer.encode(s, add_special_tokens=False).ids
        return len(self._encode((text or b"").decode("utf-8", "replace")))


def read_cache(spark: SparkSession, folder: str, version: str) -> DataFrame:
    """``digest, n_tokens`` stored under ``folder`` for one tokenizer version;
    empty if there are none yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/tokenizer={version}")
    schema = "digest binary, n_tokens bigint"
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.read.schema(schema).parquet(path.toString()).groupBy("digest").agg(
            F.max("n_tokens").alias("n_tokens"))
    return spark.createDataFrame([], schema)


def count_tokens(docs: DataFrame, counter: TokenCounter, id_col: str = "doc_id",
                 text_col: str = "text", cache: str | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``.

    Null texts count as empty.  ``cache`` is the folder of stored counts
    (default: a new one in the checkpoint folder); texts without a count are
    encoded once each and appended to it.  Two runs that fill one cache at
    the same time may both store a count; they are equal.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "count_tokens")
    cache = cache or f"{folder}/cache"
    texts = docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    digest = F.unhex(F.sha2("text", 256))
    keyed = written(texts.select("doc_id", digest.alias("digest"),
                                 F.octet_length("text").cast("bigint").alias("n_bytes")),
                    folder, "digests")
    missing = keyed.join(read_cache(spark, cache, counter.version), "digest", "left_anti")
    # One row stands for each missing text.  Copies differ in their ids, so a
    # text with many copies is spread; the hash join needs no sort of texts.
    chosen = missing.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).hint("shuffle_hash")
    rows = texts.withColumn("digest", digest)
    misses = rows.join(chosen, (rows.digest == chosen.digest)
                       & rows.doc_id.eqNullSafe(chosen.doc_id), "left_semi")
    counts = map_texts(misses, "digest", "text", {"n_tokens": "bigint"},
                       lambda text: [(counter.count(text),)])
    (counts.withColumnRenamed("doc_id", "digest")
     .write.mode("append").parquet(f"{cache}/tokenizer={counter.version}"))
    return keyed.join(read_cache(spark, cache, counter.version), "digest").select(
        "doc_id", "n_bytes", "n_tokens")
