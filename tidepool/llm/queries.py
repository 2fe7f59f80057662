"""The operators with production settings, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.decontamination import benchmark_overlaps
from tidepool.llm.hard_negatives import hard_negatives
from tidepool.llm.language import held_out, identify_languages, train_languages
from tidepool.llm.licenses import find_licenses
from tidepool.llm.line_quality import clean_lines
from tidepool.llm.near_duplicates import near_duplicates
from tidepool.llm.packing import pack
from tidepool.llm.phrases import collocations
from tidepool.llm.repeated_lines import drop_repeated_lines
from tidepool.llm.secrets import find_secrets, span_list
from tidepool.llm.sharding import shuffle_into_shards
from tidepool.llm.token_counts import TokenCounter, count_tokens
from tidepool.llm.warc import read_warc, write_warc
from tidepool.session import run_folder
from tidepool.tables import read_table


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return near_duplicates(read_table(spark, base, "documents"))


def leaked_benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    """Documents that repeat benchmark items, and where."""
    return benchmark_overlaps(read_table(spark, base, "documents"),
                              read_table(spark, base, "benchmark"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's shard and slot in a reproducible shuffle over 16 shards."""
    sharded = shuffle_into_shards(read_table(spark, base, "documents"), shards=16)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                          "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices in the documents, with licence, similarity and place."""
    return find_licenses(read_table(spark, base, "documents"))


def line_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every document's counts and whether it is kept after removing bad lines."""
    return clean_lines(read_table(spark, base, "documents"), with_text=False)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents."""
    docs = read_table(spark, base, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    model = train_languages(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")


def tokenizer() -> TokenCounter:
    """The tokenizer that lengths are measured with, from the folder in ``TOKENIZER_DIR``."""
    return TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Every document's tokens, and whether it is longer than 4,096 of them."""
    return count_tokens(read_table(spark, base, "documents"), tokenizer()).withColumn(
        "over_limit", F.col("n_tokens") > 4096)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page's record after writing the pages to archives and reading them back."""
    folder = run_folder(spark, "archived_pages")
    pages = read_table(spark, base, "pages")
    kind = pages.schema["page_id"].dataType
    records = read_warc(write_warc(pages, folder), folder, with_payload=False)
    return records.select(F.col("page_id").cast(kind), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast(kind))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Every document's credentials: counts and places."""
    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return find_secrets(read_table(spark, base, "documents")).select(
        "doc_id", *map(count, ("assign", "access", "hex")),
        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
        span_list(F.sort_array(F.concat("base", "known", "linked"))).alias("spans"))


def training_batches(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in length buckets and batches, in tokens."""
    return pack(count_tokens(read_table(spark, base, "documents"), tokenizer()), F.col("n_tokens"))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What remains of every document after lines that other documents hold are dropped."""
    cleaned = drop_repeated_lines(read_table(spark, base, "documents"),
                                  run_folder(spark, "documents_without_repeats"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """Each language's 2,000 phrases whose words most often stand together."""
    return collocations(read_table(spark, base, "documents"))


def mined_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    Every seventh row gets its neighbour's label, as mislabelled rows that the
    mining has to live with.
    """
    rows = read_table(spark, base, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 100 == 0)
