"""From raw documents to training batches, in five stages.

``run`` takes the ``documents`` table through language identification,
near-duplicate removal, benchmark decontamination, secret removal and packing.
Every stage reads what its predecessor kept and writes its result as Parquet,
so a failed run can continue from the last written stage.  ``survivors`` lists
what each stage kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.decontamination import benchmark_overlaps
from tidepool.llm.language import UNDETERMINED, identify_languages, train_languages
from tidepool.llm.near_duplicates import near_duplicates
from tidepool.llm.packing import pack
from tidepool.llm.queries import tokenizer
from tidepool.llm.secrets import redact_secrets
from tidepool.llm.texts import written
from tidepool.llm.token_counts import count_tokens
from tidepool.session import run_folder
from tidepool.sinks.tables import numbered_folders
from tidepool.tables import read_table


def _row_key(docs: DataFrame) -> Column:
    """Names a row by id and text, so that a verdict on one text leaves other
    texts with the same id, or without one, alone."""
    return F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_key"))


def _keyed(docs: DataFrame) -> DataFrame:
    """What the operators read: row keys, as ``doc_id``, and texts."""
    return docs.select(_row_key(docs).alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame, stage: str) -> DataFrame:
    """``docs`` but for the rejected row keys.  The keys are written first, so
    that Spark knows their size and shuffles the texts only for a long list."""
    keys = written(rejected.select(F.col("doc_id").alias("rejected")).distinct(),
                   run_folder(docs.sparkSession, stage), "rejected")
    return docs.join(keys, _row_key(docs) == keys["rejected"], "left_anti")


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a clear language; those whose text is null, has no letter or
    fits two languages nearly alike go."""
    found = identify_languages(_keyed(docs), train_languages(docs))
    return _without(docs, found.where((F.col("lang_pred") == UNDETERMINED) | F.col("ambiguous")), "identify")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id.

    Rows that repeat both id and text leave one row, whichever Spark meets first.
    """
    folder = run_folder(spark, "deduplicate")
    groups = written(near_duplicates(_keyed(docs), words_per_shingle=3, max_bits=2), folder, "groups")
    first = groups.where("doc_id = component_id").groupBy("doc_id").count()
    repeated = written(first.where("count > 1").select(F.col("doc_id").alias("repeated")),
                       folder, "repeated")
    kept = _without(docs, groups.where("doc_id <> component_id"), "deduplicate")
    if repeated.isEmpty():
        return kept
    is_repeated = _row_key(kept) == repeated["repeated"]
    return kept.join(repeated, is_repeated, "left_anti").union(
        kept.join(repeated, is_repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return _without(docs, benchmark_overlaps(_keyed(docs), read_table(spark, sf_dir, "benchmark")),
                    "decontaminate")


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials cut out of their texts."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def batch(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's pieces with their length bucket, batch and slot, in tokens.
    ``text_key``, the hash of the text, tells documents with one id apart."""
    packed = pack(count_tokens(_keyed(docs), tokenizer()), F.col("n_tokens"))
    return packed.select("doc_id.*", *(c for c in packed.columns if c != "doc_id"))


STAGES = [
    ("language identification", identify),
    ("near-duplicate removal", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("secret removal", remove_secrets),
    ("packing", batch),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """The packed training batches of the documents in ``sf_dir``.

    The stages' results lie in ``folder`` as ``stage=1`` and so on.  A run with the
    folder of an earlier one takes over its finished stages.
    """
    folder = folder or run_folder(spark, "corpus_pipeline")
    finished = numbered_folders(spark, folder, "stage")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES, 1):
        if i not in finished:
            stage(spark, docs, sf_dir).write.mode("overwrite").parquet(f"{folder}/stage={i}")
        docs = spark.read.parquet(f"{folder}/stage={i}")
    return docs


def survivors(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """``stage, name, doc_id, text_key`` for every document that a stage kept, one
    row for each row of its table; the packed pieces of a document are one."""
    folder = folder or run_folder(spark, "corpus_pipeline")
    packed = run(spark, sf_dir, folder).select("doc_id", "text_key").distinct()
    kept = [docs.select(_row_key(docs).alias("key")).select("key.*") for docs in (
        spark.read.parquet(f"{folder}/stage={i}") for i in range(1, len(STAGES)))]
    named = [rows.select(F.lit(i).alias("stage"), F.lit(STAGES[i - 1][0]).alias("name"), "doc_id", "text_key")
             for i, rows in enumerate([*kept, packed], 1)]
    return reduce(DataFrame.unionByName, named)
