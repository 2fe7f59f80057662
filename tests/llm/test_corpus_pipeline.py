"""The pipeline's stages on small tables with odd rows."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tidepool.llm.queries import training_batches

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, text_key string"


def sentences(seed, words=60):
    """Invented words that no other seed gives."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(words))


@pytest.fixture
def docs(spark):
    """Rows made up for the tests, with a column named like one of the stages' own."""
    def table(*rows):
        return spark.createDataFrame([(i, t, "en", None, len(t or ""), "x") for i, t in rows], SCHEMA)
    return table


def pieces(texts):
    """Each text's pieces of at most 4,096 tokens."""
    encode = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).encode
    sizes = {i: len(encode(t)) for i, t in texts.items()}
    return [(i, k, min(4096, n - 4096 * k)) for i, n in sizes.items() for k in range(max(1, -(-n // 4096)))]


def ids(frame):
    return sorted((r.doc_id for r in frame.collect()), key=lambda i: (i is not None, i))


def test_documents_without_letters_go(spark, docs):
    table = docs((1, sentences(1)), (2, None), (3, ""), (4, "12 34"), (None, sentences(2)), (None, None),
                 (5, sentences(3)), (5, "!"))
    kept = corpus_pipeline.identify(spark, table, "")
    assert kept.columns == table.columns
    assert ids(kept) == [None, 1, 5]


def test_documents_between_two_languages_go(spark, docs):
    letters = str.maketrans("abcdefgh", "ijklmnop")
    one = sentences(1).translate({v: k for k, v in letters.items()})
    other = one.translate(letters)
    table = docs((1, one), (2, other), (3, f"{one} {other}")).withColumn(
        "lang", F.when(F.col("doc_id") == 1, "en").when(F.col("doc_id") == 2, "fr"))
    assert ids(corpus_pipeline.identify(spark, table, "")) == [1, 2]


def test_one_document_of_each_group_stays(spark, docs):
    a, b, c = map(sentences, (1, 2, 3))
    table = docs((1, a), (2, a), (2, b), (3, c), (3, c), (3, c), (4, c), (5, sentences(4)))
    kept = corpus_pipeline.deduplicate(spark, table, "")
    assert kept.columns == table.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [
        (1, a), (2, b), (3, c), (5, sentences(4))]


def test_documents_with_benchmark_passages_go(spark, docs, tmp_path):
    item = sentences(9, 30)
    spark.createDataFrame([(0, item), (None, None)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    table = docs((1, sentences(1)), (2, f"{sentences(2)} {item} {sentences(3)}"), (2, sentences(4)),
                 (None, item), (None, sentences(5)), (3, None))
    kept = corpus_pipeline.decontaminate(spark, table, str(tmp_path))
    assert sorted((r.text or "") for r in kept.collect()) == sorted(
        ["", sentences(1), sentences(4), sentences(5)])


def test_all_stages(spark, docs, tmp_path):
    item, secret = sentences(9, 30), "password: q8Zr5tYw2LmN"  # made up for the test
    spark.createDataFrame([(0, item)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    table = docs((1, sentences(1)), (2, sentences(1)), (3, item), (4, f"{sentences(4)} {secret}"),
                 (5, None), (6, sentences(6, 5000)))
    table.drop("text_key").write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = {1: sentences(1), 4: f"{sentences(4)} [removed]", 6: sentences(6, 5000)}
    assert sorted((r.doc_id, r.piece, r.length) for r in packed) == pieces(texts)


def test_batches_hold_tokens(spark, docs, tmp_path):
    texts = {1: "no_spaces_at_all," * 3000, 2: sentences(2, 3000), 3: "", 4: "short"}
    table = docs(*texts.items())
    table.drop("text_key").write.parquet(f"{tmp_path}/documents.parquet")
    for packed in (corpus_pipeline.batch(spark, table, ""), training_batches(spark, str(tmp_path))):
        assert sorted((r.doc_id, r.piece, r.length) for r in packed.collect()) == pieces(texts)


def test_empty_tables(spark, docs, tmp_path):
    for name, columns in (("documents", SCHEMA), ("benchmark", "item_id bigint, text string")):
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_a_stopped_run_continues(spark, docs, tmp_path, monkeypatch):
    spark.createDataFrame([(0, sentences(9, 30))], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    table = docs((1, sentences(1)), (1, sentences(2)), (2, sentences(1)), (3, sentences(9, 30)), (4, "12"),
                 (5, sentences(5)))
    table.drop("text_key").write.parquet(f"{tmp_path}/documents.parquet")

    def stop(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:3], ("stop", stop), stages[4]])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/run")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("done", stop)] * 3 + stages[3:])
    packed = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/run")
    assert ids(packed) == [1, 1, 5]
    assert packed.select("doc_id", "text_key").distinct().count() == 3  # one id, two texts
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    kept = corpus_pipeline.survivors(spark, str(tmp_path), f"{tmp_path}/run")
    by_stage = {i: ids(kept.where(f"stage = {i}")) for i in range(1, 6)}
    assert by_stage == {1: [1, 1, 2, 3, 5], 2: [1, 1, 3, 5], 3: [1, 1, 5], 4: [1, 1, 5], 5: [1, 1, 5]}
