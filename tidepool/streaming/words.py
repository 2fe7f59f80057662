"""Streaming word count over the posts topic.

Two queries share the topic: one keeps the all-time count per word (state
in the checkpoint, changed counts upserted into a keyed table each
micro-batch) and one sets aside messages that are not text, with their
position.  Both deduplicate redelivered messages by their position, so a
restarted job neither loses nor double-counts a message.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import words as W
from tidepool.sinks.tables import KeyedTable, append_with_batch
from tidepool.sources.topics import distinct_messages, stream_topic
from tidepool.tables import MESSAGE_KEY


@dataclass
class WordCountPaths:
    root: str

    @property
    def counts(self) -> str:
        return f"{self.root}/word_counts"

    @property
    def rejects(self) -> str:
        return f"{self.root}/undecodable_posts"

    @property
    def counts_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/word_counts"

    @property
    def rejects_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/undecodable_posts"


def word_count_queries(posts: DataFrame, paths: WordCountPaths, available_now: bool = True,
                       processing_time: str | None = None):
    """Start the count and quarantine queries on a stream of post messages."""
    # Decode first, then deduplicate each output on its own (copies of a
    # message decode alike), so the quarantine keeps state only for
    # undecodable messages.
    texts = W.decode_text(posts)
    counts = W.count_words(W.words(distinct_messages(
        texts.where(F.col("valid")).select(*MESSAGE_KEY, "text"), before_fold=False)))
    table = KeyedTable(paths.counts, ["word"])

    def trig(w):
        if processing_time:
            return w.trigger(processingTime=processing_time)
        return w.trigger(availableNow=True) if available_now else w

    q_counts = trig(counts.writeStream.outputMode("update")
                    .option("checkpointLocation", paths.counts_checkpoint)
                    .foreachBatch(table.write_batch)).start()
    rejects = distinct_messages(texts.where(~F.col("valid")).select(*MESSAGE_KEY), before_fold=False)
    q_rejects = trig(rejects.writeStream.outputMode("append")
                     .option("checkpointLocation", paths.rejects_checkpoint)
                     .foreachBatch(append_with_batch(paths.rejects))).start()
    return q_counts, q_rejects


def run_word_count(spark: SparkSession, base: str, root: str,
                   max_files_per_trigger: int | None = None, spread: bool = False) -> DataFrame:
    """Consume everything available in ``base``/posts, then return the
    current counts.  Re-running with the same ``root`` resumes from the
    checkpoints and only reads new files."""
    paths = WordCountPaths(root)
    posts = stream_topic(spark, base, "posts", max_files_per_trigger, spread)
    for q in word_count_queries(posts, paths):
        q.awaitTermination()
    return KeyedTable(paths.counts, ["word"]).read(spark)


def state_entries(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The (word, count) entries held in the aggregation state of a word
    count checkpoint, read from the state store itself."""
    ops = (spark.read.format("state-metadata").load(checkpoint)
           .where(F.col("operatorName") == "stateStoreSave")
           .select("operatorId").collect())
    if len(ops) != 1:
        raise ValueError(f"expected one aggregation in {checkpoint}, found {len(ops)}")
    state = (spark.read.format("statestore")
             .option("operatorId", ops[0]["operatorId"]).load(checkpoint))
    return state.select(F.col("key.word").alias("word"), F.col("value.count").alias("count"))


def map_forward_query(posts: DataFrame, root: str, suffix: str = "YOLO",
                      available_now: bool = True):
    """The two test agents on a stream: each micro-batch writes the texts
    with ``suffix`` appended to ``root/emitted`` and forwards the unchanged
    texts to ``root/forwarded``.  The batch is decoded once for both."""
    texts = distinct_messages(W.decode_text(posts), before_fold=False)

    def write_both(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        emitted, forwarded = W.map_and_forward(batch, suffix)
        append_with_batch(f"{root}/emitted")(emitted, batch_id)
        append_with_batch(f"{root}/forwarded")(forwarded, batch_id)
        batch.unpersist()

    w = (texts.writeStream.outputMode("append")
         .option("checkpointLocation", f"{root}/checkpoints/agents").foreachBatch(write_both))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
