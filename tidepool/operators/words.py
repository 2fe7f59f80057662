"""Word counting over text messages.

The count is a plain ``groupBy(word).count()``: Spark combines counts map
side before the shuffle, so even very frequent words move as one partial
count per task.  Lookups filter the tokens to the requested words before
counting, so only requested words are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.json import one_member_object
from tidepool.functions.text import append_suffix, decode_utf8, split_words
from tidepool.tables import MESSAGE_KEY

# Requested-word lists up to this size are broadcast to the token scan;
# longer lists are joined by shuffle.
BROADCAST_LOOKUP_LIMIT = 200_000


def decode_text(messages: DataFrame) -> DataFrame:
    """Message position, decoded text (null when absent or not UTF-8) and
    whether it decoded."""
    text = decode_utf8(F.col("value"))
    return messages.select(*MESSAGE_KEY, text.alias("text"),
                           text.isNotNull().alias("valid"))


def tokenize(texts: DataFrame, text_col: str = "text",
             keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence with its zero-based position ``pos``."""
    keep = MESSAGE_KEY if keep is None else keep
    return (texts.where(F.col(text_col).isNotNull())
            .select(*keep, F.posexplode(split_words(F.col(text_col))).alias("pos", "word")))


def words(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Just the words, one row per occurrence (no positions)."""
    return texts.select(F.explode(split_words(F.col(text_col))).alias("word"))


def count_words(word_rows: DataFrame) -> DataFrame:
    """All-time occurrences of each word."""
    return word_rows.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def lookup_words(spark: SparkSession, word_rows: DataFrame,
                 requested: list[str]) -> DataFrame:
    """Count of each requested word, 0 for words never seen.

    The token stream is semi-joined to the requested words first, so the
    aggregation shuffles only matching tokens.
    """
    wanted = sorted({w for w in requested if w is not None})
    req = spark.createDataFrame([(w,) for w in wanted], "word string")
    small = F.broadcast(req) if len(wanted) <= BROADCAST_LOOKUP_LIMIT else req
    hits = count_words(word_rows.join(small, "word", "left_semi"))
    return (req.join(hits, "word", "left")
            .select("word", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def counts_as_json(counts: DataFrame) -> DataFrame:
    """Each count rendered as the one-member JSON object ``{word: count}``."""
    return counts.select("word", one_member_object(F.col("word"), F.col("count")).alias("json"))


def map_and_forward(texts: DataFrame, suffix: str = "YOLO",
                    text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The two test agents: (emitted, forwarded).

    ``emitted`` carries each decoded text with ``suffix`` appended;
    ``forwarded`` carries the same messages with the text unchanged.
    Undecodable messages produce nothing on either output.
    """
    decoded = texts.where(F.col(text_col).isNotNull())
    emitted = decoded.select(*MESSAGE_KEY, append_suffix(F.col(text_col), suffix).alias("value"))
    forwarded = decoded.select(*MESSAGE_KEY, F.col(text_col).alias("value"))
    return emitted, forwarded


def neighbour_pairs(text: str) -> Iterator[str]:
    """Each two neighbouring words of a text, joined by a space."""
    words = text.split()
    return map(" ".join, zip(words, words[1:]))


def count_outputs(texts: DataFrame, function: Callable[[str], Iterable[str | None]] = neighbour_pairs) -> DataFrame:
    """How often a user's ``function`` returns each string over all texts.

    It may return any number of strings for a text; nulls do not count, and null
    texts never reach it.
    """
    @F.udtf(returnType="phrase string", useArrow=True)
    class Outputs:
        def eval(self, text: str) -> Iterator[tuple[str]]:
            for found in function(text):
                if found is not None:
                    yield found,

    phrases = texts.where(F.col("text").isNotNull()).select("text").lateralJoin(Outputs(F.col("text").outer()))
    return phrases.groupBy("phrase").agg(F.count(F.lit(1)).alias("count"))
