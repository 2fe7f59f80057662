"""Phrase collocations: words that stand together more often than apart.

Phrases grow from their first words.  The count of a phrase's first two words
bounds the score of everything that begins with them, and that of its last two
everything that ends with them.  So longer phrases are counted only around the
pairs with the highest bounds.  When too few of them survive for a language's
list, the frontier is widened, until no phrase outside it can reach the list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.decontamination import BITMAP_BITS, seed_bitmap
from tidepool.llm.texts import written
from tidepool.session import run_folder

NO_LANGUAGE = "und"
LONGEST = 4
WHOLE = 2_000_000  # twice the score of words that never stand apart
CHUNK_BYTES = 16 << 20  # text counted together before its counts are shuffled
ROWS_AT_ONCE = 1 << 16  # phrases written out and sent on together
WIDEN = 8
PARTS = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_INSIDE = ~(_BREAKS | np.isin(np.arange(256), list(b" \t")))

# What a counting step gets (the language and its words) and returns (for each
# phrase length, where phrases to count begin).
Words = tuple[np.ndarray, np.ndarray, np.ndarray]
Starts = Callable[[str, Words], Iterator[tuple[int, np.ndarray]]]


def split_words(text: bytes) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each word's number and piece, and the words by number."""
    data = _LOWER[np.frombuffer(text, np.uint8)]
    inside = np.concatenate([[False], _INSIDE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    first, last = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(last - first)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(first), [
        None, pa.py_buffer(offsets), pa.py_buffer(data[inside[1:-1]])]).dictionary_encode()
    piece = np.searchsorted(np.flatnonzero(_BREAKS[data]), first).astype(np.int32)
    return words.indices.to_numpy(), piece, words.dictionary


def distinct_phrases(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """One start of every distinct phrase of ``size`` words, and how many there are."""
    names = int(words.max(initial=0)) + 1
    key = words[starts].astype(np.int64)
    for k in range(1, size):
        if k > 1:
            key = np.unique(key, return_inverse=True)[1]
        key = key * names + words[starts + k]
    _, first, n = np.unique(key, return_index=True, return_counts=True)
    return starts[first], n


def _hashes(words: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w, 42) for w in words.to_pylist()], np.uint64)


def _followed(key: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a phrase from that of its beginning and its last word's."""
    one, rest = np.uint64(1), np.uint64(63)
    return ((key << one) | (key >> rest)) ^ word


def _phrase_hash(*parts: Column) -> Column:
    """``_followed`` over the parts' hashes, in Spark."""
    key = F.xxhash64(parts[0])
    for part in parts[1:]:
        key = F.shiftleft(key, 1).bitwiseOR(F.shiftrightunsigned(key, 63)).bitwiseXOR(F.xxhash64(part))
    return key


class _Known:
    """A bitmap of phrase hashes that travels to the tasks."""

    def __init__(self, phrases: DataFrame, *parts: Column):
        self.packed = phrases.sparkSession.sparkContext.broadcast(
            seed_bitmap(phrases.select(_phrase_hash(F.col("lang"), *parts).alias("seed"))))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        octets = np.frombuffer(self.packed.value, np.uint8)
        found = np.ones(len(keys), np.uint8)
        for shift in (0, 30):
            slot = ((keys >> np.uint64(shift)) & np.uint64(BITMAP_BITS - 1)).astype(np.uint32)
            found &= octets[slot >> 3] >> (slot & 7).astype(np.uint8)
        return found.view(bool)


def phrase_batches(lang: str, texts: list[bytes], starts: Starts) -> Iterator[pa.RecordBatch]:
    """``lang, phrase, size, n`` for the phrases of the texts, counted together.

    Only ``ROWS_AT_ONCE`` phrases at a time are written out as text, so that
    memory follows the texts and not their many phrases.
    """
    numbers, piece, names = split_words(b"\n".join(texts))
    for size, at in starts(lang, (numbers, piece, names)):
        first, n = distinct_phrases(numbers, at, size)
        for i in range(0, len(n), ROWS_AT_ONCE):
            some = first[i:i + ROWS_AT_ONCE]
            words = [names.take(pa.array(numbers[some + k])) for k in range(size)]
            phrases = pc.binary_join_element_wise(*words, b" ") if size > 1 else words[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(some), pa.string()), phrases,
                 pa.array(np.full(len(some), size, np.int32)), pa.array(n[i:i + ROWS_AT_ONCE])],
                names=["lang", "phrase", "size", "n"])


def count_phrases(docs: DataFrame, starts: Starts) -> DataFrame:
    """``lang, phrase, size, f`` for the phrases that ``starts`` points out.

    Texts of one language are counted together in stretches of
    ``CHUNK_BYTES``, so that frequent phrases are shuffled once per stretch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                held.setdefault(lang.as_py(), []).append(text.as_py())
                size += len(held[lang.as_py()][-1]) + 1
                if size >= CHUNK_BYTES:
                    for found in held.items():
                        yield from phrase_batches(*found, starts)
                    held, size = {}, 0
        for found in held.items():
            yield from phrase_batches(*found, starts)

    return (docs.mapInArrow(run, "lang string, phrase binary, size int, n bigint")
            .groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "size")
            .agg(F.sum("n").alias("f")))


def _all_words(lang: str, found: Words) -> Iterator[tuple[int, np.ndarray]]:
    yield 1, np.arange(len(found[0]))


def _pairs_of(frequent: _Known) -> Starts:
    """Pairs of neighbours that are both frequent."""
    def starts(lang: str, found: Words) -> Iterator[tuple[int, np.ndarray]]:
        numbers, piece, names = found
        kept = frequent(_followed(_hashes(pa.array([lang])), _hashes(names)))[numbers]
        yield 2, np.flatnonzero(kept[:-1] & kept[1:] & (piece[:-1] == piece[1:]))
    return starts


def _longer_around(frequent: _Known, ahead: _Known, behind: _Known) -> Starts:
    """Phrases of three and four words that can reach the floor, that hold a phrase
    which does and one word more, or that are part of such a phrase."""
    def starts(lang: str, found: Words) -> Iterator[tuple[int, np.ndarray]]:
        numbers, piece, names = found
        word = _hashes(names)
        begun = _followed(_hashes(pa.array([lang])), word)
        pair = _followed(begun[numbers[:-1]], word[numbers[1:]])
        common = frequent(pair) & (piece[:-1] == piece[1:])
        opens, closes = common & ahead(pair), common & behind(pair)
        yield 3, np.flatnonzero(common[:-1] & common[1:] & (opens[:-1] | closes[1:]))
        a, b = opens[:-2], opens[1:-1]
        y, z = closes[1:-1], closes[2:]
        yield 4, np.flatnonzero(common[:-2] & common[1:-1] & common[2:] & (a & z | a & y | b & z))
    return starts


def _score(a: str, whole: str) -> Column:
    return F.expr(f"(CAST({WHOLE} AS DECIMAL(8,0)) * CAST({a} AS DECIMAL(20,0)))"
                  f" DIV CAST({whole} AS DECIMAL(20,0))")


def _first(df: DataFrame, limit: int, *order: Column) -> DataFrame:
    """Each language's first ``limit`` rows with their ``rank``, chosen in parts first."""
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    rank = F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))
    return (df.withColumn("rank", rank).where(F.col("rank") <= limit)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("rank") <= limit))


def _scored(longer: DataFrame, counts: DataFrame) -> DataFrame:
    """``longer`` with the counts and score of its weakest cut.  Phrases with an
    uncounted part, which cannot reach the floor, are left out."""
    cuts = longer.select("lang", "phrase", "size", F.col("f").alias("a"),
                         F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    parts = cuts.select("*", F.expr("substring_index(phrase, ' ', k)").alias("left"),
                        F.expr("substring_index(phrase, ' ', k - size)").alias("right"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    weakest = F.min(F.struct(_score("a", "l + r").alias("score"), "k", "l", "r"))
    return (parts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
            .groupBy("lang", "phrase", "size", "a").agg(weakest.alias("cut"), F.count("*").alias("cuts"))
            .where("cuts = size - 1")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 min_count: int = 30, top: int = 2000, covered: int = 80,
                 folder: str | None = None) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases.

    Texts are lower-cased (A to Z) and cut at punctuation and line ends;
    phrases are 2 to 4 words inside a cut.  ``a`` counts the phrase and ``n``
    the language's words.  ``l`` and ``r`` count the two parts of the cut with
    the lowest score, 2,000,000 a / (l + r) in whole numbers, the earliest
    such cut on ties.  Phrases found less than ``min_count`` times do not
    count, nor do those inside a longer one with ``covered`` percent of their
    count.  Ties are ranked by ``a``, then by the phrase's bytes.

    Rows with a null language count as ``und``; null and empty texts hold no
    word.  Repeated rows count each time.  A language without a phrase has no row.
    """
    folder = folder or run_folder(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.col(text_col).cast("binary").alias("text")).where("text IS NOT NULL")
    words = written(count_phrases(texts, _all_words), folder, "words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    words = words.where(F.col("f") >= min_count)
    first, second = F.substring_index("phrase", " ", 1), F.substring_index("phrase", " ", -1)

    counted = count_phrases(texts, _pairs_of(_Known(words, F.col("phrase"))))
    pairs = written(
        counted.where(F.col("f") >= min_count)
        .withColumns({"left": first, "right": second})
        .join(words.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
        .join(words.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
        .select("lang", "phrase", "size", "f", "l", "r", _score("f", "l + r").alias("score"),
                _score("f", "l + f").alias("ahead"), _score("f", "r + f").alias("behind")),
        folder, "pairs")
    frequent = _Known(pairs, first, second)

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    unsettled, ranked, width = pairs.select("lang").distinct(), [], 2 * top
    while not ranked or not unsettled.isEmpty():
        step = len(ranked)
        # The last frontier holds every pair.
        reach = _first(pairs.join(unsettled, "lang", "left_semi").withColumnRenamed("f", "a"), width, *best)
        floors = written(reach.groupBy("lang").agg(
            F.when((F.count("*") < width) | F.lit(step > 1), 0).otherwise(F.min("score")).alias("floor")),
            folder, f"floors-{step}")
        frontier = pairs.join(F.broadcast(floors), "lang")
        longer = written(count_phrases(
            texts.join(F.broadcast(floors), "lang", "left_semi"),
            _longer_around(frequent, _Known(frontier.where("ahead >= floor"), first, second),
                           _Known(frontier.where("behind >= floor"), first, second)))
            .where(F.col("f") >= min_count), folder, f"longer-{step}")
        counts = words.unionByName(pairs.select(words.columns)).unionByName(longer)
        scored = (frontier.select("lang", "phrase", F.col("f").alias("a"), "l", "r", "score")
                  .unionByName(_scored(longer, counts))
                  .join(F.broadcast(floors), "lang").where("score >= floor"))
        # A longer phrase that covers this one holds it and one more word, so
        # that the phrases of one word more tell.
        holders = (longer.select("lang", "f", F.explode(F.array(
            F.expr("substring_index(phrase, ' ', size - 1)"),
            F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
            .groupBy("lang", "phrase").agg(F.max("f").alias("held")))
        kept = (scored.join(holders, ["lang", "phrase"], "left")
                .where(f"held IS NULL OR CAST(held AS DECIMAL(20,0)) * 100"
                       f" < CAST(a AS DECIMAL(20,0)) * {int(covered)}"))
        listed = written(_first(kept, top, *best), folder, f"ranked-{step}")
        settled = (listed.groupBy("lang").count().join(floors, "lang", "right")
                   .where((F.col("count") >= top) | (F.col("floor") == 0)).select("lang"))
        ranked.append(listed.join(settled, "lang", "left_semi"))
        unsettled = written(floors.select("lang").join(settled, "lang", "left_anti"),
                            folder, f"unsettled-{step}")
        width *= WIDEN
    found = ranked[0]
    for more in ranked[1:]:
        found = found.unionByName(more)
    return found.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
