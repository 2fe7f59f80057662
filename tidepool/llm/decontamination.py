"""Benchmark passages in training documents, found by spaced-seed hashing.

A spaced seed hashes a window of words but ignores the positions that its
mask leaves out, so a passage with replaced words still shares hashes with
the benchmark.  Documents are scanned once; a fixed-size bitmap of benchmark
hashes sorts out nearly all positions there.  The remaining hashes are joined
with the benchmark's, and every hit is verified on its alignment, where
replaced words are tolerated.  Items too short for a seed are hashed whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.texts import map_texts, written
from tidepool.session import run_folder

# Positions of the words that count, within each mask's window.  Wherever a
# fifth of 8 or more words is replaced, one of the masks fits between them.
MASKS = ((0, 1, 2, 3, 5, 6), (0, 1, 4, 5, 6, 7), (0, 1, 2, 3, 4, 5), (0, 1, 3, 5, 7, 8),
         (0, 1, 3, 4, 7, 8))
SHORT = 8  # items of fewer words are hashed whole
FACTORS = np.array([xxhash.xxh64_intdigest(f"factor {i}") | 1 for i in range(SHORT + 1)], np.uint64)
CONTEXT = 64
BITMAP_BITS = 1 << 24
_word_signs: list[np.ndarray] = []


def is_word_sign() -> np.ndarray:
    """Whether each code point can stand in a word; made once per process."""
    if not _word_signs:
        _word_signs.append(np.fromiter((chr(c).isalnum() or c == ord("_") for c in range(0x110000)),
                                       bool, 0x110000))
    return _word_signs[0]


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash for each word: letters, digits and underscores in lower case.

    A word's hash is the sum of its characters' hashes, which their places in
    the word enter, so that all words of a text are hashed together.
    """
    codes = np.frombuffer((text or b"").decode("utf-8", "replace").lower().encode("utf-32-le"), "<u4")
    inside = np.concatenate([[False], is_word_sign()[codes], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.zeros(0, np.int64)
    sizes = edges[1::2] - edges[::2]
    starts = np.cumsum(sizes) - sizes
    place = np.arange(starts[-1] + sizes[-1]) - np.repeat(starts, sizes)
    signs = (place.view(np.uint64) << np.uint64(21)) + codes[inside[1:-1]]
    for factor in FACTORS[:2]:
        signs = (signs + np.uint64(1)) * factor
        signs ^= signs >> np.uint64(32)
    return np.add.reduceat(signs * FACTORS[2], starts).view(np.int64)


def seed_hashes(words: np.ndarray, masks: Iterable[tuple[int, ...]]) -> Iterator[np.ndarray]:
    """For each mask, the hash at every position with a full window."""
    scaled = [words.view(np.uint64) * factor for factor in FACTORS]
    for offsets in masks:
        n = max(0, len(words) - offsets[-1])
        total = np.full(n, xxhash.xxh64_intdigest(str(offsets)), np.uint64)
        for offset in offsets:
            total += scaled[offset][offset:offset + n]
        yield total.view(np.int64)


def masks_for(words: int) -> tuple[tuple[int, ...], ...]:
    """The masks that find an item of so many words."""
    return MASKS if words >= SHORT else (tuple(range(words)),) if words else ()


def _benchmark_rows(text: bytes | None) -> list[tuple]:
    words = word_hashes(text)
    seeds = [(h, p) for hashes in seed_hashes(words, masks_for(len(words)))
             for p, h in enumerate(hashes.tolist())]
    return [(words.tolist(), [h for h, _ in seeds], [p for _, p in seeds])]


def in_bitmap(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Where the hashes are whose two bits are set in the bitmap's octets."""
    at = np.arange(len(hashes))
    for shift in (0, 30):
        slots = (hashes[at] >> shift) & (BITMAP_BITS - 1)
        at = at[(bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).view(bool)]
    return at


def seed_bitmap(seeds: DataFrame) -> bytes:
    """The benchmark's hashes as a bitmap of ``BITMAP_BITS`` bits, whatever their
    number.  More hashes let more positions through to the exact join."""
    slots = seeds.select(F.explode(F.array(*(
        F.shiftright("seed", shift).bitwiseAND(F.lit(BITMAP_BITS - 1)) + 1 for shift in (0, 30))))
        .alias("slot"))  # the bitmap functions count from 1
    pieces = (slots.groupBy(F.bitmap_bucket_number("slot").alias("piece"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    bits = np.zeros(BITMAP_BITS // 8 + 4096, np.uint8)
    for piece, held in pieces.toLocalIterator():  # 4 KB each, BITMAP_BITS in all
        start = (piece - 1) * len(held)
        bits[start:start + len(held)] |= np.frombuffer(held, np.uint8)
    return bits.tobytes()


def suspicious_regions(text: bytes | None, known: np.ndarray,
                       masks: Iterable[tuple[int, ...]]) -> list[tuple]:
    """Stretches of words around positions whose seed hash the bitmap holds:
    first word's position, word hashes, seed hashes and their positions.  Of a
    short item's copies the last one stands for all."""
    words = word_hashes(text)
    found: list[tuple[int, int]] = []
    for mask, hashes in zip(masks, seed_hashes(words, masks)):
        at = in_bitmap(hashes, known)
        hits = zip(at.tolist(), hashes[at].tolist())
        found += hits if mask in MASKS else [(p, h) for h, p in {h: p for p, h in hits}.items()]
    regions, group = [], []
    for hit in [*sorted(found), None]:
        if group and (hit is None or hit[0] - group[-1][0] > CONTEXT):
            start = max(0, group[0][0] - CONTEXT)
            regions.append((start, words[start:group[-1][0] + 2 * CONTEXT].tolist(),
                            [h for _, h in group], [p for p, _ in group]))
            group = []
        group.append(hit)
    return regions


def best_overlap(doc: np.ndarray, item: np.ndarray, shift: int,
                 identity: float) -> tuple[int, int, int]:
    """The alignment's stretch with most equal words, ``identity`` of it or more.

    ``shift`` is the item's start in ``doc``.  Returns the equal words and the
    stretch's first and last + 1 position in ``doc``.
    """
    lo, hi = max(0, shift), min(len(doc), shift + len(item))
    same = doc[lo:hi] == item[lo - shift:hi - shift]
    # A stretch has enough equal words if these sums do not fall over it, so
    # each end pairs with the first start whose sum is not above its own.
    sums = np.concatenate([[0.0], np.cumsum(np.where(same, 1 - identity, -identity))])
    starts = np.searchsorted(-np.minimum.accumulate(sums), -(sums + 1e-9))
    equal = np.concatenate([[0], np.cumsum(same)])
    end = int((equal - equal[starts]).argmax())
    start = int(starts[end])
    found = int(equal[end] - equal[start])
    if found:
        start += int(same[start:].argmax())
    return found, lo + start, lo + end


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", min_words: int = 13, identity: float = 0.8,
                       folder: str | None = None) -> DataFrame:
    """``doc_id, item_id, equal_words, doc_start, doc_end`` for each document that
    repeats a benchmark item, with word positions of the longest overlap.

    An overlap counts when ``min_words`` aligned words are equal, or
    ``identity`` of the item's words if that is less, and at most
    1 - ``identity`` of the stretch is replaced; none is missed from an
    ``identity`` of 0.8 on.  Items of under 8 words count only when repeated
    whole, wherever they stand.  Documents without an overlap have no row.
    Null and empty texts match nothing.  Repeated document rows give one row
    per id and item.  Rows with a null id are matched as one document.
    """
    folder = folder or run_folder(docs.sparkSession, "benchmark_overlaps")
    items = written(map_texts(
        benchmark, item_col, item_text_col,
        {"words": "array<bigint>", "seeds": "array<bigint>", "places": "array<bigint>"},
        _benchmark_rows).withColumnRenamed("doc_id", "item_id")
        .withColumn("item", F.monotonically_increasing_id()), folder, "items")
    seeds = items.select("item", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        "item", F.col("s.seeds").alias("seed"), F.col("s.places").alias("item_place"))
    sizes = [n for n, in items.select(F.least(F.size("words"), F.lit(SHORT))).distinct().collect()]
    masks = [mask for n in sorted(sizes) for mask in masks_for(n)]
    packed = docs.sparkSession.sparkContext.broadcast(seed_bitmap(seeds))

    def regions(text: bytes | None) -> list[tuple]:
        return suspicious_regions(text, np.frombuffer(packed.value, np.uint8), masks)

    found = written(map_texts(
        docs, id_col, text_col,
        {"start": "bigint", "region": "array<bigint>", "seeds": "array<bigint>",
         "places": "array<bigint>"}, regions)
        .withColumn("at", F.monotonically_increasing_id()), folder, "regions")
    hits = found.select("at", "start", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        "at", F.col("s.seeds").alias("seed"), (F.col("s.places") - F.col("start")).alias("place"))
    aligned = (hits.join(seeds, "seed")
               .select("at", "item", (F.col("place") - F.col("item_place")).alias("shift"))
               .distinct())

    @F.pandas_udf("equal bigint, first bigint, last bigint")
    def overlap(region: pd.Series, words: pd.Series, shift: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best_overlap(d, i, s, identity) for d, i, s in zip(region, words, shift)],
                            columns=["equal", "first", "last"])

    least = F.when(F.size("words") < SHORT, F.size("words")).otherwise(
        F.least(F.lit(min_words), F.ceil(F.size("words") * F.lit(identity))))
    return (aligned.join(found.select("doc_id", "at", "start", "region"), "at")
            .join(items.select("item", "item_id", "words"), "item")
            .select("doc_id", "item_id", "start", least.alias("least"),
                    overlap("region", "words", "shift").alias("o"))
            .where("o.equal >= least")
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct(F.col("o.equal").alias("equal_words"),
                                (F.col("start") + F.col("o.first")).alias("doc_start"),
                                (F.col("start") + F.col("o.last")).alias("doc_end"))).alias("best"))
            .select("doc_id", "item_id", "best.*"))
