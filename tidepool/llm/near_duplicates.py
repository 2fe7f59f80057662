"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Two fingerprints can differ in at most ``d`` bits only if their distances to
every reference fingerprint (pivot) differ by at most ``d``.  Distances to all
pivots are computed once per distinct fingerprint; pairs are discarded by
their largest coordinate difference and survivors verified bit by bit.
Candidate pairs come from fingerprints that agree on all but ``d`` of ``d + 4``
blocks of bits, which every pair within ``d`` bits does.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.components import smallest_reachable
from tidepool.llm.texts import map_texts, written
from tidepool.session import run_folder

BITS = 64
PIVOTS = 16
HASHES_AT_ONCE = 1 << 16


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def simhash(text: bytes | None, words_per_shingle: int = 3, seed: int = 42) -> int:
    """The text's 64-bit fingerprint as a signed integer; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A bit is 1 if it is set in over half of the shingles' XXH64 hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = min(words_per_shingle, len(words))
    shingles: Iterator[bytes] = map(b" ".join, zip(*(islice(words, i, None) for i in range(n))))
    ones, total = np.zeros(BITS, np.int64), 0
    while hashes := [xxhash.xxh64_intdigest(s, seed) for s in islice(shingles, HASHES_AT_ONCE)]:
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def pivot_table(fingerprint: Column) -> list[Column]:
    """Distances to the pivots, eight of them packed in each long ``table_i``."""
    pivots = [signed(xxhash.xxh64_intdigest(f"pivot {i}")) for i in range(PIVOTS)]
    return [reduce(Column.bitwiseOR,
                   [F.shiftleft(distance(fingerprint, F.lit(p)).cast("bigint"), 8 * j)
                    for j, p in enumerate(pivots[i:i + 8])]).alias(f"table_{i // 8}")
            for i in range(0, PIVOTS, 8)]


def within_pivots(a: DataFrame, b: DataFrame, most: int) -> Column:
    """Whether no pivot coordinate of the two rows differs by over ``most``."""
    def coordinate(row: DataFrame, i: int) -> Column:
        return F.shiftright(row[f"table_{i // 8}"], 8 * (i % 8)).bitwiseAND(F.lit(127))

    return reduce(Column.__and__, [F.abs(coordinate(a, i) - coordinate(b, i)) <= most
                                   for i in range(PIVOTS)])


def block_masks(most: int) -> list[int]:
    """Masks that each leave out ``most`` of ``most + 4`` blocks of bits."""
    edges = np.linspace(0, BITS, most + 5).round().astype(int).tolist()
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [signed(sum(kept)) for kept in combinations(blocks, len(blocks) - most)]


def near_pairs(nodes: DataFrame, most: int) -> DataFrame:
    """``a, b``: nodes whose fingerprints differ in 1 to ``most`` bits.

    ``nodes`` has one row per distinct ``fingerprint``, named by ``node``.
    A fingerprint has a limited number of others within ``most`` bits, so
    the pairs grow with the fingerprints, however large a group is.
    """
    keys = F.explode(F.array(*(
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("kept"))
        for i, m in enumerate(block_masks(most)))))
    keyed = (nodes.select("node", "fingerprint", *pivot_table(F.col("fingerprint")))
             .select("*", keys.alias("key")).select("*", "key.mask", "key.kept").drop("key"))
    left, right = keyed, keyed.select(*(F.col(c).alias(c) for c in keyed.columns))
    return (left.join(right, (left.mask == right.mask) & (left.kept == right.kept)
                      & (left.fingerprint < right.fingerprint) & within_pivots(left, right, most)
                      & (distance(left.fingerprint, right.fingerprint) <= most))
            .select(left.node.alias("a"), right.node.alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words_per_shingle: int = 3, max_bits: int = 2,
                    folder: str | None = None) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest document id reachable over links.
    Null, empty and blank texts have fingerprint 0 and link like others.
    Repeated rows stay, in one component.  A null id keeps its row and never
    names a component unless all ids of the component are null.
    Work tables go to ``folder`` (default: a new one in the checkpoint folder).
    """
    folder = folder or run_folder(docs.sparkSession, "near_duplicates")
    prints = written(map_texts(docs, id_col, text_col, {"fingerprint": "bigint"},
                               lambda text: [(simhash(text, words_per_shingle),)]),
                     folder, "fingerprints")
    # Nodes sort by document id, null last; the fingerprint keeps them apart.
    node = F.struct(F.col("first").isNull().alias("unnamed"), "first", "fingerprint")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
                       .select("fingerprint", node.alias("node")), folder, "distinct")
    linked = smallest_reachable(near_pairs(distinct, max_bits), folder)
    groups = distinct.join(linked, "node", "left").select(
        "fingerprint", F.coalesce("label", "node")["first"].alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
