"""Hard negatives: rows that lie nearly as close to an anchor as its positives,
but carry another label.

Vectors are rotated and stored as one-bit codes.  Each code keeps the signs of
what the codes before it left over, with its alignment to that rest.  Counting
the bits that a code shares with the anchor estimates the score, and the norm
of the last rest bounds the error (Cauchy-Schwarz).  Only rows whose interval
can matter are scored in whole numbers, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.texts import written
from tidepool.session import run_folder

CODES = 4  # one-bit codes of a vector
PLANES = 6  # bits of an anchor's component where it meets the codes
BLOCK_VALUES = 1 << 17  # components in a block of rows; its scores take a few MB
ANCHORS = 256  # rows in a block of anchors
LARGEST = 2.0 ** 31  # norm up to which all scores fit a long

BLOCK = ("dims int, ids binary, missing binary, labels binary, vectors binary, codes binary,"
         " alignments binary, rest binary")


def rotate(vectors: np.ndarray) -> np.ndarray:
    """The rows turned by one fixed rotation, in a power of two of dimensions.

    Sign flips and Walsh-Hadamard transforms spread every vector evenly over
    the components without a stored matrix.
    """
    n, dims = vectors.shape
    size = max(8, 1 << (dims - 1).bit_length()) if dims else 8
    turned = np.zeros((n, size))
    turned[:, :dims] = vectors
    signs = np.random.default_rng(size).choice([-1.0, 1.0], (2, size))
    for flip in signs:
        turned *= flip
        half = 1
        while half < size:
            pairs = turned.reshape(n, -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1],
                               pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
            half *= 2
        turned /= np.sqrt(size)
    return turned


def _packed(bits: np.ndarray) -> np.ndarray:
    """Bits of the last axis as whole 64-bit words."""
    packed = np.packbits(bits, axis=-1)
    pad = [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(packed, pad)).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``CODES`` one-bit codes of each row, their alignments, and the norm of the rest.

    A row is close to the sum of its codes' signs times their alignments.
    """
    rest = rotate(vectors)
    codes, alignments = [], []
    for _ in range(CODES):
        signs = np.where(rest > 0, 1.0, -1.0)
        alignment = np.abs(rest).mean(axis=1)
        codes.append(_packed(rest > 0))
        alignments.append(alignment)
        rest = rest - alignment[:, None] * signs
    return np.stack(codes, 1), np.stack(alignments, 1), np.linalg.norm(rest, axis=1)


def estimate(anchors: np.ndarray, codes: np.ndarray, alignments: np.ndarray,
             rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each anchor's score with each coded row, and the most it can be off."""
    turned = rotate(anchors)
    size = turned.shape[1]
    step = np.maximum(np.abs(turned).max(axis=1), 1e-300) / ((1 << PLANES - 1) - 0.5)
    levels = np.clip(np.round(turned / step[:, None]), 1 - (1 << PLANES - 1), (1 << PLANES - 1) - 1)
    lost = np.linalg.norm(turned - levels * step[:, None], axis=1)
    raised = (levels + (1 << PLANES - 1)).astype(np.int64)
    totals = levels.sum(axis=1)
    score = np.zeros((len(anchors), len(codes)))
    planes = [_packed(raised >> plane & 1 == 1) for plane in range(PLANES)]
    for code, alignment in zip(codes.transpose(1, 0, 2), alignments.T):
        held = np.bitwise_count(code).sum(axis=1, dtype=np.int64)
        shared = sum(np.bitwise_count(bits[:, None, word] & code[None, :, word]).astype(np.int64) << plane
                     for plane, bits in enumerate(planes) for word in range(code.shape[1]))
        # Signs are +1 on the code's bits and -1 elsewhere.
        score += (2.0 * (shared - (held << PLANES - 1)) - totals[:, None]) * alignment
    norms = np.linalg.norm(turned, axis=1)
    described = np.sqrt(size) * alignments.sum(axis=1)
    off = lost[:, None] * described + norms[:, None] * rest
    slack = 1e-9 * norms[:, None] * (described + rest) + 0.5
    return score * step[:, None], off + slack


class Block:
    """Rows of equal length, unpacked from a table row."""

    def __init__(self, row: dict, prefix: str = ""):
        held = {name: row[prefix + name] for name in
                ("ids", "missing", "labels", "vectors", "codes", "alignments", "rest")}
        self.ids = np.frombuffer(held["ids"], np.int64)
        self.missing = np.frombuffer(held["missing"], bool)
        self.labels = np.frombuffer(held["labels"], np.int64)
        n = len(self.ids)
        self.vectors = np.frombuffer(held["vectors"], np.int64).reshape(n, row[prefix + "dims"])
        self.codes = np.frombuffer(held["codes"], np.uint64).reshape(n, CODES, -1)
        self.alignments = np.frombuffer(held["alignments"], np.float64).reshape(n, CODES)
        self.rest = np.frombuffer(held["rest"], np.float64)


def _block(ids: pa.Array, labels: pa.Array, vectors: np.ndarray) -> tuple:
    codes, alignments, rest = encode(vectors)
    return (vectors.shape[1], ids.fill_null(0).to_numpy().tobytes(),
            ids.is_null().to_numpy(zero_copy_only=False).tobytes(), labels.to_numpy().tobytes(),
            vectors.astype(np.int64).tobytes(), codes.tobytes(), alignments.tobytes(), rest.tobytes())


def _blocks(rows: DataFrame, most: int | None = None) -> DataFrame:
    """Rows packed into blocks of equal vector length."""
    names = [field.split()[0] for field in BLOCK.split(", ")]
    types = [pa.int32()] + [pa.binary()] * 7

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column(2)).to_numpy()
            for dims in np.unique(lengths).tolist():
                picked = batch.take(pa.array(np.flatnonzero(lengths == dims)))
                size = min(most or BLOCK_VALUES, max(1, BLOCK_VALUES // max(1, dims)))
                for start in range(0, len(picked), size):
                    part = picked.slice(start, size)
                    values = part.column(2).flatten().to_numpy().reshape(len(part), dims)
                    block = _block(part.column(0), part.column(1), values)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v], t) for v, t in zip(block, types)], names=names)

    return rows.mapInArrow(run, BLOCK)


def _comparable(batch: pa.RecordBatch) -> Iterator[dict]:
    """Pairs of blocks whose vectors have equal lengths, one at a time."""
    for i in range(len(batch)):
        row = batch.slice(i, 1).to_pylist()[0]
        if row["dims"] == row["a_dims"]:
            yield row


def _top(score: np.ndarray, ids: np.ndarray, missing: np.ndarray, limit: int) -> np.ndarray:
    """The first ``limit`` places by falling score, then id; rows without an id last."""
    return np.lexsort((ids, missing, -score))[:limit]


def _nearest(anchors: Block, rows: Block, limit: int) -> Iterator[tuple]:
    """Each anchor's first rows of its own label in one block: slot, score and id."""
    about, off = estimate(anchors.vectors, rows.codes, rows.alignments, rows.rest)
    same = anchors.labels[:, None] == rows.labels
    for slot in range(len(anchors.ids)):
        alike = np.flatnonzero(same[slot])
        if len(alike) > limit:
            low = about[slot, alike] - off[slot, alike]
            bar = np.partition(low, -limit)[-limit]
            alike = alike[about[slot, alike] + off[slot, alike] >= bar]
        score = rows.vectors[alike] @ anchors.vectors[slot]
        for i in _top(score, rows.ids[alike], rows.missing[alike], limit):
            at = alike[i]
            yield slot, int(score[i]), None if rows.missing[at] else int(rows.ids[at])


def _between(anchors: Block, wanted: list[list[int]], rows: Block, low: int, high: int,
             limit: int) -> Iterator[tuple]:
    """For each anchor and wanted score, the first rows of another label in one
    block that score from ``low`` to ``high`` percent of it."""
    about, off = estimate(anchors.vectors, rows.codes, rows.alignments, rows.rest)
    other = anchors.labels[:, None] != rows.labels
    for slot, scores in enumerate(wanted):
        if not scores:
            continue
        ranges = [(-(-low * s // 100), high * s // 100) for s in scores]
        least, most = min(r[0] for r in ranges), max(r[1] for r in ranges)
        at = np.flatnonzero(other[slot] & (about[slot] + off[slot] >= least)
                            & (about[slot] - off[slot] <= most))
        score = rows.vectors[at] @ anchors.vectors[slot]
        order = _top(score, rows.ids[at], rows.missing[at], len(at))
        score, at = score[order], at[order]
        for wanted_score, (first, last) in zip(scores, ranges):
            for i in np.flatnonzero((score >= first) & (score <= last))[:limit]:
                yield (slot, wanted_score, int(score[i]),
                       None if rows.missing[at[i]] else int(rows.ids[at[i]]))


def _pairs(anchors: DataFrame, rows: DataFrame) -> DataFrame:
    """Every block of anchors beside every block of rows: few and large rows, which
    Spark deals over all tasks.  An equal length is no join key, since it would
    send all blocks to one task."""
    return rows.crossJoin(anchors.select(
        "anchors", *(F.col(c).alias(f"a_{c}") for c in anchors.columns if c != "anchors")))


def hard_negatives(rows: DataFrame, anchor: Column, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label", scale: int = 256,
                   positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                   folder: str | None = None) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components become ``floor(scale * x)`` and scores are whole-number inner
    products.  For each row where ``anchor`` holds, its positives are the first
    ``positives`` other rows of its label; for each of them the first
    ``negatives`` rows of other labels that score from ``low`` to ``high``
    percent of the positive's score are returned.  First means by falling
    score, then by rising id, without an id last.

    Rows without a label or vector, with a null or non-finite component, or so
    long that a score might pass 64 bits take no part.  Only vectors of equal
    length are compared.  Repeated rows count each time, as anchors too.
    Labels are whole numbers.
    """
    folder = folder or run_folder(rows.sparkSession, "hard_negatives")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"), anchor.alias("is_anchor"))
              .where("label IS NOT NULL AND vector IS NOT NULL").where(finite)
              .withColumn("vector", F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))).cast("double")))
              .where(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x) < LARGEST ** 2))
    blocks = written(_blocks(usable.select("id", "label", "vector")), folder, "rows")
    anchors = written(_blocks(usable.where("is_anchor").select("id", "label", "vector"), ANCHORS)
                      .withColumn("anchors", F.monotonically_increasing_id()), folder, "anchors")

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _comparable(batch):
                found = list(_nearest(Block(row, "a_"), Block(row), positives + 1))
                slots, scores, ids = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["anchors"]] * len(slots), pa.int64()), pa.array(slots, pa.int32()),
                     pa.array(scores, pa.int64()), pa.array(ids, pa.int64())],
                    names=["anchors", "slot", "score", "id"])

    order = [F.desc("score"), F.asc_nulls_last("id")]
    one = Window.partitionBy("anchors", "slot")
    near = (_pairs(anchors, blocks).mapInArrow(nearest, "anchors bigint, slot int, score bigint, id bigint")
            .withColumn("place", F.row_number().over(one.orderBy(*order)))
            .where(F.col("place") <= positives + 1))
    own = written(_own_scores(anchors), folder, "own")
    # An anchor is among its own nearest rows unless others fill the list.  Rows
    # equal in id and score stand for each other, so the first such row goes.
    itself = F.col("id").eqNullSafe(F.col("anchor_id")) & (F.col("score") == F.col("own"))
    chosen = written(
        near.join(own, ["anchors", "slot"])
        .withColumn("self", F.min(F.when(itself, F.col("place"))).over(one))
        .where("self IS NULL OR place <> self")
        .withColumn("place", F.row_number().over(one.orderBy("place")))
        .where(F.col("place") <= positives)
        .select("anchors", "slot", "anchor_id", "place", F.col("id").alias("positive_id"),
                F.col("score").alias("positive_score")), folder, "positives")
    wanted = (chosen.groupBy("anchors").agg(F.collect_set(F.struct("slot", "positive_score")).alias("wanted")))

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _comparable(batch):
                one_block = Block(row, "a_")
                scores: list[list[int]] = [[] for _ in one_block.ids]
                for pair in row["a_wanted"]:
                    scores[pair["slot"]].append(pair["positive_score"])
                found = list(_between(one_block, scores, Block(row), low, high, negatives))
                slots, of, values, ids = zip(*found) if found else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["anchors"]] * len(slots), pa.int64()), pa.array(slots, pa.int32()),
                     pa.array(of, pa.int64()), pa.array(values, pa.int64()), pa.array(ids, pa.int64())],
                    names=["anchors", "slot", "positive_score", "score", "id"])

    far = (_pairs(anchors.join(wanted, "anchors"), blocks)
           .mapInArrow(between, "anchors bigint, slot int, positive_score bigint, score bigint, id bigint")
           .withColumn("rank", F.row_number().over(
               Window.partitionBy("anchors", "slot", "positive_score").orderBy(*order)))
           .where(F.col("rank") <= negatives))
    return (chosen.join(far, ["anchors", "slot", "positive_score"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))


def _own_scores(anchors: DataFrame) -> DataFrame:
    """Each anchor's id and its score with itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["anchors"]] * len(block.ids), pa.int64()),
                     pa.array(np.arange(len(block.ids), dtype=np.int32)),
                     pa.array(block.ids, mask=block.missing),
                     pa.array((block.vectors * block.vectors).sum(axis=1))],
                    names=["anchors", "slot", "anchor_id", "own"])
    return anchors.mapInArrow(run, "anchors bigint, slot int, anchor_id bigint, own bigint")
