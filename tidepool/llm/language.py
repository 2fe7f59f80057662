"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One n-gram classifier per bit predicts
it from the whole text; the codeword with the lowest weighted loss against
those predictions wins, so single wrong bits are corrected, and a close second
marks the text as ambiguous.  The classifiers' statistics are n-gram counts
per language over all labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.texts import map_texts

BUCKETS = 1 << 13
MOST_WITH_ALL_SPLITS = 7
CHARS_AT_ONCE = 1 << 20
UNDETERMINED = "und"
_letters: list[np.ndarray] = []


def is_letter() -> np.ndarray:
    """Whether each code point is a letter; made once per process."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def ngram_counts(text: bytes | None) -> np.ndarray:
    """Counts of the text's 1- to 3-letter sequences by hash bucket.

    Letters are in lower case; anything between words counts as one space.
    A text without letters has only zeros.
    """
    counts = np.zeros(BUCKETS, np.int64)
    string = (text or b"").decode("utf-8", "replace")
    for start in range(0, len(string), CHARS_AT_ONCE):
        codes = np.frombuffer(string[start:start + CHARS_AT_ONCE].lower().encode("utf-32-le"), "<u4")
        letter = is_letter()[codes]
        if not letter.any():
            continue
        codes = np.where(letter, codes, 0)[letter | np.append(True, letter[:-1])].astype(np.uint64)
        codes = np.concatenate([[0], codes, [0]]).astype(np.uint64)
        key = np.zeros(len(codes), np.uint64)
        for n in (1, 2, 3):
            key = (key[:len(codes) - n + 1] * np.uint64(0x100000001B3) + codes[n - 1:] + np.uint64(n))
            buckets = (key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 13)
            counts += np.bincount(buckets.astype(np.int64), minlength=BUCKETS)
    return counts


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language, any two differing in half the bits
    or more.

    Every column splits the languages in its own way.  Up to
    ``MOST_WITH_ALL_SPLITS`` languages have a column for every possible split;
    more have the columns of a Hadamard matrix.  From four languages on, one
    wrong bit leaves the right codeword the nearest.
    """
    if languages <= MOST_WITH_ALL_SPLITS:
        splits = np.arange(1, max(2, 1 << (languages - 1)))
        return 2 * (splits >> np.arange(languages)[:, None] & 1) - 1
    size = 1 << (languages - 1).bit_length()
    rows, columns = np.indices((languages, size))
    return (1 - 2 * (np.bitwise_count(rows & columns) % 2).astype(int))[:, 1:]


class LanguageModel:
    """One linear n-gram classifier per codeword bit."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        """``counts``: a row of n-gram counts for each language."""
        self.languages = languages
        if not languages:
            return
        self.code = codewords(len(languages))
        shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
        self.weights = np.stack([
            np.log(shares[bit > 0].mean(axis=0) / shares[bit < 0].mean(axis=0))
            if (bit < 0).any() else np.ones(BUCKETS) for bit in self.code.T], axis=1)
        # How far each classifier separates its languages sets its scale and say.
        typical = np.abs(shares @ self.weights)
        self.scale = typical.mean(axis=0)
        # No classifier outweighs two others, so that they can overrule it.
        trust = typical.min(axis=0)
        trust = np.maximum(trust, trust.max() / 2)
        self.trust = trust / trust.sum()

    def decode(self, outputs: np.ndarray) -> tuple[str, float]:
        """The language whose codeword has the least loss against the classifiers'
        outputs, the first by name in a tie, and how clearly it wins."""
        losses = np.exp(-self.code * np.clip(outputs, -1, 1)) @ self.trust
        best, second = np.argsort(losses, kind="stable")[:2]
        return self.languages[best], float(1 - losses[best] / losses[second])

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The language and how clearly its codeword wins, from 0 (tie) to 1."""
        counts = ngram_counts(text)
        if not self.languages or not counts.any():
            return UNDETERMINED, 0.0
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        used = np.flatnonzero(counts)
        outputs = counts[used] @ self.weights[used] / counts.sum() / self.scale
        return self.decode(outputs)


def train_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count n-grams per language over all rows with a text and a language.

    The driver receives the sums only: at most ``BUCKETS`` numbers for each
    language.  A model without any labelled row finds every text undetermined.
    """
    labelled = docs.select(F.col(lang_col).cast("string").alias("lang"),
                           F.col(text_col).cast("binary").alias("text")).dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                lang = lang.as_py()
                sums[lang] = sums.get(lang, 0) + ngram_counts(text.as_py())
        for lang, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])],
                names=["lang", "bucket", "n"])

    sums = (labelled.mapInArrow(count, "lang string, bucket bigint, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(sums["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, sums["lang"].to_numpy(str)) if languages else [],
           sums["bucket"].to_numpy(int)] = sums["n"]
    return LanguageModel(languages, counts)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text", ambiguous_below: float = 0.1) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` for every row of ``docs``.

    ``lang_pred`` is one of the model's languages, or ``und`` with score 0 for
    a text that is null or has no letter.  ``ambiguous`` marks texts with
    letters whose two best codewords nearly tie; between equal ones the first
    language by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(text: bytes | None) -> list[tuple]:
        lang, score = shared.value.predict(text)
        return [(lang, score, lang != UNDETERMINED and score < ambiguous_below)]

    return map_texts(docs, id_col, text_col,
                     {"lang_pred": "string", "score": "double", "ambiguous": "boolean"}, predict)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by the checksum of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
