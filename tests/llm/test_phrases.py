"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tidepool.llm.phrases import ROWS_AT_ONCE, collocations, phrase_batches

SCHEMA = "lang string, text string, phrase string, rank int"


def plain(rows: list[tuple], min_count: int, top: int, covered: int = 80) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            found.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        n = sum(a for phrase, a in f.items() if len(phrase) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covers = {q[i:i + k] for q, b in candidates.items() for k in range(2, len(q))
                  for i in range(len(q) - k + 1) if 100 * b >= covered * f[q[i:i + k]]}
        scored = []
        for p, a in candidates.items():
            if p not in covers:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i + 1, p.decode(), -a, left, right, n, -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(result)


def invented_texts(seed: int, rows: int) -> list[tuple]:
    """Made-up texts of few words, with set phrases, odd characters and odd rows."""
    draw = random.Random(seed)
    words = [*"abcdefgh", "É", "été", "Zug", " x", "\x01", "日本"]
    phrases = ["red Tape measure", "tic tac toe win", "aa aa aa aa aa", "b c", "on the other hand"]

    def text() -> str:
        return "".join(draw.choice(phrases if draw.random() < 0.2 else words)
                       + draw.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", "\r"]) for _ in range(60))

    return [(draw.choice(["en", "en", "en", "fr", None, "und"]), text()) for _ in range(rows)] + [
        ("en", None), (None, None), ("de", ""), ("de", "one"), ("it", " \t\n"), ("en", "tic tac toe win " * 500)]


@pytest.mark.parametrize("seed, min_count, top", [(1, 5, 10), (2, 3, 40), (3, 2, 5), (4, 2, 100_000)])
def test_equals_a_plain_count(spark, seed, min_count, top):
    rows = invented_texts(seed, 150)
    docs = spark.createDataFrame([(*row, "clashing name", 1) for row in rows], SCHEMA)
    found = collocations(docs, min_count=min_count, top=top).collect()
    assert sorted(map(tuple, found)) == plain(rows, min_count, top)


def test_without_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations(spark.createDataFrame([("en", "one word", "", 1)], SCHEMA)).collect() == []


def test_many_phrases_come_in_small_batches():
    words = [b"w%d" % i for i in range(ROWS_AT_ONCE + 10)]
    batches = list(phrase_batches("en", [b" ".join(words), b"W1 w2"], lambda lang, found: [
        (1, np.arange(len(found[0]))), (2, np.flatnonzero(found[1][:-1] == found[1][1:]))]))
    assert max(b.num_rows for b in batches) <= ROWS_AT_ONCE
    counts = {row["phrase"]: row["n"] for b in batches for row in b.to_pylist()}
    pairs = [b" ".join(pair) for pair in zip(words, words[1:])]
    assert counts == dict.fromkeys(words + pairs, 1) | {b"w1": 2, b"w2": 2, b"w1 w2": 2}
