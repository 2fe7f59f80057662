"""Mined negatives against scores of all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm.hard_negatives import encode, estimate, hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, ids string, score int"


def plain(rows: list[tuple], every: int) -> list[tuple]:
    usable = [(i, label, np.floor(np.array(v, np.float32).astype(float) * 256)) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    usable = [(i, label, [int(x) for x in v]) for i, label, v in usable if (v * v).sum() < 2.0 ** 62]
    result = []
    for place, (anchor, label, vector) in enumerate(usable):
        if anchor is None or anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i is None, i or 0, other == label)
                        for at, (i, other, v) in enumerate(usable) if at != place and len(v) == len(vector))
        for p, none, i, alike in [s for s in scored if s[3]][:5]:
            hard = [s for s in scored if not s[3] and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            result += [(anchor, None if none else i, rank + 1, None if s[1] else s[2], -p, -s[0])
                       for rank, s in enumerate(hard)]
    return result


def order(rows):
    return sorted(map(tuple, rows), key=str)


def found(spark, rows, every):
    table = spark.createDataFrame([(*row, "clashing name", 1) for row in rows], SCHEMA)
    return hard_negatives(table, F.col("vec_id") % every == 0).collect()


@pytest.mark.parametrize("dims", [1, 5, 64, 100])
def test_equals_scores_of_all_rows(spark, dims):
    rng = np.random.default_rng(dims)
    vectors = (rng.normal(size=(400, dims)) + rng.normal(size=(4, dims)).repeat(100, 0)).astype(np.float32)
    rows = [(i, v.tolist(), int(rng.integers(3))) for i, v in enumerate(vectors)]
    assert order(found(spark, rows, 20)) == order(plain(rows, 20))


def test_odd_rows(spark):
    rng = np.random.default_rng(9)
    near = [(i, (rng.integers(1, 4, 6) / 4).tolist(), i % 3) for i in range(60)]
    odd = [(0, None, 1), (1, near[1][1], None), (2, [None] * 6, 1), (3, [float("nan")] * 6, 1),
           (4, [float("inf")] * 6, 1), (5, [3e38] * 6, 1), (10, [], 1), (20, [], 2), (21, [], 1),
           (30, [0.5, 0.5], 1), (31, [0.5, 0.5], 1), (32, [0.5, 0.5], 2), (None, near[0][1], 0), (None, near[0][1], 1)]
    rows = near + odd + near[:20]  # repeated rows, also of anchors
    assert order(found(spark, rows, 10)) == order(plain(rows, 10))
    assert found(spark, [], 10) == []


def test_estimates_hold_the_score():
    rng = np.random.default_rng(3)
    anchors, rows = rng.integers(-200, 200, (20, 48)), rng.integers(-200, 200, (300, 48))
    rows[:20] = anchors
    about, off = estimate(anchors, *encode(rows))
    exact = anchors @ rows.T
    assert (np.abs(exact - about) <= off).all()
    norms = np.linalg.norm(anchors, axis=1)[:, None] * np.linalg.norm(rows, axis=1)
    assert (off / norms).mean() < 0.25  # narrow enough to tell rows apart
