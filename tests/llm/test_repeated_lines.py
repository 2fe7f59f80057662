"""Repeated lines against a plain version, and the index over several changes."""

import random

import numpy as np
import pytest

from tidepool.llm.repeated_lines import BUCKETS, SLOTS, CuckooFilter, LineIndex, drop_repeated_lines

SCHEMA = "doc_id bigint, text string, digest string, change int"
SPACE = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def plain(held: list[tuple], rows: list[tuple]) -> list[tuple]:
    """``rows`` without the lines that other documents of ``held`` keep."""
    holders: dict[str, set] = {}
    for doc, text in held:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    owner = {k: min((d for d in docs if d is not None), default=None)
             for k, docs in holders.items() if len(k) >= 10 and len(docs) > 1}
    result = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if owner.get(key(x), doc) == doc]
        result.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return result


def invented_documents(seed: int) -> list[tuple]:
    """Made-up documents that share lines, with odd ids and texts among them."""
    draw = random.Random(seed)
    lines = [f"a line that is number {i}" for i in range(30)] + [
        "", "short", "  A Line THAT is number 3\t", "ÉTÉ À LA MER", "été à la mer", "ninechars", "ten chars!",
        "\x0bten CHARS!\r", "日本語の行です"]
    rows = [(i, "\n".join(draw.choices(lines, k=draw.randint(1, 12)))) for i in range(60)]
    return rows + [(7, rows[7][1]), (7, rows[8][1]), (None, rows[3][1]), (None, rows[3][1]), (None, None),
                   (61, None), (62, ""), (63, "\n"), (64, rows[1][1] * 2000)]


def order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, *r[1:]))


def table(spark, rows):
    return spark.createDataFrame([(*row, "clashing name", 1) for row in rows], SCHEMA)


@pytest.mark.parametrize("seed", [1, 2])
def test_lines_stay_in_the_first_document_only(spark, tmp_path, seed):
    rows = invented_documents(seed)
    found = drop_repeated_lines(table(spark, rows), str(tmp_path / "index")).collect()
    assert order(map(tuple, found)) == order(plain(rows, rows))


def test_empty_table(spark, tmp_path):
    assert drop_repeated_lines(table(spark, []), str(tmp_path / "index")).collect() == []


def test_changes_can_be_taken_back(spark, tmp_path):
    first, later = invented_documents(3), [(d and d + 100, t) for d, t in invented_documents(4)]
    index = LineIndex(spark, str(tmp_path / "index"))
    index.add(table(spark, first))
    index.add(table(spark, later))
    both = first + later
    assert order(map(tuple, index.clean(table(spark, later)).collect())) == order(plain(both, later))

    # The documents that held the lines first go; their lines return to the others.
    reopened = LineIndex(spark, str(tmp_path / "index"))
    reopened.remove(table(spark, [(i, None) for i in range(40)] + [(999, None)]))
    left = [row for row in both if row[0] is None or row[0] >= 40]
    assert order(map(tuple, reopened.clean(table(spark, left)).collect())) == order(plain(left, left))

    reopened.remove(table(spark, left))
    assert all(row.n_dropped == 0 for row in reopened.clean(table(spark, left)).collect())


def test_filter_counts_additions_and_removals():
    rng = np.random.default_rng(5)
    digests = rng.integers(0, 1 << 63, (int(BUCKETS * SLOTS * 0.7), 2)).astype(np.uint64)
    held = CuckooFilter()
    held.add(digests)
    held.add(digests[:1000])
    assert held.used == len(digests) + 1000
    again = CuckooFilter(held.slots.tobytes(), held.stash.tobytes())
    assert (again.count(digests) >= 1).all() and (again.count(digests[:1000]) >= 2).all()
    others = rng.integers(0, 1 << 63, (100_000, 2)).astype(np.uint64)
    assert (again.count(others) > 0).mean() < 0.001
    again.remove(digests)
    assert (again.count(digests[:1000]) >= 1).all() and again.used == 1000
    again.remove(digests[:1000])
    assert again.used == 0


def test_filter_keeps_what_finds_no_slot():
    held = CuckooFilter()
    same = np.full((20, 2), 77, np.uint64)
    held.add(same)
    assert held.count(same[:1]).tolist() == [20]
    held.remove(same[:15])
    assert held.count(same[:1]).tolist() == [5]
