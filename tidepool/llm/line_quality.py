"""Line-first cleaning: drop lines that are not prose, then judge what is left.

Each line is tested on its own for navigation, boilerplate and punctuation; the
lines of a wrapped sentence are tested as one.
Failing lines are removed, and a document that loses too much of its text with
them is rejected as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame

from tidepool.llm.texts import map_texts

WINDOW = 8
SYMBOLS = "#*$%&|<>"
ASCII_SPACES = " \t\n\v\f\r"

# Phrases of page furniture; a short line with one of them is not content.
BOILERPLATE = re.compile(
    r"\b(?:cookies?|javascript|lorem ipsum|terms of (?:use|service)|privacy policy"
    r"|all rights reserved|sign (?:in|up)|log ?in|subscribe|newsletter|click here|read more"
    r"|accept (?:all|cookies)|share (?:this|on)|skip to (?:main )?content|powered by|back to top)\b", re.IGNORECASE)
SEPARATOR = re.compile(r"\s(?:[|/>»›•·]|::|->|→)\s")
# Also the full stops and question marks of Hindi, Arabic, Urdu, Greek, Armenian,
# Ethiopic, Khmer, Burmese and Tibetan texts.
SENTENCE_END = re.compile(
    r"""[.!?…:;。！？"""
    "\u0964\u0965\u061f\u061b\u06d4\u037e\u0589\u1362\u1367\u17d4\u104b\u0f0d"
    r"""][\])}"'”’»*_]*(?:\s|$)""")
LONGEST_BOILERPLATE = 25
NARROWEST_COLUMN = 40


def line_fault(line: str) -> str | None:
    """The first rule that a line breaks; None for prose and for blank lines."""
    words = line.split()
    if not words:
        return None
    if 2 * len(SEPARATOR.findall(line)) > len(words) // 2:
        return "navigation"
    if len(words) <= LONGEST_BOILERPLATE and (phrases := set(map(str.lower, BOILERPLATE.findall(line)))):
        # A whole sentence may well use one such phrase.
        if len(phrases) > 1 or len(words) <= 4 or not SENTENCE_END.search(line):
            return "boilerplate"
    marked = sum(line.count(s) for s in SYMBOLS) + line.count("!!")
    if not any(map(str.isalnum, line)) or 4 * marked > len(words):
        return "punctuation"
    if len(words) > 3 and not SENTENCE_END.search(line):
        return "punctuation"
    return None


def joined_lines(lines: list[str]) -> Iterator[list[str]]:
    """The lines in groups; each group is one line or a sentence wrapped over several.

    A line goes on in the next one if it ends no sentence and the next word
    would not have fitted into the column, which is as wide as the longest of
    the lines between two blank ones.
    """
    for blank, block in groupby(lines, lambda line: not line.strip()):
        block = list(block)
        width = max(map(len, block))
        group: list[str] = []
        for line, following in zip(block, [*block[1:], ""]):
            group.append(line)
            if (blank or not following or width < NARROWEST_COLUMN or SENTENCE_END.search(line[-9:])
                    or len(line.rstrip()) + 1 + len(following.split(maxsplit=1)[0]) <= width):
                yield group
                group = []


def repeated_words(words: list[bytes]) -> int:
    """Words inside 8-word windows that occur twice or more, the first included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    if len(numbers) == len(words):
        return 0
    for width in (1, 2, 4):  # number the distinct windows of 2, 4, then 8 words
        pairs = ids[:-width] * (ids.max() + 1) + ids[width:]
        ids = np.unique(pairs, return_inverse=True)[1]
    repeated = np.bincount(ids)[ids] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.flatnonzero(repeated), 1)
    np.add.at(edges, np.flatnonzero(repeated) + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def judge(text: bytes | None, most_lost: float) -> tuple:
    data = text or b""
    words, string = data.split(), data.decode("utf-8", "replace")
    lines = string.split("\n")
    seen: set[str] = set()
    repeats = 0
    for line in lines:
        if line.strip(ASCII_SPACES):
            repeats += line in seen
            seen.add(line)
    n_repeat = repeated_words(words)
    base_failed = len(words) < 20 or 100 * n_repeat > 30 * len(words)
    kept_lines = [line for group in joined_lines(lines) if line_fault(" ".join(group)) is None
                  for line in group]
    length = sum(len(line.strip()) for line in lines)
    lost = 1 - sum(len(line.strip()) for line in kept_lines) / length if length else 0.0
    spaces = sum(string.count(c) for c in ASCII_SPACES)
    return (len(words), len(string) - spaces, sum(string.count(s) for s in SYMBOLS), repeats,
            n_repeat, base_failed, not base_failed and lost <= most_lost,
            len(lines) - len(kept_lines), lost, "\n".join(kept_lines))


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                most_lost: float = 0.5, with_text: bool = True) -> DataFrame:
    """One row of counts and verdicts for every row of ``docs``.

    Columns: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, n_removed_lines, lost_share`` and, with
    ``with_text``, the ``clean_text`` of the remaining lines.  A document is
    kept unless it has under 20 words, over 30 % of its words repeat in 8-word
    windows, or removed lines held over ``most_lost`` of its characters.
    Null, empty and blank texts have counts of 0 and are not kept.
    """
    fields = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint",
              "n_dup_lines": "bigint", "n_repeat_words": "bigint", "base_failed": "boolean",
              "kept": "boolean", "n_removed_lines": "bigint", "lost_share": "double"}
    if with_text:
        return map_texts(docs, id_col, text_col, fields | {"clean_text": "string"},
                         lambda text: [judge(text, most_lost)])
    return map_texts(docs, id_col, text_col, fields, lambda text: [judge(text, most_lost)[:-1]])
