"""Licence notices in documents, by Dice coefficient over word bigrams.

A text is split into lines and sentences.  Each run of neighbouring pieces is
compared with the licence templates whose size allows the wanted similarity:
two sets of sizes a and b reach a Dice coefficient of t only if the smaller
has at least t / (2 - t) times the size of the larger.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter, defaultdict

from pyspark.sql import DataFrame

from tidepool.llm.license_templates import all_templates
from tidepool.llm.texts import map_texts

TEMPLATES = all_templates()
_WORD = re.compile(r"\w+")
_PIECE = re.compile(r"[^\n]+?(?:[.!?;:](?=\s)|(?=\n)|\Z)")
# "not licensed under" and the like say that a licence does not hold.
_DENIED = re.compile(r"\b(?:not|never|no longer|\w+n['’]t)\s+(?:\w+\s+){0,3}?"
                     r"(?:licen[sc]ed|released|distributed|available|covered|published)\b", re.IGNORECASE)
Bigrams = frozenset[tuple[str, str]]


def bigrams(text: str) -> Bigrams:
    """Pairs of neighbouring words, in lower case and without punctuation."""
    words = _WORD.findall(text.lower())
    return frozenset(zip(words, words[1:]))


class NoticeFinder:
    def __init__(self, templates: dict[str, list[str]], least: float):
        self.least = least
        self.bound = least / (2 - least)
        distinct = {(name, b) for name, texts in templates.items() for b in map(bigrams, texts) if b}
        self.templates = sorted(((name, len(b), b) for name, b in distinct), key=lambda t: t[:2])
        # Repeated words count, so a run ends soon in any text.
        longest: dict[tuple[str, Bigrams], int] = {}
        for name, texts in templates.items():
            for text in texts:
                key = name, bigrams(text)
                longest[key] = max(longest.get(key, 0), len(_WORD.findall(text)) - 1)
        self.longest = [longest[name, b] / self.bound for name, _, b in self.templates]
        self.holders: dict[tuple[str, str], list[int]] = defaultdict(list)
        for t, (_, _, b) in enumerate(self.templates):
            for pair in b:
                self.holders[pair].append(t)

    def within_reach(self, found: set[tuple[str, str]]) -> set[int]:
        """Templates of which ``found`` holds enough for the least similarity."""
        shared = Counter(t for pair in self.holders.keys() & found for t in self.holders[pair])
        return {t for t, n in shared.items() if n >= self.bound * self.templates[t][1]}

    def best(self, size: int, shared: dict[int, int]) -> tuple[float, float, str] | None:
        """The most similar template, the first by name among equals: how far the
        shared bigrams exceed the least, the similarity and the name."""
        score, t = max(((2 * n / (size + self.templates[t][1]), -t) for t, n in shared.items()),
                       default=(0.0, 0))
        name, n, _ = self.templates[-t]
        return ((score - self.least) * (size + n), score, name) if score >= self.least else None

    def notices(self, text: bytes | None) -> list[tuple]:
        """License, similarity, first and last + 1 code point of each notice."""
        string = (text or b"").decode("utf-8", "replace")
        words = _WORD.findall(string.lower())
        live = self.within_reach(set(zip(words, words[1:])))
        if not live:
            return []
        holders = {pair: kept for t in live for pair in self.templates[t][2]
                   if (kept := [u for u in self.holders[pair] if u in live])}
        largest = max(self.longest[t] for t in live)
        candidates: list[tuple] = []
        pieces = [m.span() for m in _PIECE.finditer(string)]
        held = [_WORD.findall(string[a:b].lower()) for a, b in pieces]
        for i, (start, _) in enumerate(pieces):
            if holders.keys().isdisjoint(zip(held[i], held[i][1:])):
                continue
            found: set[tuple[str, str]] = set()
            shared: dict[int, int] = defaultdict(int)
            length, last = 0, []
            for j in range(i, len(pieces)):
                length += len(held[j])
                if length - 1 > largest:
                    break
                run = last + held[j]
                last = run[-1:]
                for pair in set(zip(run, run[1:])) - found:
                    found.add(pair)
                    for t in holders.get(pair, ()):
                        shared[t] += 1
                if match := self.best(len(found), shared):
                    candidates.append((-match[0], -match[1], start, pieces[j][1], match[2]))
        denied = [m.end() for m in _DENIED.finditer(string)]
        taken: list[tuple] = []
        starts: list[int] = []
        # The notice that explains most text comes first, not a part of it.
        for _, score, start, end, name in sorted(candidates):
            if bisect(denied, start) < bisect(denied, end):
                continue
            at = bisect(starts, start)
            if (at == 0 or taken[at - 1][3] <= start) and (at == len(taken) or end <= starts[at]):
                taken.insert(at, (name, -score, start, end))
                starts.insert(at, start)
        return taken


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: dict[str, list[str]] | None = None, least: float = 0.8) -> DataFrame:
    """``doc_id, license, similarity, start, end`` for every licence notice.

    ``start`` and ``end`` are code points of the text, end exclusive; notices
    of a text do not overlap.  A text may have several rows, and one without
    a notice, an empty or a null text has none, nor has a statement that a
    licence does not hold.  Between equally similar
    templates the first name wins.  Repeated rows are reported each.
    """
    finder = NoticeFinder(templates or TEMPLATES, least)
    return map_texts(docs, id_col, text_col,
                     {"license": "string", "similarity": "double", "start": "bigint", "end": "bigint"},
                     finder.notices)
