"""Near-duplicates, benchmark overlaps, languages and line quality against
brute-force versions, on small rows made up here."""

from __future__ import annotations

import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidepool.llm.components import smallest_reachable
from tidepool.llm.decontamination import MASKS, benchmark_overlaps, word_hashes
from tidepool.llm.language import BUCKETS, LanguageModel, codewords, identify_languages, train_languages
from tidepool.llm.license_templates import BSD_2_TEXT, BSD_3_TEXT, ISC_TEXT, UNLICENSE_TEXT
from tidepool.llm.licenses import TEMPLATES, NoticeFinder, find_licenses
from tidepool.llm.line_quality import clean_lines
from tidepool.llm.near_duplicates import near_duplicates, near_pairs, signed
from tidepool.session import run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, fingerprint string, item_id string"
ODD_TEXTS = [None, "", " \n\t ", "One", "İstanbul ÉCOLE école", "a b c", "x " * 3000, "😀 😀"]


def rows_of(texts):
    """A table with extra columns named like the operators' own."""
    return [(i, t, "extra", "extra") for i, t in enumerate(texts)]


def made_up_texts(n, words=120, seed=1):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(400)]
    return [" ".join(rng.choices(vocabulary, k=words)) for _ in range(n)]


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    texts = made_up_texts(12)
    rng = random.Random(2)
    for base in texts[:6]:
        for _ in range(12):
            words = base.split()
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += texts[:5] + ODD_TEXTS
    rng.shuffle(texts)
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = [fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == ["%016x" % p for p in prints]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    assert [got[i].component_id for i in range(len(texts))] == group
    assert len(set(group)) < len(set(prints))  # some links join different fingerprints


@pytest.mark.parametrize("most", [1, 2, 3])
def test_near_pairs_lose_none(spark, most):
    rng = random.Random(most)
    values = {rng.getrandbits(64) for _ in range(40)}
    for v in list(values):
        for flips in range(1, 5):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), flips)))
    numbered = list(enumerate(sorted(values)))
    nodes = spark.createDataFrame([(i, signed(v)) for i, v in numbered], "node bigint, fingerprint bigint")
    got = {tuple(sorted(r)) for r in near_pairs(nodes, most).collect()}
    assert got == {(i, j) for i, a in numbered for j, b in numbered
                   if i < j and (a ^ b).bit_count() <= most}


def test_components_of_a_long_chain(spark):
    order = random.Random(3).sample(range(200), 200)
    links = spark.createDataFrame([*zip(order, order[1:]), (500, 501)], "a bigint, b bigint")
    labels = {r.node: r.label for r in smallest_reachable(links, run_folder(spark, "chain")).collect()}
    assert labels == {n: 0 for n in range(200)} | {500: 500, 501: 500}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame(rows_of(made_up_texts(3)), SCHEMA)
    assert near_duplicates(none).count() == 0
    assert benchmark_overlaps(none, some).count() == benchmark_overlaps(some, none).count() == 0
    assert clean_lines(none).count() == find_licenses(none).count() == 0
    model = train_languages(none.withColumn("lang", F.lit("en")))
    assert [r.lang_pred for r in identify_languages(some, model).collect()] == ["und"] * 3


def test_null_ids_and_repeated_rows(spark):
    texts = made_up_texts(2)
    docs = spark.createDataFrame(
        [(None, texts[0]), (None, texts[0]), (4, texts[0]), (4, texts[0]), (None, texts[1])],
        "doc_id bigint, text string")
    got = Counter((r.doc_id, r.component_id) for r in near_duplicates(docs).collect())
    assert got == {(None, 4): 2, (4, 4): 2, (None, None): 1}


def test_rows_without_an_id_link_others(spark, monkeypatch):
    # The texts are the fingerprints' bits, so that distances are known.
    monkeypatch.setattr("tidepool.llm.near_duplicates.simhash", lambda text, _: int(text, 2))
    docs = spark.createDataFrame(
        [(7, "0"), (None, "11"), (5, "1111"), (None, "1" * 20), (None, "1" * 21), (8, "1" * 40), (8, "1" * 60)],
        "doc_id bigint, text string")
    got = sorted((int(r.fingerprint, 16).bit_count(), r.component_id) for r in near_duplicates(docs).collect())
    assert got == [(0, 5), (2, 5), (4, 5), (20, None), (21, None), (40, 8), (60, 8)]


def test_overlaps_tolerate_replaced_words(spark):
    items = made_up_texts(5, words=30, seed=9)
    fill = made_up_texts(8, words=60, seed=10)
    replaced = items[1].split()
    for i in (4, 11, 18, 25):
        replaced[i] = "other"
    scattered = items[2].split()
    scattered[::2] = ["other"] * 15
    texts = [fill[0] + " " + items[0].upper() + "! " + fill[1], fill[2] + "\n" + " ".join(replaced),
             " ".join(scattered), fill[3], fill[4] + " " + " ".join(items[3].split()[:9]) + " " + fill[5],
             items[4] + " " + fill[6] + " " + items[0], *ODD_TEXTS]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "too short to tell")],
                                      "item_id int, text string")
    found = benchmark_overlaps(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (5, 4), (5, 0)}
    place = {(r.doc_id, r.item_id): (r.equal_words, r.doc_start, r.doc_end) for r in found}
    assert place[0, 0] == (30, 60, 90) and place[1, 1] == (26, 60, 90) and place[5, 0] == (30, 90, 120)


def test_every_allowed_pattern_leaves_a_seed():
    """The fewest replaced words that leave no mask intact, for each length of a
    stretch: all patterns at once, kept by their last nine words."""
    recent = np.arange(1 << 9)  # a set bit is a replaced word, the lowest the latest
    masks = [(m[-1], sum(1 << (m[-1] - o) for o in m)) for m in MASKS]
    fewest = np.where(recent == 0, 0, np.inf)
    for length in range(1, 400):
        after = np.full(1 << 9, np.inf)
        for replaced in (0, 1):
            np.minimum.at(after, (recent << 1 | replaced) & 511, fewest + replaced)
        for last, bits in masks:
            if length > last:
                after[recent & bits == 0] = np.inf
        fewest = after
        assert length < 8 or fewest.min() > length // 5, length


def test_short_items_and_replaced_words(spark):
    words = made_up_texts(1, words=16, seed=11)[0].split()
    items = ["Who wrote it?", "one", " ".join(words[:8]), " ".join(words)]
    fill = made_up_texts(2, words=30, seed=12)
    changed = [[w if i != p else "other" for i, w in enumerate(words[:8])] for p in range(8)]
    changed.append([w if i not in (0, 6, 7) else "other" for i, w in enumerate(words)])
    texts = [f"{fill[0]} who wrote it {fill[1]} Who wrote it", "who wrote that", "One!",
             *(f"{fill[0]} {' '.join(c)} {fill[1]}" for c in changed)]
    found = benchmark_overlaps(spark.createDataFrame(rows_of(texts), SCHEMA),
                               spark.createDataFrame([*enumerate(items)], "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (2, 1), *((3 + p, 2) for p in range(8)), (11, 3)}
    assert next((r.equal_words, r.doc_start, r.doc_end) for r in found if r.doc_id == 0) == (3, 63, 66)


def test_codewords_correct_errors():
    for n in (2, 3, 4, 5, 7, 8, 9, 16, 30):
        code = codewords(n)
        columns = {tuple(c * c[0]) for c in code.T}  # a split and its reverse are one
        assert len(code) == n and len(columns) == code.shape[1]
        assert (np.abs(code.sum(axis=0)) < n).all()
        distances = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
        assert min(distances) >= (3 if n >= 4 else n - 1)


@pytest.mark.parametrize("n", [4, 5, 9])
def test_one_wrong_classifier_is_overruled(n):
    rng = np.random.default_rng(n)
    model = LanguageModel([f"l{i}" for i in range(n)], rng.integers(0, 50, (n, BUCKETS)) ** 2)
    for language, word in zip(model.languages, model.code):
        assert model.decode(word)[0] == language
        for bit in range(len(word)):
            assert model.decode(np.where(np.arange(len(word)) == bit, -9 * word, word))[0] == language


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    test = F.pmod("doc_id", F.lit(4)) == 0
    model = train_languages(docs.where(~test))
    found = identify_languages(docs.where(test), model).join(docs, "doc_id")
    right = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    odd = identify_languages(spark.createDataFrame(rows_of(ODD_TEXTS + ["123 $$"]), SCHEMA), model)
    for r in odd.collect():
        assert (r.lang_pred == "und") == (r.doc_id in (0, 1, 2, 7, 8)) and 0 <= r.score <= 1


def counts_of(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_line_quality_counts(spark):
    rng = random.Random(5)
    texts = ODD_TEXTS + ["a b c d e f g h " * 2, "same\nsame\n\n\n#$ same\r\nsame"]
    texts += ["\n".join(rng.choices(["a b a b a b a b", "c < d", "", "e", " "], k=9)) for _ in range(60)]
    got = {r.doc_id: r for r in clean_lines(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        expected = counts_of(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r.base_failed and r.kept)


def test_lines_that_are_not_prose_go(spark):
    prose = "The river rose in the night. By noon the lower fields stood under water.\nNobody was hurt."
    menu = "Home | News | Sport | Weather | Video\nWe use cookies. Accept all?\n*** $$$ ### !!\n"
    texts = [prose, menu + prose + "\n" + prose.upper(), "\n".join(f"Page {i} | Part {i} | Go to {i}" for i in range(12)) + "\nNobody was hurt."]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    got = {r.doc_id: r for r in clean_lines(docs, most_lost=0.5).collect()}
    assert got[0].clean_text == prose and got[0].lost_share == 0 and got[0].base_failed  # under 20 words
    assert got[1].kept and got[1].clean_text == prose + "\n" + prose.upper() and got[1].n_removed_lines == 3
    assert not got[2].kept and not got[2].base_failed


def test_wrapped_and_foreign_prose_stays(spark):
    prose = ("The mill stood at the bend of the river for two hundred years, and nobody in the village "
             "could say who had built it. You can read more about the river in the second chapter. In spring "
             "the water reached the lowest window, so that the miller moved his sacks to the upper floor.")
    hindi = "\n".join(["नदी रात में बढ़ गई और खेत पानी में डूब गए।"] * 2 + ["अगले दिन गाँव के लोग वापस अपने घर आए।"])
    arabic = "هل وصل الماء إلى الحقول في تلك الليلة من الربيع؟"
    menu = "Latest news from our town\nSport results of the week\nWeather for the coming days and nights in town\nContact"
    texts = [prose, *(textwrap.fill(prose, width) for width in (45, 60, 80)), hindi, arabic, menu,
             textwrap.fill(prose, 60) + "\n\nSubscribe to our newsletter", "Read more."]
    got = {r.doc_id: r for r in clean_lines(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    assert all(got[i].clean_text == texts[i] for i in range(6)) and all(got[i].kept for i in range(4))
    assert got[6].clean_text == got[8].clean_text == ""
    assert got[7].clean_text == texts[2] + "\n" and got[7].kept


def test_relatives_of_a_license_are_told_apart():
    gnu = ("This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {}General "
           "Public License as published by\nthe Free Software Foundation{} either version {} of the License, or\n"
           "(at your option) any later version.\n")
    cc = "This work is licensed under the Creative Commons Attribution-{} 4.0 International License.\n"
    texts = {gnu.format(";", "", ";", 2): "GPL-2.0", gnu.format(":", "", ", ", 3): "GPL-3.0",
             gnu.format(":", "Affero ", ", ", 3): "AGPL-3.0", cc.format("ShareAlike"): "CC-BY-SA-4.0",
             cc.format("NonCommercial"): "CC-BY-NC-4.0", "Distributed under the MIT License.": "MIT",
             BSD_2_TEXT: "BSD-2-Clause", BSD_3_TEXT.replace("copyright holder", "University"): "BSD-3-Clause",
             ISC_TEXT: "ISC", UNLICENSE_TEXT: "Unlicense", "Licensed under the GNU General Public License.": "GPL"}
    finder = NoticeFinder(TEMPLATES, 0.8)
    for text, name in texts.items():
        assert [n[0] for n in finder.notices(f"Some words.\n{text}\nThe end.".encode())] == [name], text


def test_license_notices(spark):
    texts = ["Some text. Licensed under the Apache License, Version 2.0. More text follows here.",
             "# Released under the\n# MIT License.\nprint()", "The license of this driver was taken away in May.",
             "é" * 5 + "\nThis work is licensed under the GNU General Public License, version 2.\nend", *ODD_TEXTS]
    found = find_licenses(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()
    assert {(r.doc_id, r.license) for r in found} == {(0, "Apache-2.0"), (1, "MIT"), (3, "GPL-2.0")}
    for r in found:
        assert r.similarity >= 0.8 and "icense" in texts[r.doc_id][r.start:r.end]
    assert next(r for r in found if r.doc_id == 3).start == 6
    repeated = spark.createDataFrame([(1, "Released under the MIT License.\n" * 20_000)], "doc_id bigint, text string")
    assert find_licenses(repeated).count() == 20_000


@pytest.mark.parametrize("text, name", [
    ("# SPDX-License-Identifier: Apache-2.0", "Apache-2.0"), ("// SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
    ("This project is licensed under the MIT License - see the LICENSE file for details.", "MIT"),
    ("This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details", "MIT"),
    ("The code is licensed under the MIT license.", "MIT"),
    ("This is an open access article distributed under the terms of the Creative Commons Attribution License "
     "(CC BY 4.0), which permits unrestricted use, distribution, and reproduction in any medium, provided the "
     "original work is properly cited.", "CC-BY-4.0"),
    ("To the extent possible under law, Ann Marlow has waived all copyright and related or neighboring rights to "
     "this work.", "CC0-1.0"),
    ("This project is not licensed under the MIT License.", None), ("It is not\nreleased under the MIT License.", None),
    ("We did not move. Licensed under the MIT License.", "MIT")])
def test_common_notices(text, name):
    found = NoticeFinder(TEMPLATES, 0.8).notices(f"import os\n{text}\n\nThe end of it.".encode())
    assert [n[0] for n in found] == [name] * (name is not None)


def test_word_hashes_tell_words_apart():
    text = "ab ba aab abb a_b Ünï-cödé ½ x² 日本, İi \x00 AB ab"
    words = re.findall(r"\w+", text.lower())
    hashes = word_hashes(text.encode()).tolist()
    assert len(hashes) == len(words) and len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
    assert not len(word_hashes(None)) and not len(word_hashes(b" -- "))
