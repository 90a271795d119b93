"""Operators on documents against brute force, on rows built here: nulls, empty and long texts,
ties, repeated rows, an empty table and extra columns."""

import re
import textwrap
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from reviewlens.llm import decontaminate, licenses, mixing, ngram_join, repeated_text, token_files, toxicity

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, class string, size int"


def text(seed: int, words: int) -> str:
    """Invented prose over a small vocabulary."""
    random = np.random.default_rng(seed)
    return " ".join(f"w{n}" for n in random.zipf(1.3, words) % 5000)


def rows() -> list[tuple]:
    base, passage = text(1, 300), text(99, 60)
    texts = [base, base, base.upper(), base + " extra words here", base.replace("w7 ", "x "), text(2, 300), None, "", " \n\t", "one",
             "one", "one two three", passage, text(3, 80) + " " + passage + " " + text(4, 80), text(5, 50) + "\n" + passage, text(6, 9000),
             "ß 漢字 \x1c \x85 ü!", passage + " " + passage]
    found = [(i, t, "en", ["b", "a", None][i % 3], "x", 1) for i, t in enumerate(texts)]
    return [*found, found[0], (None, text(7, 40), None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def fold(value):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in value or "")


def test_mix_meets_targets_and_repeats(docs, empty):
    found = [r.asDict() for r in mixing.mix_sources(docs).collect()]
    again = sorted(map(str, (r.asDict() for r in mixing.mix_sources(docs).collect())))
    assert len(found) == len(rows()) and sorted(map(str, found)) == again
    sizes = Counter()
    for _, t, _, source, *_ in rows():
        sizes[source] += len(SPACED.findall(t or ""))
    names = sorted(sizes, key=lambda s: (s is None, s))
    weights = dict(zip(names, (5, 2, 1), strict=False))
    targets, open_ = {}, set(names)
    while True:  # share what is left until no source is above three times its size
        left = sum(sizes.values()) - sum(targets.values())
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        capped = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not capped:
            break
        targets |= {s: 3 * sizes[s] for s in capped}
        open_ -= capped
    targets |= share
    for source in names:
        some = [r for r in found if r["source"] == source]
        assert some[0]["target"] == pytest.approx(targets[source])
        assert abs(sum(r["taken"] for r in some) - targets[source]) <= max(r["size"] for r in some)
        assert all(r["taken"] == r["repeats"] * r["size"] and r["repeats"] <= 3 for r in some)
    assert mixing.take_mix(docs).count() == sum(r["repeats"] for r in found)
    assert mixing.mix_sources(empty).count() == 0 and mixing.take_mix(empty).count() == 0


def test_near_duplicates_match_all_pairs(docs, empty):
    table, sets = rows(), []
    for _, t, *_ in table:
        w = SPACED.findall(fold(t))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    parent = list(range(len(table)))
    for a, b in combinations(range(len(table)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = parent[a], parent[b]
            parent = [new if p == old else p for p in parent]
    least = {p: min((table[i][0] for i in range(len(table)) if parent[i] == p and table[i][0] is not None), default=None) for p in parent}
    expected = Counter((row[0], len(s), least[p]) for row, s, p in zip(table, sets, parent, strict=True))
    assert Counter(tuple(r) for r in ngram_join.near_duplicates(docs).collect()) == expected
    assert ngram_join.near_duplicates(empty).count() == 0


def test_search_finds_all_similar_sets_in_large_groups():
    random = np.random.default_rng(3)
    common = random.integers(0, 1 << 60, 120, dtype=np.uint64)
    sets = [np.unique(np.concatenate([random.choice(common, random.integers(60, 120), replace=False),
                                      random.integers(0, 1 << 60, random.integers(1, 40), dtype=np.uint64)])) for _ in range(150)]
    left, right = ngram_join.search(sets)
    expected = {(a, b) for a, b in combinations(range(150), 2)
                if 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b]))}
    assert {tuple(sorted(x)) for x in zip(left.tolist(), right.tolist(), strict=True)} == expected and expected
    kept = ngram_join.possible_partners(np.array([len(s) for s in sets]), [ngram_join.parity_bits(s) for s in sets])
    assert {x for pair in expected for x in pair} <= set(np.flatnonzero(kept).tolist())


@pytest.mark.parametrize("limit", [decontaminate.INDEX_CHARACTERS, 100])
def test_benchmark_passages_are_found_and_removed(spark, docs, empty, monkeypatch, limit):
    monkeypatch.setattr(decontaminate, "INDEX_CHARACTERS", limit)
    items = [(1, text(99, 60)[:150]), (2, "ONE!"), (3, None), (4, ""), (5, text(8, 30)), (1, "ß 漢字")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    word, windows = re.compile(r"[0-9a-z\x80-\U0010ffff]+"), {}
    for item, t in items:
        w = word.findall(fold(t))
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(str(item))
    expected = Counter()
    for doc_id, t, *_ in rows():
        w, hit, found = word.findall(fold(t)), set(), set()
        for i in range(len(w)):
            for size in range(1, 11):
                if i + size <= len(w) and tuple(w[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(w[i:i + size])]
        expected[doc_id, len(w), len(hit), tuple(sorted(found))] += 1
    found = decontaminate.find_passages(docs, benchmark)
    got = Counter((r.doc_id, r.n_words, sum(s.last - s.first + 1 for s in r.spans), tuple(r["items"])) for r in found.collect())
    assert got == expected
    assert decontaminate.remove_documents(found).columns == docs.columns
    assert decontaminate.find_passages(decontaminate.remove_passages(found), benchmark).where("size(spans) > 0").count() == 0
    assert decontaminate.find_passages(empty, benchmark).count() == 0
    assert decontaminate.find_passages(docs, benchmark.limit(0)).where("size(items) > 0").count() == 0


def test_repeated_passages_go_after_their_first_place(docs, empty):
    seen, expected = {}, Counter()
    for doc_id, t, *_ in sorted(set(rows()), key=lambda r: (r[0] is not None, r[0] or 0)):
        w, gone = SPACED.findall(t or ""), set()
        for i in range(len(w) - 19):
            if seen.setdefault(tuple(w[i:i + 20]), (doc_id, i)) != (doc_id, i):
                gone |= set(range(i, i + 20))
        expected[doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += rows().count((doc_id, t, *_))
    assert Counter(tuple(r) for r in repeated_text.cut_repeated(docs).collect()) == expected
    assert repeated_text.cut_repeated(empty).count() == 0


def test_token_files_hold_every_id(docs, empty):
    import os

    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = token_files.tokenize_table(docs).orderBy("start").collect()
    start = 0
    ids = {(r[0], r[1]): tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2] for r in rows()}
    checks = Counter((key[0], len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for key, i in ids.items() for _ in range([(r[0], r[1]) for r in rows()].count(key)))
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == checks
    for r in found:
        assert r.start == start
        start += r.n_tokens
    assert [r.doc_id or -1 for r in found] == sorted(r.doc_id or -1 for r in found) or found[0].doc_id is None
    assert token_files.tokenize_table(empty).count() == 0
    for special in (True, False):  # strings of special tokens, also next to blanks, which cuts would tear off them
        tokenizer.encode_special_tokens = not special
        texts = ["a  <|endoftext|>  b", "<|endoftext|>", "end<|endoftext|>ing, <|endoftex", "plain  text"]
        encoder = token_files.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), special)
        assert [ids.tolist() for ids in encoder.encode(texts)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_pieces_are_encoded_many_at_a_time(monkeypatch):
    import os
    monkeypatch.setattr(token_files, "REMEMBERED_BYTES", 100_000)
    encoder = token_files.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer, given = encoder.tokenizer, []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counted()
    # Made-up texts: words met once, and any mix of white space, marks and letters of several scripts.
    random = np.random.default_rng(5)
    atoms = [*" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\u200b.,'_×éßªЖ中。…😀", *" " * 12, "\n", "it's", " the", "ÉTÉ", "x1", "<|endoftext|>"]
    odd = ["".join(random.choice(atoms, random.integers(0, 40))) for _ in range(3000)]
    new = [" ".join(f"w{i}" for i in range(low, low + 500)) for low in range(0, 5000, 500)]
    for texts in new, odd:
        assert [ids.tolist() for ids in encoder.encode(texts)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert texts is odd or len(given) <= 120
    assert encoder.encode(["", ""])[1].tolist() == [] and encoder.encode([]) == []


def test_many_files_are_read_by_many_tasks(spark):
    from pyspark.sql import functions as F

    from reviewlens.llm.files import one_task_each
    files = spark.createDataFrame([(f"{i}.arrow",) for i in range(40)], "file string").distinct()
    assert one_task_each(files).select(F.spark_partition_id()).distinct().count() > 10


def test_toxicity_learns_from_labels_and_scores_the_rest(spark, empty):
    # Made up for the test: harmless texts, and texts with an invented slur and its endings.
    table = [(i, text(i + 100, 60) + (f" grumbol{'aeiou'[i % 5]}x grumbolit" if i % 4 == 0 else "")) for i in range(800)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(table, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, labels).collect()}
    held = [i for i in range(800) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([(scores[i] >= 0.5) == (i % 4 == 0) for i in held]) > 0.97
    assert scores[900] == scores[901] < 0.5 and len(scores) == len(table)
    assert toxicity.score_documents(docs, labels.limit(0)).where("score > 0").count() == 0
    assert toxicity.score_documents(empty.drop("size"), labels).count() == 0


def test_licence_notices_are_confirmed(spark, empty):
    table = [(1, "Intro\nLicensed under the GPL v2 license.\n"), (2, "Your driving license has version 3"), (3, None), (4, ""),
             (5, "Released under the MIT License.\nLicensed under CC BY-NC 4.0."), (6, text(1, 50) + " permission")]
    found = {r.doc_id: (r.n_paragraphs, r.families) for r in licenses.scan_licenses(spark.createDataFrame(table, "doc_id int, text string")).collect()}
    assert found == {1: (2, ["GPL-2.0"]), 2: (1, []), 3: (0, []), 4: (0, []), 5: (2, ["CC-BY-NC-4.0", "MIT"]), 6: (1, [])}
    assert licenses.scan_licenses(empty).count() == 0


def test_licence_classifier_learns_from_every_line_it_may_judge(spark, monkeypatch):
    # Made-up lines, each with another choice of words that notices have too.
    words = "work version terms software general public under is of the source code file".split()
    lines = ["Her license x " + " x ".join(w for i, w in enumerate(words) if n >> i & 1) for n in range(6000)]
    table = [(i, "\n".join(lines[i::60])) for i in range(60)]
    learned = []

    class Recorded(licenses.LogisticRegression):
        def fit(self, examples):
            learned.append(examples.where("label = 0").count())
            return super().fit(examples)

    monkeypatch.setattr(licenses, "LogisticRegression", Recorded)
    _, weights, _, threshold = licenses.train(spark.createDataFrame(table, "doc_id int, text string"))
    assert "mit license" in weights and 0.5 <= threshold < 1
    assert 4000 < learned[0] < 5000  # a quarter of the lines is kept for the threshold


def test_standard_headers_titles_and_tags_are_found(spark):
    gnu = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as published by\n"
           "# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.\n#\n# More text follows here.")
    mozilla = ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n"
               " * file, You can obtain one at https://mozilla.org/MPL/2.0/. */")
    table = [("Some tool\n\n" + gnu.format("", 3), [(1, "GPL-3.0")]), (gnu.format("", 2), [(0, "GPL-2.0")]), (gnu.format("Lesser ", 3), [(0, "LGPL")]),
             (gnu.format("Affero ", 3), [(0, "AGPL-3.0")]), (gnu.format("", 3).replace("\n# ", " "), [(0, "GPL-3.0")]), (mozilla, [(0, "MPL-2.0")]),
             ("// SPDX-License-Identifier: MIT", [(0, "MIT")]), ("SPDX-License-Identifier: Apache-2.0\ncode", [(0, "Apache-2.0")]),
             ("# SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT", [(0, "GPL-2.0"), (0, "MIT")]),
             ("MIT License\n\nCopyright (c) 2020 the authors", [(0, "MIT")]), ("  Apache License\n  Version 2.0, January 2004", [(0, "Apache-2.0")]),
             ("GNU GENERAL PUBLIC LICENSE", [(0, "GPL")]), ("GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007", [(0, "GPL-3.0")]),
             ("Released under the MIT License.\nReleased under the MIT License.", [(0, "MIT"), (1, "MIT")]),
             ("They read the MIT License\nand then the Apache License to their children.", []), ("Apache License\nVersion 1.1", [])]
    frame = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(table)], "doc_id int, text string")
    found = {r.doc_id: [(n.paragraph, n.family) for n in r.notices] for r in licenses.scan_licenses(frame).collect()}
    assert found == {i: notices for i, (_, notices) in enumerate(table)}


def test_notices_are_found_at_any_width_and_in_short_forms(spark):
    gnu = licenses.GNU_HEADER.format("program", "General Public License", "3")
    isc, eclipse = licenses.NOTICES["ISC"][0], licenses.NOTICES["EPL-2.0"][0]
    table = [(family, "\n".join(textwrap.wrap(notice + ".", width))) for width in (12, 30, 79, 500)
             for family, notice in (("GPL-3.0", gnu), ("ISC", isc), ("EPL-2.0", eclipse))]
    table += [("Apache-2.0", "License: Apache 2.0"), ("GPL-3.0", "This tool is licensed under GPLv3."), ("ISC", "ISC License"),
              ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."), ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
              ("Unlicense", "This is free and unencumbered software released into the public domain."), (None, "Her licence to drive was lost with no permission to appeal.")]
    frame = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(table)], "doc_id int, text string")
    found = {r.doc_id: (table[r.doc_id][1], r.families) for r in licenses.scan_licenses(frame).collect()}
    assert found == {i: (t, [family] if family else []) for i, (family, t) in enumerate(table)}


def test_one_row_of_each_near_duplicate_group_stays(spark):
    a, b, c, d, e = (text(seed, 100) for seed in range(20, 25))
    table = [(1, a, "x"), (2, a, "x"), (2, b, "x"), (None, c, "y"), (None, c, "x"), (None, c + " more", "x"), (3, d, "x"), (3, d, "x"), (4, d, "x"),
             (None, e, "x"), (5, e, "x"), (6, None, "x"), (6, None, "x"), (None, "", "x")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(table, "doc_id long, text string, source string"), "")
    found = Counter(tuple(r) for r in kept.collect())
    unnamed = [r for r in found if r[0] is None and r[1]]
    assert len(unnamed) == 1 and unnamed[0] in {(None, c, "x"), (None, c + " more", "x")} and found.pop(unnamed[0]) == 1
    assert found == Counter([(1, a, "x"), (2, b, "x"), (3, d, "x"), (5, e, "x"), (6, None, "x"), (6, None, "x"), (None, "", "x")])
