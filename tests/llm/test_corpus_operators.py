"""Corpus operators against brute force, on small texts with odd rows among them.

All texts are made up for the test, from seeded random words.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from adreg.llm import decontamination, language_id, licences, near_dedup, packing, quality_model, quality_rules, substring_dedup, suffix_dedup, url_filter

SCHEMA = "doc_id long, text string, lang string, found string"  # `found` clashes with a name used inside


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice("abcdefgh") * rng.randint(1, 3) + rng.choice("äxyz") + str(rng.randint(0, 60)) for _ in range(n))
    shared, long = prose(30), prose(4000)
    texts = [None, "", "  \n\t", "one", shared, f"{prose(40)} {shared} {prose(25)}", f"{shared}\n{shared}", long, long[:9000], f"{prose(60)} {long[3000:6000]}"]
    texts += [" ".join(w if rng.random() > 0.03 else "new" for w in _words(long)) for _ in range(4)] + ["same " * 300, prose(200)]
    made = [(i, t, "en", "x") for i, t in enumerate(texts)]
    return [*made, made[5], made[7], (None, shared, None, None), (40, shared, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _result(frame):
    return Counter(tuple(r) for r in frame.collect())


def _order(doc_id):
    return -1 if doc_id is None else doc_id


def test_repeated_word_windows(documents, none, rows):
    first = {}
    for d, t, *_ in rows:
        w = _words(t)
        for i in range(len(w) - 19):
            key = tuple(w[i : i + 20])
            first[key] = min(first.get(key, (99, 0)), (_order(d), i))
    expected = Counter()
    for d, t, *_ in rows:
        w, gone = _words(t), set()
        for i in range(len(w) - 19):
            if first[tuple(w[i : i + 20])] < (_order(d), i):
                gone |= set(range(i, i + 20))
        expected[d, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    assert _result(substring_dedup.remove_repeats(documents)) == expected
    assert substring_dedup.remove_repeats(none).count() == 0


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_byte_strings(documents, none, rows, keep_first):
    places = {}
    for d, t, *_ in rows:
        b = (t or "").encode()
        for i in range(len(b) - 99):
            places.setdefault(b[i : i + 100], set()).add((_order(d), i))
    expected = Counter()
    for d, t, *_ in rows:
        b = (t or "").encode()
        gone = bytearray(len(b))
        for i in range(len(b) - 99):
            at = places[b[i : i + 100]]
            if min(at) < (_order(d), i) if keep_first else len(at) > 1:
                gone[i : i + 100] = b"\1" * 100
        expected[d, len(b), sum(gone), len(re.findall(b"\1+", gone)), bytes(c for c, g in zip(b, gone, strict=True) if not g)] += 1
    assert Counter((*r[:4], bytes(r[4])) for r in suffix_dedup.remove_copies(documents, 100, keep_first).collect()) == expected
    assert suffix_dedup.without_later_copies(none).columns == none.columns


def test_pipeline_cuts_passages_of_more_than_50_words(spark):
    rng = random.Random(3)
    prose = lambda n: " ".join(f"w{rng.randint(0, 9999)}" for _ in range(n))
    passage, short, long_word = prose(51), prose(50), prose(90).replace(" ", "")
    assert len(passage) < 400
    texts = [f"{prose(70)}\n{passage} {prose(5)} {short} {long_word}", f"a  b\n{passage}\n\nc {short} d {long_word} e", passage]
    docs = spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.text for r in corpus_pipeline.repeated_strings(spark, docs, "").collect()}
    assert got[0] == texts[0] and got.keys() == {0, 1}
    assert got[1].startswith("a  b\nc ") and short in got[1] and long_word not in got[1]


def _linked(rows):
    """Groups by comparing all pairs of rows."""
    sets = [(d, frozenset(zip(w, w[1:], strict=False)) if len(w) > 1 else frozenset(w)) for d, w in ((d, _words((t or "").lower())) for d, t, *_ in rows)]
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((d for (d, _), h in zip(sets, group, strict=True) if h == g and d is not None), default=None) for g in group}
    return Counter((d, len(s), smallest[g] if s else d, d == (smallest[g] if s else d)) for (d, s), g in zip(sets, group, strict=True))


def test_near_duplicate_groups(documents, none, rows):
    assert _result(near_dedup.near_duplicates(documents, 2)) == _linked(rows)
    assert near_dedup.near_duplicates(none).count() == 0


def test_variants_of_one_text_that_are_partly_linked(spark):
    rng = random.Random(8)
    texts = [[f"w{i}" for i in range(150)]]
    for i in range(160):  # half are made from the common text, half from one of its variants
        source = texts[0] if i % 2 else rng.choice(texts)
        texts.append([w if rng.random() > rng.choice((0.03, 0.07, 0.1)) else f"n{rng.randint(0, 99)}" for w in source])
    rows = [(i, " ".join(t), None, None) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    expected = _linked(rows)
    assert 5 < sum(n for (*_, kept), n in expected.items() if kept) < 150
    assert _result(near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), 2)) == expected


def test_benchmark_items(spark, documents, none, rows):
    items = [(1, rows[4][1]), (2, " ".join(_words(rows[7][1])[500:520])), (3, "too short"), (4, None), (5, "not in any of the texts at all")]
    grams = lambda t: {tuple(w[i : i + 5]) for w in [_words((t or "").lower())] for i in range(len(w) - 4)}
    expected = Counter((d, i) for d, t, *_ in rows for i, x in items if grams(x) and len(grams(x) & grams(t)) >= 0.8 * len(grams(x)))
    table = spark.createDataFrame(items, "item_id long, text string")
    assert Counter((r.doc_id, r.item_id) for r in decontamination.contained_items(documents, table).collect()) == expected
    assert decontamination.contained_items(none, table).count() == 0


def test_token_pieces_round_trip(documents, none, rows):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.token_pieces(documents, capacity=64).collect()
    by_text = {}
    for p in sorted(pieces, key=lambda p: (_order(p.doc_id), p.start)):
        by_text.setdefault(p.doc_id, {})[p.start] = p.ids
    for d, t, *_ in rows:
        assert [i for s in sorted(by_text[d]) for i in by_text[d][s]] == [*model.encode(t or "", add_special_tokens=False).ids, 1]
    odd = ["a  b\n\n c's \n", "it's x <|endoftext|> y\n", " \t lead", "1,234 !!"]
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    import pyarrow as pa
    ids, bounds = encoder.encode_block(packing.Block(pa.array(odd)))
    assert [ids[a : b - 1].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [model.encode(t, add_special_tokens=False).ids for t in odd]
    assert packing.pack_texts(none).count() == 0


def test_packing_fills_sequences(documents):
    placed = packing.pack_texts(documents).toPandas()
    for _, own in placed.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= packing.CAPACITY
    plan = packing.plan_windows({1000: 5, 700: 3, 348: 9, 24: 2})
    used = Counter()
    for times, chosen in plan:
        used.update({k: n * times for k, n in chosen.items()})
        assert sum(k * n for k, n in chosen.items()) <= packing.CAPACITY
    assert used == {1000: 5, 700: 3, 348: 9, 24: 2}


def test_url_rules(spark):
    urls = [("http://a.Example.NET/en/x?y", "example.net/en/", "allow"), ("http://b.net/", "net/", "block"), ("http://b.net", None, "allow"),
            ("https://notexample.com/de/", None, "allow"), ("http://x.org/a.net/", None, "allow"), (None, None, "allow"), ("no scheme", None, "allow")]
    pages = spark.createDataFrame([(u,) for u, *_ in urls], "url string")
    found = url_filter.filter_urls(pages, url_filter.SITE_RULES)
    assert Counter((r.url, r.rule, r.verdict) for r in found.collect()) == Counter(urls)


def test_language_and_quality_are_learned(spark):
    rng = random.Random(1)
    stems = {"en": ["the", "thing", "other", "with"], "de": ["und", "nicht", "schön", "zeit"]}
    text = lambda k, n=40: " ".join(rng.choice(stems[k]) + rng.choice(["", "s", "en"]) for _ in range(n))
    table = lambda n: spark.createDataFrame([(text(k), k) for k in stems for _ in range(n)] + [(None, None), ("123 !", None)], "text string, lang string")
    model = language_id.train(table(60))
    found = table(20).select("lang", language_id.identify(model, "text")["lang"].alias("got")).collect()
    assert all(r.got == (r.lang or "und") for r in found)
    rated = lambda n: spark.createDataFrame([(text("en") + (" awful" if g == 0 else " ###" if g == 1 else ""), g) for _ in range(n) for g in range(3)], "text string, grade int")
    ordinal = quality_model.train(rated(120))
    got = rated(30).select("grade", quality_model.grade(ordinal, "text")["expected_grade"].alias("e")).collect()
    assert sum(round(r.e) == r.grade for r in got) >= 0.9 * len(got)


def test_rule_ledger(documents, none, rows):
    ledger = quality_rules.rule_ledger(documents).cache()
    assert sorted(r.n_words for r in ledger.collect()) == sorted(len(_words(t)) for _, t, *_ in rows)
    lost = {r.rule: (r.failed, r.failed_only_this) for r in quality_rules.ablations(ledger, quality_rules.BASE_POLICY).collect()}
    bits = Counter(r.failures & 3 for r in ledger.collect())
    assert lost == {"too_few_words": (bits[1] + bits[3], bits[1]), "repeated_phrases": (bits[2] + bits[3], bits[2])}
    assert quality_rules.rule_ledger(none).count() == 0


def test_licences_are_inherited(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"), ("a/b/y.py", "# Licensed under the Apache License, Version 2.0\ncode"),
             ("other/z.py", None), (None, "text")]
    found = licences.scan_licences(spark.createDataFrame(files, "path string, text string"))
    assert {r.path: (r.licence, r.licence_origin) for r in found.collect()} == {
        "a/LICENSE": ("MIT", "notice"), "a/b/c/x.py": ("MIT", "folder"), "a/b/y.py": ("Apache-2.0", "notice"), "other/z.py": (None, None), None: (None, None)}


def test_licence_tags_headers_and_texts(spark):
    bsd = "Copyright (c) 2020, Some Author\nAll rights reserved.\n" + licences.TEXTS["BSD-3-Clause"]
    gpl = """                    GNU GENERAL PUBLIC LICENSE
                       Version 2, June 1991

 Copyright (C) 1989, 1991 Free Software Foundation, Inc.,
 Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.

  The licenses for most software are designed to take away your freedom to share and change it. By contrast, the GNU General
Public License is intended to guarantee your freedom. (Some other software is covered by the GNU Lesser General Public License instead.)"""
    header = lambda n: f"""# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version {n} of the License, or
# (at your option) any later version.\nimport os"""
    code = "\n".join(f"value_{i} = compute(item_{i})" for i in range(400))
    files = {
        "a.py": ("// SPDX-License-Identifier: Apache-2.0\n" + code, "Apache-2.0"), "b.py": ("# SPDX-License-Identifier: MIT", "MIT"),
        "c.py": ("# SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"), "d.py": ("# SPDX-License-Identifier: Zlib", None),
        "bsd/LICENSE": (bsd, "BSD-3-Clause"), "bsd/x.py": ("code", "BSD-3-Clause"), "bsd2/LICENSE": (licences.TEXTS["BSD-2-Clause"], "BSD-2-Clause"),
        "gpl/COPYING": (gpl, "GPL-2.0"), "gpl/x.py": ("code", "GPL-2.0"), "e.py": (header(2), "GPL-2.0"), "f.py": (header(3), "GPL-3.0"),
        "title/LICENSE": ("BSD 3-Clause License", "BSD-3-Clause"), "mpl/LICENSE": ("Mozilla Public License Version 2.0\n====\n1.12. means the GNU General Public License, Version 2.0", "MPL-2.0"),
        "g.md": ("We made this tool in our spare time and it is released under the MIT License, so that everybody can take part in it.", "MIT"),
        "h.c": ("/*\n * " + licences.TEXTS["MIT"].replace("\n", "\n * ") + "*/\n" + code, "MIT"), "i.md": ("You need a driving license and a permission to enter the park.", None),
    }
    for name in ("GPL-2", "GPL-3", "LGPL-3", "Apache-2.0", "MPL-2.0"):  # whole texts, where the system has them
        path = f"/usr/share/common-licenses/{name}"
        if os.path.exists(path):
            with open(path) as text:
                files[f"{name}/LICENSE"] = text.read(), name if name.endswith(".0") else f"{name}.0"
    found = licences.scan_licences(spark.createDataFrame([(p, t) for p, (t, _) in files.items()], "path string, text string"))
    assert {r.path: r.licence for r in found.collect()} == {p: licence for p, (_, licence) in files.items()}
