"""Similar fingerprints, aligned tokenizers and hard negatives against brute force.

All texts and vectors are made up for the test.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from adreg.llm import alignment, hard_negatives, repeats, simhash, substring_dedup, suffix_dedup
from adreg.llm.tables import sampled
from adreg.llm.text import Block

TEXTS = "doc_id long, text string, fingerprint string"  # `fingerprint` clashes with a result


def _prose(rng, n):
    return " ".join(rng.choice(["Water", "stone", "été", "light", "Über", "12", "fox,"]) + rng.choice(["", "s", "-x"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    long = _prose(rng, 3000)
    made = [None, "", " \n\t ", "one", "One", "two words", long, long.upper(), long + " end", long[:9000], _prose(rng, 40), _prose(rng, 12)]
    made += [long.replace("fox", f"cat{i}", i) for i in range(1, 30)]
    rows = [(i, t, "x") for i, t in enumerate(made)]
    return [*rows, rows[6], (None, long, None), (3, "other text of one id", "x")]


def _fingerprint(text):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(words)
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_similar_fingerprints(spark, texts):
    prints = [_fingerprint(t) for _, t, _ in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min(d for (d, _, _), h in zip(texts, group, strict=True) if h == g and d is not None) for g in group}
    expected = Counter((d, f"{p:016x}", smallest[g]) for (d, _, _), p, g in zip(texts, prints, group, strict=True))
    frame = spark.createDataFrame(texts, TEXTS).repartition(3)
    assert Counter(map(tuple, simhash.similar_documents(frame).collect())) == expected
    assert simhash.similar_documents(frame.limit(0)).count() == 0


def test_tree_finds_all_close_pairs():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 300, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (3, 6000), dtype=np.uint64)
    crowd = centres[0] ^ rng.integers(0, 2**11, 1500, dtype=np.uint64)  # many within a few bits of each other
    prints = np.unique(np.concatenate([centres[rng.integers(0, 300, 6000)] ^ flips[0] ^ flips[1] ^ flips[2], centres, crowd]))
    left, right = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2, 1))
    expected = set(zip(left.tolist(), right.tolist(), strict=True))
    assert {(min(p), max(p)) for p in zip(*(x.tolist() for x in simhash.near_pairs(prints, 2)), strict=True)} == expected

    tree = simhash.plan_shards(prints[::3], 12, 2)
    at, shards = simhash.route(tree, prints, 2)
    held = defaultdict(set)
    for row, shard in zip(at.tolist(), shards.tolist(), strict=True):
        held[row].add(shard)
    assert len(set(shards.tolist())) > 4 and len(held) == len(prints)
    assert all(held[a] & held[b] for a, b in expected)


def _aligned(rows):
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    documents, counts = [], Counter()
    for doc_id, text in rows:
        groups, sides = [], []
        if text:
            ids = left.encode(f" {text}", add_special_tokens=False).ids, right.encode(text)
            data = ([bytes(byte_of[c] for c in left.id_to_token(i)) for i in ids[0]],
                    [bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]])
            if all(b"".join(x) == f" {text}".encode() for x in data):
                sides = [dict(zip(np.cumsum([len(t) for t in x]).tolist(), range(1, len(x) + 1), strict=True)) for x in data]
        if sides:
            cuts = [(0, 0), *((sides[0][e], sides[1][e]) for e in sorted(sides[0].keys() & sides[1].keys()))]
            groups = [(ids[0][a:c], ids[1][b:d]) for (a, b), (c, d) in zip(cuts, cuts[1:], strict=False)]
        links = Counter((a, b) for x, y in groups for a in x for b in y)
        counts.update(links.keys())
        documents.append((doc_id, groups, links))
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    for doc_id, groups, links in documents:
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(links.values()),
               sum(n for k, n in links.items() if counts[k] == highest[k[0]]), sum(n * counts[k] for k, n in links.items()),
               hashlib.sha256(text.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("frequent", [alignment.FREQUENT_PAIRS, 7, 0])
def test_aligned_tokenizers(spark, texts, frequent):
    odd = ["\n\n a  b", "<|endoftext|> x<|endoftext|>", "a ▁ b", "ﬁ Ⅷ 日本語 　 é́ x", "trail  ", "\x00 a\tb", "<0x41>   A", "aaaa" * 300, "aA" * 99]
    rows = [(d, t) for d, t, _ in texts[:14]] + list(enumerate(odd, 100)) + [(100, odd[0])] * 2
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_a string").repartition(3)
    assert Counter(map(tuple, alignment.align_documents(frame, frequent=frequent).collect())) == Counter(_aligned(rows))
    assert alignment.align_documents(frame.limit(0), frequent=frequent).count() == 0


def test_hard_negatives(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 24))
    rows = [(i, int(rng.integers(0, 4)), (centres[rng.integers(0, 6)] + rng.normal(size=24) * 0.7).tolist()) for i in range(900)]
    rows += [(1000 + i, i % 4, rows[i % 7][2]) for i in range(60)]  # ties
    nan, none = [float("nan")] * 24, [None, *[1.0] * 23]
    odd = [(2000, 1, None), (2001, None, rows[0][2]), (2002, 1, nan), (2003, 1, none), (None, 1, rows[0][2]), (2004, 1, []), (2005, 1, [1.0, 2.0]), (2006, 9, [float("inf")] * 24)]
    large = [(3000 + i, i % 2, (np.array(rows[i][2]) * 1e4).tolist()) for i in range(5)]  # sums beyond single precision
    frame = spark.createDataFrame([(*r, "x") for r in [*rows, *odd, *large]], "vec_id long, label int, embedding array<double>, score string").repartition(5)

    ids, labels = (np.array([r[k] for r in [*rows, *large]]) for k in (0, 1))
    values = np.floor(256 * np.array([r[2] for r in [*rows, *large]])).astype(np.int64)
    expected = Counter()
    for a in np.flatnonzero(ids % 20 == 0):
        scores = values @ values[a]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
            fits = [j for j in order if labels[j] != labels[a] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            expected.update((int(ids[a]), int(ids[p]), rank, int(ids[j]), int(scores[p]), int(scores[j])) for rank, j in enumerate(fits[:5], 1))
    for chunk, block in ((50_000, 65_536), (20, 100)):
        monkeypatch.setattr(hard_negatives, "CHUNK_ANCHORS", chunk)
        monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
        anchors = frame.where("vec_id % 20 = 0")
        assert Counter(map(tuple, hard_negatives.hard_negatives(frame, anchors.union(anchors)).collect())) == expected
    assert hard_negatives.hard_negatives(frame.limit(0), frame.limit(0)).count() == 0


def test_sample_has_its_size_however_many_rows_there_are(spark):
    rows = [(f"text {i} of a kind", "ab"[i % 50 == 0]) for i in range(20_000)] + [("copied", "a")] * 5000 + [(None, "a")]
    frame = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    got = Counter(r.lang for r in sampled(frame, 300, "lang").collect())
    assert 200 < got["a"] < 420 and 220 < got["b"] < 380
    assert 200 < sampled(frame, 300).count() < 420
    assert sampled(frame.limit(0), 300, "lang").count() == sampled(frame.limit(0), 300).count() == 0


def test_long_text_is_looked_at_in_slices(spark, monkeypatch):
    rng = random.Random(2)
    passage = "".join(rng.choice("abcdefgh \n") for _ in range(5000))
    long = "".join(rng.choice("abcdefgh \n") for _ in range(9000)) + passage + "".join(rng.choice("ijkl") for _ in range(4000)) + passage[100:4000]
    frame = spark.createDataFrame([(1, long), (2, passage[:450] + "x"), (3, None)], "doc_id long, text string")
    whole = Counter((*r[:4], bytes(r[4])) for r in suffix_dedup.remove_copies(frame, 100).collect())
    monkeypatch.setattr(suffix_dedup, "_BLOCK", 1000)
    assert Counter((*r[:4], bytes(r[4])) for r in suffix_dedup.remove_copies(frame, 100).collect()) == whole
    assert {r[2] for r in whole} == {3900, 450, 0}


def test_windows_are_dealt_evenly_to_buckets():
    rng = random.Random(3)
    long = pa.array(["".join(rng.choice("abcdefgh \n") for _ in range(200_000))])
    find, _ = suffix_dedup._spans(400, True)
    text, key, other, value = find(Block(long), pa.RecordBatch.from_arrays([long], ["text"]))
    assert np.bincount((key >> np.uint64(60)).astype(int), minlength=16).max() < 0.12 * len(key)

    same = np.full(5, 7, dtype=np.uint64)
    settled = [repeats._send(repeats.Windows(same, same, np.full(5, task, dtype=np.uint64), same, np.arange(5, dtype=np.uint64)), 64) for task in range(40)]
    buckets = Counter(row["bucket"] for sent in settled for row in sent.to_pylist() if row["settled"])
    assert sum(buckets.values()) == 40 and max(buckets.values()) < 8


def test_spans_of_repeats_take_one_python_step(spark, monkeypatch):
    plans = []
    stored = substring_dedup.stored
    monkeypatch.setattr(substring_dedup, "stored", lambda frame, name: plans.append(frame._jdf.queryExecution().optimizedPlan().toString()) or stored(frame, name))
    text = " ".join(f"word{i}" for i in range(30))
    got = substring_dedup.remove_repeats(spark.createDataFrame([(1, text), (2, f"{text} {text}")], "doc_id long, text string"))
    assert sorted(r[:3] for r in got.collect()) == [(1, 30, 0), (2, 60, 60)]
    assert len(plans) == 2 and not any("ArrowEvalPython" in p for p in plans)
