"""Near-duplicate documents by the Hamming distance of 64-bit fingerprints, found with vantage-point trees.

A vantage-point tree splits fingerprints by their distance from a chosen one: those
within a radius go to one side, the others to the other. By the triangle inequality two
fingerprints that differ in few bits can only fall on different sides if the nearer one
lies just inside the radius. Those few are copied to the far side too, so every pair to
be found meets in at least one leaf, and no leaf has to look at another.

The upper part of the tree is laid out from a bounded sample of the distinct
fingerprints and sends every fingerprint to its shards. Each shard continues the tree
on its own members. The sample shapes the shards only; no fingerprint is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreg.llm.components import components
from adreg.llm.tables import if_small, stored
from adreg.llm.text import _IN_WORD, Block, blocks

HASH_SEED = 42
SHARD_SIZE = 50_000
SAMPLE_SIZE = 100_000
_LEAF = 200  # fingerprints compared with each other directly
_COPIED = 0.35  # a split that copies a larger share than this saves nothing
_PAIR_BLOCK = 4_000_000


def _joined_words(block: Block) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words of a block with one space after each, and their starts and ends there."""
    sizes = block.ends - block.starts
    ends = np.cumsum(sizes + 1) - 1
    data = np.full(int(sizes.sum()) + len(sizes), 0x20, dtype=np.uint8)
    inside = np.ones(len(data), dtype=bool)
    inside[ends] = False
    data[inside] = block.data[_IN_WORD[block.data]]
    return data.tobytes(), ends - sizes, ends


def _majority(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each run of `hashes`, of the given sizes, the bits set in more than half of them."""
    prints = np.zeros(len(sizes), dtype=np.uint64)
    filled = sizes > 0
    starts = (np.cumsum(sizes) - sizes)[filled]
    if len(starts):
        for bit in range(64):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), starts)
            prints[filled] |= (2 * ones > sizes[filled].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return prints


def block_fingerprints(block: Block, width: int) -> np.ndarray:
    """The fingerprint of each text of `block`, A-Z counting as a-z."""
    data, starts, ends = _joined_words(block.lowered())
    n = block.n_words
    count = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    first = np.repeat(block.first_word[:-1] - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
    last = first + np.repeat(np.minimum(n, width), count) - 1
    digest = xxhash.xxh64_intdigest
    hashes = (digest(data[a:b], HASH_SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist(), strict=True))
    return _majority(np.fromiter(hashes, dtype=np.uint64, count=len(first)), count)


def fingerprints(documents: DataFrame, width: int = 3) -> DataFrame:
    """doc_id and fingerprint (64 bits as a long) of every row's whole text.

    A bit is set if it is set in more than half of the hashes of the text's runs of `width`
    words, repeats included. A text of fewer words is one run; without words, or null,
    its fingerprint is 0.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in blocks(batch.column("text")):
                prints = pa.array(block_fingerprints(block, width).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, block.n), prints], names=["doc_id", "fingerprint"])
                at += block.n

    return documents.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, fingerprint long")


@dataclass
class Node:
    """Fingerprints within `radius` of `vantage` go to `near`, the others to `far`. Leaves have a shard number."""

    vantage: np.uint64 = np.uint64(0)
    radius: int = 0
    near: Node | None = None
    far: Node | None = None
    shard: int = 0


def _best_split(prints: np.ndarray, distance: int) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that divide `prints` well and copy few; none if no split saves work."""
    best, chosen = 1.0, None
    step = max(1, len(prints) // 2000)
    for vantage in (prints[0], prints[len(prints) // 2], ~prints[0]):
        counts = np.bincount(np.bitwise_count(prints[::step] ^ vantage), minlength=65)
        inside = np.cumsum(counts) / counts.sum()
        copied = inside - np.concatenate([np.zeros(distance), inside[:-distance]])
        far = 1 - inside + copied
        cost = np.where((inside > 0) & (inside < 1) & (copied <= _COPIED), inside**2 + far**2, 1.0)
        if cost.min() < best:
            best, chosen = float(cost.min()), (vantage, int(cost.argmin()))
    return chosen


def _sides(prints: np.ndarray, vantage: np.uint64, radius: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Which fingerprints the near and the far side hold; those just inside the radius are in both."""
    away = np.bitwise_count(prints ^ vantage).astype(np.int64)
    return away <= radius, away > radius - distance


def plan_shards(sample: np.ndarray, shards: float, distance: int) -> Node:
    """The upper part of a tree whose leaves each hold about one of `shards` equal parts of all fingerprints."""
    limit, count = len(sample) / max(shards, 1), 0

    def grow(prints: np.ndarray) -> Node:
        nonlocal count
        split = _best_split(prints, distance) if len(prints) > max(limit, 16) else None
        if split is None:
            count += 1
            return Node(shard=count - 1)
        near, far = _sides(prints, *split, distance)
        if near.all() or far.all():
            count += 1
            return Node(shard=count - 1)
        return Node(*split, grow(prints[near]), grow(prints[far]))

    return grow(sample)


def route(tree: Node, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of `prints` and the shards that each belongs to."""
    at, shards, todo = [], [], [(tree, np.arange(len(prints)))]
    while todo:
        node, rows = todo.pop()
        if node.near is None:
            at.append(rows)
            shards.append(np.full(len(rows), node.shard))
        elif len(rows):
            near, far = _sides(prints[rows], node.vantage, node.radius, distance)
            todo += [(node.near, rows[near]), (node.far, rows[far])]
    return np.concatenate(at), np.concatenate(shards)


def near_pairs(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of distinct `prints` that differ in at most `distance` bits, some of them repeatedly."""
    left, right, todo = [], [], [np.arange(len(prints))]
    while todo:
        rows = todo.pop()
        split = _best_split(prints[rows], distance) if len(rows) > _LEAF else None
        if split is not None:
            near, far = _sides(prints[rows], *split, distance)
            if not near.all() and not far.all():
                todo += [rows[near], rows[far]]
                continue
        own = prints[rows]
        step = max(1, _PAIR_BLOCK // max(1, len(rows)))
        for at in range(0, len(rows), step):
            a, b = np.nonzero(np.bitwise_count(own[at : at + step, None] ^ own[None, at:]) <= distance)
            apart = a < b
            left.append(rows[at + a[apart]])
            right.append(rows[at + b[apart]])
    if not left:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate(left), np.concatenate(right)


def _spanning(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest position linked, directly or not, with each of n positions."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        label = label[label]
        if (label == before).all():
            return label


def _links(classes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all fingerprints which differ in at most `distance` bits into the same components."""
    total = classes.count()
    share = min(1.0, 1.2 * SAMPLE_SIZE / max(total, 1))
    sample = classes.select("fingerprint").where(F.rand(7) < share).limit(2 * SAMPLE_SIZE).toArrow()
    sample = sample.column(0).to_numpy().view(np.uint64) if len(sample) else np.zeros(1, dtype=np.uint64)
    tree = plan_shards(sample, total / SHARD_SIZE, distance)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, shards = route(tree, batch.column(0).to_numpy().view(np.uint64), distance)
            yield pa.RecordBatch.from_arrays([pa.array(shards), batch.column(0).take(pa.array(at))], names=["shard", "fingerprint"])

    def link(table: pa.Table) -> pa.Table:
        own = table.column("fingerprint").to_numpy()
        root = _spanning(len(own), *near_pairs(own.view(np.uint64), distance))
        linked = root != np.arange(len(own))
        return pa.table({"a": own[linked], "b": own[root[linked]]})

    sent = classes.select("fingerprint").mapInArrow(send, "shard long, fingerprint long")
    return sent.groupBy("shard").applyInArrow(link, "a long, b long")


def similar_documents(documents: DataFrame, width: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints differ in at most `distance` bits, directly or through others.

    Returns for each row doc_id, fingerprint (16 lower-case hexadecimal digits) and
    component_id, the smallest doc_id in its group. Texts without words share the
    fingerprint 0 and are grouped like any other. Repeated rows are in one group; a
    null doc_id is never the smallest unless its group has no other.
    """
    signed = stored(fingerprints(documents, width), "fingerprints")
    classes = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-classes")
    joined = stored(components(stored(_links(classes, distance), "fingerprint-links")), "fingerprint-groups")
    joined = joined.withColumnRenamed("id", "fingerprint")
    smallest = classes.join(joined, "fingerprint").groupBy("component").agg(F.min("first").alias("smallest"))
    linked = stored(joined.join(smallest, "component").select("fingerprint", "smallest"), "fingerprint-components")
    named = classes.join(if_small(linked), "fingerprint", "left").select("fingerprint", F.coalesce("smallest", "first").alias("component_id"))
    text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return signed.join(named, "fingerprint").select("doc_id", text.alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of similar fingerprints among all documents of `root`."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
