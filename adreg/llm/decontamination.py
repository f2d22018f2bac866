"""Benchmark decontamination: short test items found inside long documents.

A short item has a tiny Jaccard similarity with a long document, so MinHash compares
it with windows of about its own size. Items are partitioned by size; for each
partition a document is covered by half-overlapping windows that hold any item of the
partition whole. Window minima of a larger partition are merged from those of the
next smaller one. A shared minimum makes a candidate, and the exact share of the item's
shingles that occur in the document decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adreg.llm.text import Block, blocks, mix

HASHES = 64  # a window that holds 0.8 of the smallest item of its partition is missed with probability 1e-6
BLOCK_ITEMS = 10_000
_FACTORS = np.random.default_rng(3).integers(1, 2**63, HASHES, dtype=np.uint64) | np.uint64(1)


class ItemIndex:
    """Shingles and minima of a block of items, partitioned by size."""

    def __init__(self, texts: list[str], width: int):
        block = Block(pa.array(texts, pa.string())).lowered()
        at, hashes = block.windows(width)
        own = block.word_text[at]
        self.shingles = [np.unique(x) for x in np.split(hashes, np.searchsorted(own, np.arange(1, block.n)))]
        sizes = np.array([len(x) for x in self.shingles])
        self.parts: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for step in sorted({1 << int(n).bit_length() for n in sizes if n}):
            items = np.flatnonzero((sizes >= step // 2) & (sizes < step))
            minima = np.array([[(self.shingles[i] * f).min() for f in _FACTORS] for i in items]) ^ mix(np.arange(HASHES, dtype=np.uint64))
            order = np.argsort(minima.ravel())
            hit = np.zeros(1 << 16, dtype=bool)
            hit[minima.ravel() >> np.uint64(48)] = True
            self.parts[step] = hit, minima.ravel()[order], np.repeat(items, HASHES)[order]

    def candidates(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Distinct pairs of text and item that share a minimum; `sizes` has the shingles of each text."""
        if not self.parts or not len(hashes):
            return np.zeros((0, 2), dtype=np.int64)
        found = []
        step = min(self.parts)
        counts = -(-sizes // step)
        text = np.repeat(np.arange(len(sizes)), counts)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = (np.cumsum(sizes) - sizes)[text] + nth * step
        minima = np.stack([np.minimum.reduceat(hashes * f, starts) for f in _FACTORS], axis=1)
        salts = mix(np.arange(HASHES, dtype=np.uint64))
        while True:
            if step in self.parts:
                hit, keys, items = self.parts[step]
                last = np.append(text[1:] != text[:-1], True)
                windows = np.where(last[:, None], minima, np.minimum(minima, np.roll(minima, -1, axis=0))) ^ salts
                rows, columns = np.nonzero(hit[windows >> np.uint64(48)])
                wanted = windows[rows, columns]
                low, high = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, side="right")
                uses = high - low
                at = np.repeat(low - (np.cumsum(uses) - uses), uses) + np.arange(uses.sum())
                found.append(np.stack([np.repeat(text[rows], uses), items[at]], axis=1))
            if step >= max(self.parts):
                return np.unique(np.concatenate(found), axis=0)
            step *= 2
            even = np.flatnonzero(nth % 2 == 0)
            minima, text, nth = np.minimum.reduceat(minima, even, axis=0), text[even], nth[even] // 2


def _search(shared: Broadcast, width: int, least: float) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """For each text, the items of a broadcast block that it contains."""
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names, index = shared.value
        for texts in batches:
            rows, hits, shares, done = [], [], [], 0
            for block in blocks(texts):
                at, hashes = block.lowered().windows(width)
                sizes = np.bincount(block.word_text[at], minlength=block.n)
                bounds = np.append(0, np.cumsum(sizes))
                for text, item in index.candidates(hashes, sizes):
                    share = float(np.isin(index.shingles[item], hashes[bounds[text] : bounds[text + 1]]).mean())
                    if share >= least:
                        rows.append(done + text)
                        hits.append(item)
                        shares.append(share)
                done += block.n
            matches = pa.StructArray.from_arrays([names.take(pa.array(hits, pa.int64())), pa.array(shares, pa.float64())], names=["item_id", "containment"])
            yield pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)), matches)

    return search


def item_matches(items: DataFrame, text: str | Column, width: int = 5, containment: float = 0.8) -> Column:
    """Array of the items found in a text, as structs of item_id and containment.

    An item is found where at least `containment` of its shingles of `width` words occur
    in the text. Words are runs of bytes other than white space, A-Z in lower case.
    Items with fewer than `width` words, and null texts, match nothing. Items are read in
    blocks of BLOCK_ITEMS, each compared with every text.
    """
    items = items.select("item_id", "text").where("item_id IS NOT NULL")
    kind = items.schema["item_id"].dataType.simpleString()
    parts = max(1, -(-items.count() // BLOCK_ITEMS))
    found = []
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).distinct().toArrow()
        index = ItemIndex(own.column("text").to_pylist(), width)
        shared = items.sparkSession.sparkContext.broadcast((own.column("item_id").combine_chunks(), index))

        found.append(F.arrow_udf(_search(shared, width, containment), f"array<struct<item_id: {kind}, containment: double>>")(text))
    return F.concat(*found)


def contained_items(documents: DataFrame, items: DataFrame, width: int = 5, containment: float = 0.8) -> DataFrame:
    """doc_id, item_id and containment for each benchmark item found in a document. Repeated rows give repeated pairs."""
    matches = documents.select("doc_id", F.explode(item_matches(items, "text", width, containment)).alias("match"))
    return matches.select("doc_id", "match.item_id", "match.containment")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents of `root` that contain an item of its benchmark, with the item."""
    return contained_items(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
