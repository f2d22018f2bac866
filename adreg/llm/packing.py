"""Packing of tokenised texts into training sequences of fixed capacity, by minimum bin slack.

Texts are cut into full windows and one remainder each. How remainders share windows
depends on their lengths alone, so the plan is made from a histogram with one count
for each length below the capacity, whatever the size of the corpus: a bitset
subset-sum picks the multiset of lengths that fills a window closest to capacity, and
is repeated as often as the counts allow. Ranks within each length then tell every
remainder its sequence and offset.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adreg.llm.text import _IN_WORD, Block, blocks
from adreg.session import work_dir

CAPACITY = 2048
END_OF_TEXT = 1
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = "<|endoftext|>"
_WIDE_SPACE = np.zeros(256, dtype=bool)
_WIDE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True  # first bytes of the spaces beyond ASCII


class Encoder:
    """Token ids of texts in a byte-level vocabulary of ranks.

    A token never crosses the border of a word with the space before it, so each
    distinct word of a block is encoded once.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.model = tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={_SPECIAL: len(ranks)})

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, allowed_special="all")

    def _units(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        space = ~_IN_WORD[block.data]
        edge = np.zeros(len(space) + 1, dtype=bool)
        edge[block.offsets] = True
        before, after = np.concatenate([[False], space[:-1]]), np.concatenate([space[1:], [True]]) | edge[1:]
        blank = np.concatenate([[False], block.data[:-1] == 0x20])
        starts = np.flatnonzero(edge[:-1] | np.where(space, ~before | ~after, before & ~blank))
        return starts, np.concatenate([starts[1:], [len(space)]])

    def encode_block(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, each followed by END_OF_TEXT, and the texts' bounds among them."""
        raw = block.data.tobytes()
        plain = block.per_text(_WIDE_SPACE[block.data]) == 0
        if _SPECIAL.encode() in raw:
            plain &= np.array([_SPECIAL.encode() not in raw[a:b] for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)])
        if not len(raw):
            return np.full(block.n, END_OF_TEXT, dtype=np.uint32), np.arange(block.n + 1)
        starts, ends = self._units(block)
        text = np.searchsorted(block.offsets, starts, side="right") - 1
        known = plain[text]
        starts, ends, text = starts[known], ends[known], text[known]
        _, first, unit = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
        encode = self.model.encode_ordinary
        ids = [encode(raw[a:b].decode()) for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        for i in np.flatnonzero(~plain):
            text, unit = np.append(text, i), np.append(unit, len(ids))
            ids.append(self.encode(raw[block.offsets[i] : block.offsets[i + 1]].decode()))
        if not plain.all():
            order = np.argsort(text, kind="stable")
            text, unit = text[order], unit[order]
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        flat = np.fromiter((i for x in ids for i in x), dtype=np.uint32, count=int(sizes.sum()))
        begins, uses = (np.cumsum(sizes) - sizes)[unit], sizes[unit]
        done = np.cumsum(uses)
        source = np.repeat(begins - (done - uses), uses) + np.arange(int(uses.sum()))
        bounds = np.concatenate([[0], np.cumsum(np.bincount(text, uses, minlength=block.n).astype(np.int64) + 1)])
        out = np.full(bounds[-1], END_OF_TEXT, dtype=np.uint32)
        out[np.arange(len(source)) + np.repeat(text, uses)] = flat[source]
        return out, bounds


def token_pieces(documents: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Cut each document's token ids, with END_OF_TEXT after them, into pieces of at most `capacity`.

    `documents` has `doc_id` and `text`; a null text counts as empty and gives one
    piece with END_OF_TEXT alone. Returns doc_id, start, length, ids (if `with_ids`),
    ids_crc32 (of little-endian unsigned 32-bit ids) and doc_tokens. `vocabulary` is
    a file of ranks, by default byte_bpe_50k.tiktoken in $TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(path)
            at = 0
            for block in blocks(batch.column("text")):
                ids, bounds = encoder.encode_block(block)
                sizes = np.diff(bounds)
                count = -(-sizes // capacity)
                text = np.repeat(np.arange(block.n), count)
                starts = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * capacity
                lengths = np.minimum(capacity, sizes[text] - starts)
                begins = bounds[text] + starts
                columns = {"doc_id": batch.column("doc_id").take(pa.array(at + text)), "start": starts, "length": lengths}
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(begins, bounds[-1]).astype(np.int32)), pa.array(ids.astype(np.int32)))
                columns["ids_crc32"] = [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(begins, lengths, strict=True)]
                yield pa.RecordBatch.from_pydict(columns | {"doc_tokens": sizes[text]})
                at += block.n

    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, start long, length long, {'ids array<int>, ' * with_ids}ids_crc32 long, doc_tokens long")


def _fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of available lengths that holds the longest and comes closest to `capacity`."""
    longest = max(counts)
    room, full = capacity - longest, (1 << (capacity - longest + 1)) - 1
    reach, steps = 1, []
    for length in sorted(counts, key=lambda x: (-counts[x], x)):
        left, chunk = counts[length] - (length == longest), 1
        while left > 0 and length * chunk <= room and not reach >> room & 1:
            take = min(chunk, left)
            steps.append((reach, length, take))
            reach |= reach << length * take & full
            left, chunk = left - take, chunk * 2
        if reach >> room & 1:
            break
    at, chosen = reach.bit_length() - 1, {longest: 1}
    for before, length, take in reversed(steps):
        if not before >> at & 1:
            chosen[length] = chosen.get(length, 0) + take
            at -= length * take
    return chosen


def plan_windows(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """How often to repeat which multiset of lengths so that every counted piece has a place."""
    counts, plan = {k: v for k, v in counts.items() if v > 0}, []
    while counts:
        chosen = _fill(counts, capacity)
        times = min(counts[length] // n for length, n in chosen.items())
        plan.append((times, chosen))
        for length, n in chosen.items():
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
    return plan


def _slots(plan: list[tuple[int, dict[int, int]]]) -> list[tuple[int, ...]]:
    """(length, first and last rank, first sequence, pieces in each sequence, offset) for each part of the plan."""
    slots, sequence, used = [], 0, {}
    for times, chosen in plan:
        offset = 0
        for length, n in chosen.items():
            first = used.get(length, 0)
            used[length] = first + n * times
            slots.append((length, first, used[length] - 1, sequence, n, offset))
            offset += length * n
        sequence += times
    return slots


def pack(pieces: DataFrame, capacity: int = CAPACITY, group: int = 200_000) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with doc_id, start, length and ids_crc32.

    `pieces` is read twice and should be a stored table. Pieces of one length are
    ranked in salted groups of about `group` rows, so a length that most pieces share
    is spread over tasks. Equal rows get different places.
    """
    spark = pieces.sparkSession
    salts = max(1, pieces.count() // group + 1)
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(salts)))
    by_group = salted.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_salt")) - F.col("_n")
    ranks = by_group.select("length", "_salt", before.alias("_before"))
    counts = {r["length"]: r["n"] for r in by_group.groupBy("length").agg(F.sum("_n").alias("n")).collect()}  # `capacity` rows at most
    slots = spark.createDataFrame(_slots(plan_windows(counts, capacity)), "length long, _first long, _last long, _sequence long, _each long, _offset long")
    nth = F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "start", "ids_crc32")) - 1
    ranked = salted.withColumn("_nth", nth).join(ranks, ["length", "_salt"]).withColumn("_rank", F.col("_before") + F.col("_nth"))
    slots = slots.withColumnRenamed("length", "_length")
    placed = ranked.join(F.broadcast(slots), (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("_first"), F.col("_last")))
    nth_place = F.col("_rank") - F.col("_first")
    return placed.select(*pieces.columns, (F.col("_sequence") + F.floor(nth_place / F.col("_each"))).alias("sequence_id"),
                         (F.col("_offset") + nth_place % F.col("_each") * F.col("length")).alias("offset"))


def packed_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Places of all documents of `root` in training sequences of CAPACITY tokens."""
    return pack_texts(spark.read.parquet(f"{root}/documents.parquet"), vocabulary)


def pack_texts(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Tokenise `documents` once, store the pieces' lengths and checksums, and place them."""
    spark = documents.sparkSession
    stored = work_dir(spark, "token-pieces")
    token_pieces(documents, vocabulary, with_ids=False).write.parquet(stored)
    return pack(spark.read.parquet(stored))
