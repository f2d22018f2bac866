"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

Both tokenizers cut the same bytes. Byte offsets at which tokens of both end divide a
text into groups; every token of the first vocabulary (A) in a group is linked with every
token of the second (B) there. A link's count is the number of documents that hold it.

Most groups are one token of each side with the same bytes. For those an array from A
ids to the B id of the same bytes stands in for the pair, so their counts are vectors as
long as the vocabulary. Only the pairs of irregular groups are shuffled as pairs. The most
frequent of these go back to the documents with the vectors; rarer ones by a join.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreg.llm.packing import Encoder
from adreg.llm.tables import stored
from adreg.llm.text import Block, blocks

FREQUENT_PAIRS = 500_000  # irregular pairs whose counts are handed to every task
_NO_ID = -1
_B_BITS = 32


class PlainEncoder(Encoder):
    """A byte-level vocabulary in which the names of special tokens are ordinary text."""

    def encode(self, text: str) -> list[int]:
        return self.model.encode_ordinary(text)

    @cached_property
    def token_bytes(self) -> list[bytes]:
        return [self.model.decode_single_token_bytes(i) for i in range(self.model.n_vocab)]


class PieceEncoder:
    """Token ids of texts in a vocabulary of pieces, each distinct word encoded once.

    No piece holds a space behind another character, so none crosses the border between
    a word and the spaces before the next one.
    """

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.blank = self.model.piece_to_id("▁")

    @cached_property
    def token_bytes(self) -> list[bytes]:
        model, out = self.model, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                out.append(bytes([int(piece[3:5], 16)]))
            else:
                out.append(b"" if model.is_control(i) else piece.replace("▁", " ").encode())
        return out

    def encode_block(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, each of which starts with a space, and the texts' bounds among them."""
        if not len(block.data):
            return np.zeros(0, dtype=np.int64), np.zeros(block.n + 1, dtype=np.int64)
        space = block.data == 0x20
        starts = space & ~np.concatenate([[False], space[:-1]])
        starts[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
        starts = np.flatnonzero(starts)
        ends = np.append(starts[1:], len(space))
        text = np.searchsorted(block.offsets, starts, side="right") - 1
        _, first, unit = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
        raw = block.data.tobytes()
        words = [raw[a + 1 : b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        ids = [x or [self.blank] for x in self.model.encode(words, num_threads=1)]
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        flat = np.fromiter((i for x in ids for i in x), dtype=np.int64, count=int(sizes.sum()))
        bounds = np.concatenate([[0], np.cumsum(np.bincount(text, sizes[unit], minlength=block.n).astype(np.int64))])
        return flat[_spread(np.cumsum(sizes)[unit] - sizes[unit], sizes[unit])], bounds


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the runs [start, start + size), one run after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


def _summed(first: np.ndarray, second: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct rows of (first, second), in order, with the sum of their `uses`."""
    order = np.argsort(second, kind="stable")
    order = order[np.argsort(first[order], kind="stable")]
    first, second, uses = first[order], second[order], uses[order]
    new = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))[: len(order)])
    return first[new], second[new], np.add.reduceat(uses, new) if len(new) else uses


class Aligner:
    """Groups and links of texts between vocabularies A and B."""

    def __init__(self, ranks: str, pieces: str):
        self.a, self.b = PlainEncoder(ranks), PieceEncoder(pieces)
        of_bytes = {data: i for i, data in reversed(list(enumerate(self.b.token_bytes))) if data}
        self.same = np.array([of_bytes.get(data, _NO_ID) for data in self.a.token_bytes])
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in e.token_bytes]) for e in (self.a, self.b))
        self.names = np.array([str(i) for i in range(max(len(self.sizes_a), len(self.sizes_b)))], dtype=object)

    def _tokens(self, block: Block) -> tuple[np.ndarray, ...]:
        """Ids and text numbers of both sides, for texts whose bytes both keep."""
        ids_a, bounds = self.a.encode_block(block)
        inner = np.ones(len(ids_a), dtype=bool)
        inner[bounds[1:] - 1] = False  # the end of each text
        ids_a, text_a = ids_a[inner].astype(np.int64), np.repeat(np.arange(block.n), np.diff(bounds) - 1)
        ids_b, bounds = self.b.encode_block(block)
        text_b = np.repeat(np.arange(block.n), np.diff(bounds))
        raw = block.data.tobytes()
        kept = np.zeros(block.n, dtype=bool)
        sizes = [np.bincount(t, s[i], minlength=block.n) for t, s, i in ((text_a, self.sizes_a, ids_a), (text_b, self.sizes_b, ids_b))]
        for i in np.flatnonzero((sizes[0] == sizes[1]) & (sizes[0] == np.diff(block.offsets)) & (sizes[0] > 1)):
            own = raw[block.offsets[i] : block.offsets[i + 1]]
            kept[i] = b"".join(map(self.b.token_bytes.__getitem__, ids_b[bounds[i] : bounds[i + 1]].tolist())) == own
        return ids_a[kept[text_a]], text_a[kept[text_a]], ids_b[kept[text_b]], text_b[kept[text_b]]

    def align(self, block: Block) -> dict[str, pa.Array]:
        """Columns with one value for each text of `block`, every text beginning with the space that B adds."""
        n = block.n
        a, text_a, b, text_b = self._tokens(block)
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        in_a, in_b = np.bincount(group_a, minlength=len(shared)), np.bincount(group_b, minlength=len(shared))
        text = text_a[np.cumsum(in_a) - 1] if len(shared) else text_a

        b_of = np.cumsum(in_b)
        alike = (in_a == 1) & (in_b == 1)
        alike[alike] = self.same[a[np.cumsum(in_a)[alike] - 1]] == b[b_of[alike] - 1]
        one = np.cumsum(in_a)[alike] - 1

        # pairs of irregular groups, through the distinct ids of each side
        left, right = ~alike[group_a], ~alike[group_b]
        ga, ia, na = _summed(group_a[left], a[left], np.ones(int(left.sum()), dtype=np.int64))
        gb, ib, nb = _summed(group_b[right], b[right], np.ones(int(right.sum()), dtype=np.int64))
        first, last = np.searchsorted(gb, ga), np.searchsorted(gb, ga, side="right")
        at_a, at_b = np.repeat(np.arange(len(ga)), last - first), _spread(first, last - first)
        pair_text, pair_a, pair_b, uses = text[ga[at_a]], ia[at_a], ib[at_b], na[at_a] * nb[at_b]
        same = self.same[pair_a] == pair_b  # also linked elsewhere, perhaps, as a group of its own
        pair_text, pairs, pair_uses = _summed(pair_text[~same], pair_a[~same] << _B_BITS | pair_b[~same], uses[~same])
        same_text, same_a, same_uses = _summed(*(np.concatenate(x) for x in ((text_a[one], text[ga[at_a]][same]), (a[one], pair_a[same]), (np.ones(len(one), dtype=np.int64), uses[same]))))

        def lists(texts: np.ndarray, values: np.ndarray) -> pa.Array:
            bounds = np.append(0, np.cumsum(np.bincount(texts, minlength=n)))
            return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))

        return {
            "n_a": pa.array(np.bincount(text_a, minlength=n)), "n_b": pa.array(np.bincount(text_b, minlength=n)),
            "n_groups": pa.array(np.bincount(text, minlength=n)),
            "n_links": pa.array(np.bincount(text, in_a * in_b, minlength=n).astype(np.int64)),
            "groups_sha256": pa.array(self._digests(n, (a, text_a, group_a, in_a), (b, text_b, group_b, in_b))),
            "same": lists(same_text, same_a.astype(np.int32)), "same_uses": lists(same_text, same_uses),
            "pairs": lists(pair_text, pairs), "pair_uses": lists(pair_text, pair_uses)}

    def _digests(self, n: int, left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]) -> list[str]:
        """SHA-256 of each text's groups, written as `a1,a2|b1;a3|b2,b3`; empty without tokens."""
        (a, text_a, group_a, in_a), (b, text_b, group_b, in_b) = left, right
        parts = np.empty(2 * (len(a) + len(b)), dtype=object)
        at_a = np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]
        at_b = np.arange(len(b)) + np.cumsum(in_a)[group_b]
        parts[2 * at_a], parts[2 * at_b] = self.names[a], self.names[b]
        parts[1::2] = ","
        parts[2 * at_a[np.cumsum(in_a) - 1] + 1] = "|"
        parts[2 * at_b[np.cumsum(in_b) - 1] + 1] = ";"
        bounds = 2 * np.append(0, np.cumsum(np.bincount(text_a, minlength=n) + np.bincount(text_b, minlength=n)))
        parts = parts.tolist()
        return [hashlib.sha256("".join(parts[x : y - 1]).encode()).hexdigest() if y > x else "" for x, y in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


_ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "same array<int>, same_uses array<long>, pairs array<long>, pair_uses array<long>")


def aligned_texts(documents: DataFrame, vocabularies: str | None = None) -> DataFrame:
    """Tokens, groups and links of every document, with its distinct links and their uses.

    `same` holds the A ids of links between tokens of the same bytes, `pairs` the other links,
    each as A id * 2**32 + B id. A null or empty text, and one whose bytes a vocabulary does
    not keep, has no tokens. `vocabularies` is the folder of byte_bpe_50k.tiktoken and
    piece_bpe_32k.model, by default $TOKENIZER_DIR.
    """
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    kind = documents.schema["doc_id"].dataType.simpleString()
    nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in batches:
            aligner = aligner or Aligner(*files)
            texts = batch.column("text").cast(pa.large_string()).fill_null("")
            filled = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(nothing, texts, space))
            at = 0
            for block in blocks(filled):
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(at, block.n)} | aligner.align(block))
                at += block.n

    return documents.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, {_ALIGNED}")


def _same_counts(aligned: DataFrame) -> DataFrame:
    """For each A id, how many documents link it with the B id of the same bytes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            seen = np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(total))
            seen[: len(total)] += total
            total = seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["a", "n"])

    return aligned.select("same").mapInArrow(count, "a long, n long").groupBy("a").agg(F.sum("n").alias("n"))


def link_counts(aligned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How many documents hold each link, and whether that is the highest count of its A id.

    The first table has one row for each A id linked with its own bytes (a, n, best), the
    second one for each other pair (pair, n, best).
    """
    same = stored(_same_counts(aligned), "same-counts")
    pairs = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    pairs = stored(pairs.withColumn("a", F.shiftright("pair", _B_BITS)), "pair-counts")
    most = same.union(pairs.select("a", "n")).groupBy("a").agg(F.max("n").alias("_most"))
    most = F.broadcast(stored(most, "highest-counts"))  # no longer than the vocabulary
    best = (F.col("n") == F.col("_most")).alias("best")
    return same.join(most, "a").select("a", "n", best), pairs.join(most, "a").select("pair", "n", best)


def align_documents(documents: DataFrame, vocabularies: str | None = None, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """How both tokenizers cut each document, and how usual its links are in the corpus.

    Returns for each row doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose
    count is the highest of their A token, ties included), count_sum (over all links) and
    groups_sha256, a digest of the ids group by group. Repeated rows count as documents of their own.
    """
    aligned = stored(aligned_texts(documents, vocabularies).withColumn("_row", F.monotonically_increasing_id()), "aligned")
    same, pairs = link_counts(aligned)
    pairs = stored(pairs, "pair-table")
    same = same.toArrow()  # one row for each id of the vocabulary at most
    usual = pairs.orderBy(F.desc("n"), "pair").limit(frequent).toArrow().sort_by("pair")
    every = pairs.count() <= frequent
    vectors = np.zeros((2, 1 + max(same.column("a").to_pylist(), default=0)), dtype=np.int64)
    vectors[:, same.column("a").to_numpy()] = [same.column("n").to_numpy(), same.column("best").to_numpy()]
    table = tuple(usual.column(c).to_numpy() for c in ("pair", "n", "best"))
    known = documents.sparkSession.sparkContext.broadcast((vectors, table))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (counts, best), (keys, key_counts, key_best) = known.value
        for batch in batches:
            n = batch.num_rows
            sums = np.zeros((2, n), dtype=np.int64)

            def add(text: np.ndarray, uses: np.ndarray, count: np.ndarray, is_best: np.ndarray) -> None:
                np.add.at(sums[0], text, uses * count)
                np.add.at(sums[1], text, uses * is_best)

            text, ids, uses = (batch.column("same").value_parent_indices().to_numpy(), *(batch.column(c).flatten().to_numpy() for c in ("same", "same_uses")))
            add(text, uses, counts[ids], best[ids])
            text, pair, uses = (batch.column("pairs").value_parent_indices().to_numpy(), *(batch.column(c).flatten().to_numpy() for c in ("pairs", "pair_uses")))
            at = np.minimum(np.searchsorted(keys, pair), max(len(keys) - 1, 0))
            found = keys[at] == pair if len(keys) else np.zeros(len(pair), dtype=bool)
            add(text[found], uses[found], key_counts[at[found]], key_best[at[found]])
            bounds = pa.array(np.append(0, np.cumsum(np.bincount(text[~found], minlength=n))).astype(np.int32))
            left = [pa.ListArray.from_arrays(bounds, pa.array(x[~found])) for x in (pair, uses)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sums[1]), pa.array(sums[0]), *left], names=[*kept, "n_best", "count_sum", "pairs", "pair_uses"])

    kept = ["_row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    schema = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept)
    measured = aligned.mapInArrow(measure, f"{schema}, n_best long, count_sum long, pairs array<long>, pair_uses array<long>")
    result = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    if every:
        return measured.select(*result)
    measured = stored(measured, "measured")
    rare = measured.select("_row", F.explode(F.arrays_zip("pairs", "pair_uses")).alias("_link")).select("_row", "_link.*").withColumnRenamed("pairs", "pair")
    rare = rare.join(pairs, "pair").groupBy("_row").agg(F.sum(F.col("pair_uses") * F.col("n")).alias("_count"), F.sum(F.when(F.col("best"), F.col("pair_uses")).otherwise(0)).alias("_best"))
    both = measured.join(rare, "_row", "left")
    return both.withColumns({"n_best": F.col("n_best") + F.coalesce("_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("_count", F.lit(0))}).select(*result)


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Both tokenizers' cuts of all documents of `root`."""
    return align_documents(spark.read.parquet(f"{root}/documents.parquet"))
