"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Vectors are stored by dimension, in blocks of rows. An anchor reads the dimensions of a
block in the order of its own magnitudes, largest first, and adds up partial scores. The
smallest and largest values of the unread dimensions bound what a row can still gain or
lose, so after every few dimensions rows that can no longer be among the best, or in the
range of scores asked for, are dropped. What is left at the end has exact scores.

Anchors go to the tasks in chunks of bounded size, one pass over the blocks for each chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adreg.llm.tables import stored

BLOCK_ROWS = 65_536
CHUNK_ANCHORS = 50_000
_STEP = 8  # dimensions read before rows are dropped again
_BLOCK = "size int, ids binary, labels binary, data binary"


@dataclass
class Vectors:
    """Rows ordered by label: ids, labels, and one array of values for each dimension."""

    ids: np.ndarray
    labels: np.ndarray
    data: np.ndarray

    def __post_init__(self):
        filled = self.data.shape[1] > 0
        self.low, self.high = (f(axis=1).astype(np.float64) if filled else np.zeros(len(self.data)) for f in (self.data.min, self.data.max))


def usable(table: pa.Table | pa.RecordBatch, scale: float) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length of vector: row numbers, ids, labels and vectors, multiplied by `scale` and rounded down.

    Rows without an id, a label or a vector, and those with a component that is null or
    not finite, are left out.
    """
    lists = table.column("embedding")
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(sizes) - sizes
    known = table.column("vec_id").is_valid().to_numpy(zero_copy_only=False) & table.column("label").is_valid().to_numpy(zero_copy_only=False) if table.num_rows else np.zeros(0, dtype=bool)
    ids, labels = (table.column(c).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("vec_id", "label"))
    out = {}
    for size in np.unique(sizes[known & (sizes > 0)]).tolist():
        rows = np.flatnonzero(known & (sizes == size))
        values = flat[starts[rows][:, None] + np.arange(size)]
        finite = np.isfinite(values).all(axis=1)
        rows = rows[finite]
        out[size] = rows, ids[rows], labels[rows], np.floor(scale * values[finite])
    return out


def vector_blocks(vectors: DataFrame, scale: float) -> DataFrame:
    """The usable rows of `vectors`, packed by dimension in blocks of at most BLOCK_ROWS."""
    def pack(parts: list[tuple[np.ndarray, ...]]) -> tuple[int, bytes, bytes, bytes]:
        ids, labels, values = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(labels, kind="stable")
        data = values[order].T
        short = data.astype(np.float32)
        return len(data), ids[order].tobytes(), labels[order].tobytes(), (short if (short == data).all() else data).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        for batch in batches:
            for size, (_, *part) in usable(batch, scale).items():
                for at in range(0, len(part[0]), BLOCK_ROWS):
                    piece = tuple(x[at : at + BLOCK_ROWS] for x in part)
                    if sum(len(x[0]) for x in waiting.get(size, [])) + len(piece[0]) > BLOCK_ROWS:
                        yield _as_batch([pack(waiting.pop(size))])
                    waiting.setdefault(size, []).append(piece)
        yield _as_batch([pack(parts) for parts in waiting.values()])

    return vectors.select("vec_id", "label", "embedding").mapInArrow(run, _BLOCK)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("size", pa.int32()), ("ids", pa.binary()), ("labels", pa.binary()), ("data", pa.binary())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)


def _unpack(row: dict) -> Vectors:
    ids, labels = (np.frombuffer(row[c], dtype=np.int64) for c in ("ids", "labels"))
    kind = np.float32 if len(row["data"]) == 4 * row["size"] * len(ids) else np.float64
    return Vectors(ids, labels, np.frombuffer(row["data"], dtype=kind).reshape(row["size"], len(ids)))


def scan(block: Vectors, anchor: np.ndarray, rows: np.ndarray, keep: Callable[[np.ndarray, float, float], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The candidates among `rows` that `keep` never drops, and their exact scores with `anchor`.

    `keep` gets partial scores and how much all of them can still lose and gain.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(np.stack([anchor * block.low, anchor * block.high]), axis=0)[:, order]
    lose, gain = (np.append(np.cumsum(x[::-1])[::-1], 0.0) for x in ends)
    # products and sums of integers below 2**24 are exact in single precision
    exact = np.abs(ends).max(axis=0).sum() < 2**24
    own = anchor.astype(block.data.dtype if exact else np.float64)
    scores = np.zeros(len(rows), dtype=own.dtype)
    whole = len(rows) and rows[-1] - rows[0] + 1 == len(rows)
    for at in range(0, len(order), _STEP):
        read = order[at : at + _STEP]
        values = block.data[read, rows[0] : rows[-1] + 1] if whole else block.data[read[:, None], rows]
        scores = scores + own[read] @ values
        left = keep(scores, lose[min(at + _STEP, len(order))], gain[min(at + _STEP, len(order))])
        if not left.all():
            rows, scores, whole = rows[left], scores[left], False
        if not len(rows):
            break
    return rows, scores.astype(np.int64)


def _nth(scores: np.ndarray, n: int) -> float:
    """The n-th highest score, if there are as many."""
    return float(np.partition(scores, -n)[-n]) if len(scores) >= n else -np.inf


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The n highest scores and their ids; among equal scores, the smaller ids."""
    order = np.lexsort((ids, -scores))[:n]
    return scores[order], ids[order]


def _positives(block: Vectors, anchor: dict, found: dict, n: int) -> None:
    """Update `found` with the n best rows of the anchor's label."""
    rows = np.arange(*np.searchsorted(block.labels, [anchor["label"], anchor["label"] + 1]))
    rows = rows[block.ids[rows] != anchor["id"]]
    scores, ids = found.get(0, (np.zeros(0, dtype=np.int64),) * 2)
    least = _nth(scores, n)

    def keep(partial: np.ndarray, lose: float, gain: float) -> np.ndarray:
        return partial + gain >= max(least, _nth(partial, n) + lose)

    rows, new = scan(block, anchor["vector"], rows, keep)
    found[0] = _best(np.append(scores, new), np.append(ids, block.ids[rows]), n)


def _negatives(block: Vectors, anchor: dict, found: dict, n: int, percent: int) -> None:
    """Update `found`, for each positive score, with the n best rows of other labels in its range."""
    tops = anchor["tops"]
    if not len(tops):
        return
    other = (block.labels != anchor["label"]) & (block.ids != anchor["id"])
    lowest, highest = int(tops.min()), int(tops.max())
    least = max(percent * lowest / 100, _nth(found[lowest][0], n) if lowest in found else -np.inf)
    fresh = True

    def keep(partial: np.ndarray, lose: float, gain: float) -> np.ndarray:
        nonlocal fresh
        # rows that are sure to end below the lowest positive count for every one
        left = (partial + gain >= least) & (partial + lose <= highest)
        left, fresh = left & other if fresh else left, False
        sure = _nth(partial[left & (partial + gain <= lowest)], n) + lose
        return left & (partial + gain >= sure)

    rows, new = scan(block, anchor["vector"], np.arange(len(block.ids)), keep)
    ids = block.ids[rows]
    for top in np.unique(tops).tolist():
        fits = (percent * top <= 100 * new) & (new <= top)
        scores, before = found.get(top, (np.zeros(0, dtype=np.int64),) * 2)
        found[top] = _best(np.append(scores, new[fits]), np.append(before, ids[fits]), n)


def _pass(blocks: DataFrame, anchors: DataFrame, scale: float, visit: Callable[..., None]) -> DataFrame:
    """Let `visit` see every block with every anchor; what it found by partition: anchor_id, top, id, score.

    `anchors` may have a column `tops` of positive scores.
    """
    chunk = anchors.toArrow()
    tops = chunk.column("tops").to_pylist() if "tops" in chunk.column_names else [()] * len(chunk)
    own = {}
    for size, columns in usable(chunk, scale).items():
        for row, i, label, vector in zip(*columns, strict=True):
            own.setdefault(size, {})[int(i)] = {"id": int(i), "label": int(label), "vector": vector, "tops": np.array([t for t in tops[row] or () if t >= 0], dtype=np.int64)}
    known = blocks.sparkSession.sparkContext.broadcast(own)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, dict] = {}
        for batch in batches:
            for row in batch.to_pylist():
                block = _unpack(row)
                for i, anchor in known.value.get(row["size"], {}).items():
                    visit(block, anchor, found.setdefault(i, {}))
        rows = [(i, top, ids, scores) for i, tops in found.items() for top, (scores, ids) in tops.items() if len(ids)]
        counts = [len(r[2]) for r in rows]
        columns = [np.repeat(np.array([r[k] for r in rows], dtype=np.int64), counts) for k in (0, 1)]
        columns += [np.concatenate([r[k] for r in rows] or [np.zeros(0, dtype=np.int64)]) for k in (2, 3)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "top", "id", "score"])

    out = stored(blocks.mapInArrow(run, "anchor_id long, top long, id long, score long"), "scored")
    known.unpersist()
    return out


def _ranked(found: DataFrame, n: int) -> DataFrame:
    """The n best rows of all partitions for each anchor and top, with their `rank` from 1."""
    order = Window.partitionBy("anchor_id", "top").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80, scale: float = 256.0) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score a little less.

    Both tables have vec_id, label (whole numbers) and embedding. Components are multiplied
    by `scale` and rounded down, so a score, the inner product with the anchor, is a whole number
    (exact below 2**53).
    Positives are the anchor's best rows of its own label. Negatives of a positive score at least
    `percent` % of it and at most as much. Higher scores come first, ties by smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Rows without an id or a label, or with a missing or not finite component, take
    no part; vectors of different lengths don't meet. An anchor is never its own positive. Rows
    that repeat a vec_id are ranked each by itself; as anchors they count once.
    """
    blocks = stored(vector_blocks(vectors, scale), "vector-blocks")
    anchors = stored(anchors.select("vec_id", "label", "embedding"), "anchors")
    chunks = anchors.count() // CHUNK_ANCHORS + 1
    result = None
    for chunk in range(chunks):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(chunks)) == chunk) if chunks > 1 else anchors
        near = stored(_ranked(_pass(blocks, own, scale, lambda *x: _positives(*x, positives)), positives), "positives")
        near = near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("top"))
        tops = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("top").alias("tops"))
        far = _ranked(_pass(blocks, own.join(tops, "vec_id"), scale, lambda *x: _negatives(*x, negatives, percent)), negatives)
        both = near.join(far, ["anchor_id", "top"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), F.col("top").alias("positive_score"), F.col("score").alias("negative_score"))
        result = both if result is None else result.union(both)
    return result
