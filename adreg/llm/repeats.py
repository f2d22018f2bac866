"""Equal windows anywhere in a corpus, found by exchanging their hashes.

A task hashes the windows of its texts and sends them on in sorted blocks, one for each
bucket of the hash space, in a few bytes a window. All windows of one hash meet in one
bucket, and what is found there goes back to its documents in the same form. A task sends at most two windows of one hash: those beyond are settled on
the spot, so a passage in a third of all texts is no hot spot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adreg.llm.tables import stored
from adreg.llm.text import BLOCK_BYTES, Block, blocks, mix

CHUNK = 400_000  # windows that a task sorts at once, and about as many as a bucket gets
_KEY_BITS = np.uint64(40)  # besides the bucket's
_TEXT = "_doc long, _copy long"


def identified(documents: DataFrame) -> DataFrame:
    """doc_id, text and the other columns as `_rest`, with _doc and _copy, which name a document and order documents.

    Rows that share a doc_id and a text are one document. Different texts of one doc_id
    are told apart, and ordered, by a hash of the text. A null doc_id comes first.
    """
    rest = [F.col(f"`{c}`") for c in documents.columns if c not in ("doc_id", "text")]
    documents = documents.select("doc_id", "text", F.struct(*(rest or [F.lit(0).alias("none")])).alias("_rest"))
    again = stored(documents.groupBy("doc_id").agg(F.count("*").alias("_n")).where("_n > 1").select(F.col("doc_id").alias("_id")), "repeated-ids")
    copy = F.lit(0).cast("long")
    if not again.isEmpty():
        documents = documents.join(again, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
        copy = F.when(F.coalesce("_id", "doc_id").isNull() | F.col("_id").isNotNull(), F.xxhash64("text")).otherwise(copy)
    return documents.select("doc_id", "text", "_rest", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("_doc"), copy.alias("_copy"))


@dataclass
class Windows:
    """Windows with their hash, a second hash that may tell them apart, their document, and a payload."""

    key: np.ndarray
    other: np.ndarray
    doc: np.ndarray
    copy: np.ndarray
    value: np.ndarray

    def __getitem__(self, at: np.ndarray | slice) -> Windows:
        return Windows(*(x[at] for x in vars(self).values()))

    @staticmethod
    def joined(parts: list[Windows]) -> Windows:
        return Windows(*(np.concatenate(x) for x in zip(*(vars(p).values() for p in parts), strict=True)))

    def same(self) -> tuple[np.ndarray, np.ndarray]:
        """For windows in order: whether each has the key, and also the second hash, of the one before it."""
        n = len(self.key)
        key = np.append(False, self.key[1:] == self.key[:-1])[:n]
        return key, key & np.append(False, self.other[1:] == self.other[:-1])[:n]

    def shared(self) -> Windows:
        """The windows whose key occurs more than once, ordered by both hashes, document and payload; repeated rows count once."""
        ranked = self[np.argsort(self.key)]
        same, _ = ranked.same()
        ranked = ranked[same | np.append(same[1:], False)[: len(same)]]
        ranked = ranked[np.lexsort((ranked.value, ranked.copy, ranked.doc, ranked.other, ranked.key))]
        again = np.all([x[1:] == x[:-1] for x in vars(ranked).values()], axis=0)
        return ranked[~np.append(False, again)[: len(ranked.key)]]

    def copies(self) -> tuple[np.ndarray, np.ndarray]:
        """For windows in order: whether a window of the same key and second hash comes before, and after."""
        _, before = self.same()
        return before, np.append(before[1:], False)[: len(before)]


def high_bits(hashes: np.ndarray) -> np.ndarray:
    """The bits of a hash that are not sent as its key: as second hash they make it whole again."""
    return hashes >> _KEY_BITS


def _pack(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, without those that are always zero; the shuffle compresses them well."""
    values = values.astype(np.uint64, copy=False)
    base = values.min(initial=np.uint64(2**64 - 1))
    values = values - base
    width = -(-int(values.max(initial=0)).bit_length() // 8)
    return int(base).to_bytes(8, "little") + values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8, offset=8).reshape(-1, n)
    values = np.zeros((n, 8), dtype=np.uint8)
    values[:, : len(planes)] = planes.T
    return values.view(np.uint64).ravel() + np.uint64(int.from_bytes(data[:8], "little"))


_SENT = ("key", "other", "doc", "copy", "value")
_SCHEMA = "bucket long, n long, settled boolean, " + ", ".join(f"{c} binary" for c in _SENT)
_ORDERED = np.uint64(1 << 63)  # turns the order of signed numbers into that of unsigned ones


def _rows(parts: list[tuple[int, bool, Windows]]) -> pa.RecordBatch:
    columns = {"bucket": pa.array([p[0] for p in parts], pa.int64()), "n": pa.array([len(p[2].key) for p in parts], pa.int64()), "settled": pa.array([p[1] for p in parts], pa.bool_())}
    columns |= {c: pa.array([_pack(getattr(p[2], c)) for p in parts], pa.binary()) for c in _SENT}
    return pa.RecordBatch.from_pydict(columns)


def _send(windows: Windows, buckets: int) -> pa.RecordBatch:
    shared = windows.shared()
    _, same = shared.same()
    third = same & np.append(False, same[:-1])[: len(same)]
    parts = [(int(mix(windows.doc[:1] ^ windows.key[:1])[0]) % buckets, True, shared[third])] if third.any() else []  # any bucket, but not the same for all tasks
    if parts:
        single = windows[np.argsort(windows.key)]
        before, _ = single.same()
        windows = Windows.joined([single[~(before | np.append(before[1:], False))], shared[~third]])
    bucket = ((windows.key >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    windows.key = windows.key & ((np.uint64(1) << _KEY_BITS) - np.uint64(1))
    order = np.argsort(bucket << _KEY_BITS | windows.key) if buckets < 1 << 24 else np.lexsort((windows.key, bucket))
    windows, bucket = windows[order], bucket[order]
    bounds = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)])
    parts += [(int(bucket[a]), False, windows[a:b]) for a, b in zip(bounds, np.append(bounds[1:], len(bucket)), strict=False)]
    return _rows(parts)


Find = Callable[[Block, pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def exchange(texts: DataFrame, find: Find, settle: Callable[[Windows], Windows], windows: int, block_bytes: int = BLOCK_BYTES, merge: bool = False) -> DataFrame:
    """Values that `settle` chooses among windows of equal hash, for each document.

    `find` gives for a block, and its rows of `texts`, the text number, key, second hash and
    value of its windows. `settle` gets the windows that share a key, ordered by key,
    second hash, document and value, and returns those to report. Windows of which the
    task has sent two with both hashes equal are reported as they are. `windows` is about how many there are. Returns _doc, _copy and the array `found`;
    with `merge` its values are spans, and overlapping and adjacent ones become one.
    """
    homes = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), windows // (8 * CHUNK))
    buckets = max(homes, windows // CHUNK + 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            done = 0
            ids = [batch.column(c).to_numpy().view(np.uint64) ^ _ORDERED for c in ("_doc", "_copy")]
            for block in blocks(batch.column("text"), block_bytes):
                text, key, other, value = find(block, batch.slice(done, block.n))
                waiting.append(Windows(key, other, ids[0][done + text], ids[1][done + text], value.astype(np.uint64)))
                done += block.n
                if sum(len(w.key) for w in waiting) >= CHUNK:
                    yield _send(Windows.joined(waiting), buckets)
                    waiting = []
        if waiting:
            yield _send(Windows.joined(waiting), buckets)

    def meet(table: pa.Table) -> pa.Table:
        parts = {True: [], False: []}
        for row in table.to_pylist():
            parts[row["settled"]].append(Windows(*(_unpack(row[c], row["n"]) for c in _SENT)))
        found = parts[True]
        if parts[False]:
            found = [*found, settle(Windows.joined(parts[False]).shared())]
        found = Windows.joined(found)
        home = mix(found.doc ^ mix(found.copy)) % np.uint64(homes)
        order = np.argsort(home)
        found, home = found[order], home[order]
        bounds = np.flatnonzero(np.append(True, home[1:] != home[:-1])[: len(home)])
        return pa.Table.from_batches([_rows([(int(home[a]), True, found[a:b]) for a, b in zip(bounds, np.append(bounds[1:], len(home)), strict=False)])])

    def gather(table: pa.Table) -> pa.Table:
        found = Windows.joined([Windows(*(_unpack(row[c], row["n"]) for c in _SENT)) for row in table.to_pylist()])
        found = found[np.lexsort((found.value, found.copy, found.doc))]
        bounds = np.flatnonzero(np.append(True, (found.doc[1:] != found.doc[:-1]) | (found.copy[1:] != found.copy[:-1])))
        ids = [pa.array((x[bounds] ^ _ORDERED).view(np.int64)) for x in (found.doc, found.copy)]
        values = pa.ListArray.from_arrays(pa.array(np.append(bounds, len(found.key)).astype(np.int32)), pa.array(found.value.view(np.int64)))
        return pa.Table.from_arrays([*ids, _merged(values) if merge else values], names=["_doc", "_copy", "found"])

    sent = texts.drop("doc_id", "_rest").mapInArrow(send, _SCHEMA)
    met = sent.groupBy("bucket").applyInArrow(meet, _SCHEMA)
    return met.groupBy("bucket").applyInArrow(gather, f"{_TEXT}, found array<long>")


def with_found(documents: DataFrame, found: DataFrame, how: str = "left", limit: int = 2_000_000) -> DataFrame:
    """Join a stored table of arrays `found` to its documents, by broadcast if it has at most `limit` entries."""
    entries = found.agg(F.sum(F.size("found") + 2)).first()[0] or 0
    return documents.join(F.broadcast(found) if entries <= limit else found, ["_doc", "_copy"], how)


def lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of all entries of an array column, in order of row and value; null counts as empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.asarray(pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    row, values = np.repeat(np.arange(len(column)), sizes), column.flatten().to_numpy()
    order = np.lexsort((values, row))
    return row[order], values[order]


def span(start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Pack spans into one number each; `merged` and `covered` take these."""
    return start << 31 | length


def _merged(column: pa.Array) -> pa.Array:
    row, values = lists(column)
    starts = values >> 31
    ends = (row << 32) + starts + (values & (1 << 31) - 1)
    far = np.maximum.accumulate(ends)
    first = np.flatnonzero(np.append(True, (row << 32)[1:] + starts[1:] > far[:-1])[: len(row)])
    last = np.append(first[1:], len(row))[: len(first)] - 1
    out = span(starts[first], (far[last] & (1 << 32) - 1) - starts[first])
    bounds = np.searchsorted(row[first], np.arange(len(column) + 1))
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(out))


def merged(spans: str | Column) -> Column:
    """Merge the overlapping and adjacent spans of an array column."""
    def merge(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_merged, columns)

    return F.arrow_udf(merge, "array<long>")(spans)


def covered(column: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """For texts with `offsets` among some units, whether merged spans cover each unit."""
    row, spans = lists(column)
    change = np.zeros(offsets[-1] + 1, dtype=np.int8)
    starts = offsets[row] + (spans >> 31)
    change[starts] += 1
    np.subtract.at(change, starts + (spans & (1 << 31) - 1), 1)
    return np.cumsum(change[:-1], dtype=np.int8) > 0
