"""Removal of byte strings that occur more than once, by longest-previous-factor arrays.

The longest previous factor of a position is the longest string that starts there and
also somewhere earlier. Only factors of at least `length` bytes matter, so suffixes are
ordered by a fingerprint of their first `length` bytes, and equal ones by position: the
neighbour before in this order is the earlier match, the neighbour after the later one.

Not every position has to be ordered. Each window of `length` bytes has an anchor, its
smallest hash of half-length strings, and neighbouring windows share anchors. Windows
of one anchor are first compared all at once, by a hash of the string that they span.
Only at the borders of repeats, where one anchor has different spans, are single
positions ordered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreg.llm.repeats import Windows, covered, exchange, high_bits, identified, lists, merged, span, with_found
from adreg.llm.tables import stored
from adreg.llm.text import Block, blocks, mix, span_hashes

_BLOCK = 300_000  # bytes of text looked at together
_COUNT = 16  # bits of a payload for the number of windows; above them their start
_BORDER = np.uint64(1 << 62)  # marks windows to be ordered one by one


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of `width` values, from running minima within blocks of that width."""
    n = len(values) - width + 1
    rows = np.full(-(-len(values) // width) * width, np.uint64(2**64 - 1))
    rows[: len(values)] = values
    rows = rows.reshape(-1, width)
    onward = np.minimum.accumulate(rows, axis=1).ravel()
    backward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], onward[width - 1 : width - 1 + n])


def _spans(length: int, keep_first: bool):
    width = length // 2
    gram = length - width + 1

    def find(block: Block, rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        n = len(block.data)
        if n > 2 * _BLOCK and block.n == 1:  # a long text in slices that share all but one byte of a window
            found = []
            for at in range(0, n - length + 1, _BLOCK):
                text, *keys, value = find(block.part(at, at + _BLOCK + length - 1), rows)
                found.append((text, *keys, value + (at << _COUNT)))
            return tuple(np.concatenate(x) for x in zip(*found, strict=True))
        none = np.zeros(0, dtype=np.uint64)
        if n < length:
            return none.astype(np.int64), none, none, none
        at = np.arange(n - gram + 1)
        grams = span_hashes(block.byte_sums, at, at + gram)
        mask = np.uint64((1 << n.bit_length()) - 1)
        anchors = _sliding_min(grams & ~mask | at.astype(np.uint64), width) & mask
        whole = np.flatnonzero(np.repeat(block.offsets[1:], np.diff(block.offsets))[: len(anchors)] >= at[: len(anchors)] + length)
        if not len(whole):
            return none.astype(np.int64), none, none, none
        anchors = anchors[whole].astype(np.int64)
        first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        starts, counts, anchors = whole[first], np.diff(first, append=len(whole)), anchors[first]
        spans = mix(span_hashes(block.byte_sums, starts, starts + counts - 1 + length) + (anchors - starts).astype(np.uint64))
        text = np.searchsorted(block.offsets, starts, side="right") - 1
        # anchors are the smallest hashes, which would nearly all meet in the first buckets: their bits are spread again
        return text, mix(grams[anchors]), spans, (starts - block.offsets[text]) << _COUNT | counts

    def settle(windows: Windows) -> Windows:
        """Spans that occur again whole, and one of each kind where an anchor has several."""
        same_anchor, same_span = windows.same()
        again = np.append(same_span[1:], False)[: len(same_span)] & (not keep_first)
        group = np.cumsum(~same_anchor) - 1
        kinds = np.bincount(group, ~same_span)
        border = windows[~same_span & (kinds[group] > 1)]
        border.value = border.value | _BORDER
        return Windows.joined([windows[same_span | again], border])

    return find, settle


def _positions(length: int, keep_first: bool):
    def find(block: Block, rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        text, values = lists(rows.column("found"))
        values = values & (1 << 62) - 1
        counts = values & (1 << _COUNT) - 1
        text, starts = np.repeat(text, counts), np.repeat(values >> _COUNT, counts)
        starts = starts + np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = block.offsets[text] + starts
        hashes = np.zeros(len(at), dtype=np.uint64)
        for low in range(0, len(block.data) if len(at) else 0, 2 * _BLOCK):
            own = (at >= low) & (at < low + 2 * _BLOCK)
            if own.any():
                sums = block.part(low, low + 2 * _BLOCK + length).byte_sums
                hashes[own] = span_hashes(sums, at[own] - low, at[own] - low + length)
        return text, hashes, high_bits(hashes), span(starts, length)

    def settle(windows: Windows) -> Windows:
        earlier, later = windows.copies()
        return windows[earlier if keep_first else earlier | later]

    return find, settle


def _kept(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    names = ["n_bytes", "n_removed", "n_spans", "kept"]
    for texts, spans in batches:
        parts, done = [pa.array([], pa.struct([*((n, pa.int64()) for n in names[:3]), ("kept", pa.binary())]))], 0
        for block in blocks(texts):
            own = spans.slice(done, block.n)
            keep = ~covered(own, block.offsets)
            done += block.n
            bounds = np.append(0, np.cumsum(keep))[block.offsets]
            data = pa.Array.from_buffers(pa.binary(), block.n, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(block.data[keep])])
            sizes, runs = np.diff(block.offsets), np.bincount(lists(own)[0], minlength=block.n)
            parts.append(pa.StructArray.from_arrays([pa.array(sizes), pa.array(sizes - np.diff(bounds)), pa.array(runs), data], names=names))
        yield pa.concat_arrays(parts)


def _cut(documents: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """doc_id, the other columns as `_rest`, and `_kept` with the measures and bytes that stay."""
    texts = identified(documents)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    spans = stored(exchange(texts, *_spans(length, keep_first), windows=4 * size // length, block_bytes=_BLOCK), "anchor-spans")
    border = F.lit(int(_BORDER))
    single = spans.select("_doc", "_copy", F.filter("found", lambda x: x >= border).alias("found")).where(F.size("found") > 0)
    single = stored(single, "border-spans")
    whole = F.transform(F.filter("found", lambda x: x < border), lambda x: F.shiftleft(F.shiftright(x, _COUNT), 31) + x.bitwiseAND((1 << _COUNT) - 1) + length - 1)
    positions = exchange(with_found(texts, single, "inner"), *_positions(length, keep_first), windows=size // 10, block_bytes=_BLOCK)
    found = spans.select("_doc", "_copy", whole.alias("found")).union(positions).groupBy("_doc", "_copy").agg(F.flatten(F.collect_list("found")).alias("found"))
    removed = stored(found.select("_doc", "_copy", merged("found").alias("found")), "removed-spans")
    kept = F.arrow_udf(_kept, "n_bytes long, n_removed long, n_spans long, kept binary")("text", "found")
    return with_found(texts, removed).select("doc_id", "_rest", kept.alias("_kept"))


def remove_copies(documents: DataFrame, length: int = 400, keep_first: bool = True) -> DataFrame:
    """Drop every byte in a string of `length` bytes that also starts elsewhere.

    With `keep_first` the first copy stays, in order of doc_id and position; without it
    all copies go. Strings are judged on the input and never cross documents. Returns doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs) and kept, the remaining UTF-8 bytes.
    Rows that repeat a doc_id and text are one document and get equal results; a
    null doc_id comes first. Null texts count as empty.
    """
    return _cut(documents, length, keep_first).select("doc_id", "_kept.*")


def without_later_copies(documents: DataFrame, length: int = 400) -> DataFrame:
    """`documents` with the later copies of repeated strings cut from `text`, all other columns as they are.

    Documents of which nothing is left go. A character cut in two goes whole.
    """
    cut = _cut(documents, length, True).where("_kept.n_bytes > _kept.n_removed")
    text = F.regexp_replace(F.make_valid_utf8(F.col("_kept.kept").cast("string")), "\ufffd", "")
    own = {"doc_id": F.col("doc_id"), "text": text.alias("text")}
    return cut.select(*(own.get(c, F.col(f"_rest.`{c}`").alias(c)) for c in documents.columns))


def documents_without_copies(spark: SparkSession, root: str) -> DataFrame:
    """All documents of `root` without strings of 400 bytes that occur twice, as a digest of what is kept."""
    kept = remove_copies(spark.read.parquet(f"{root}/documents.parquet"), keep_first=False)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
