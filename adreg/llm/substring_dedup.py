"""Removal of word passages that occur earlier in the corpus, by fixed-block anchors.

Every text is a reference: its blocks of BLOCK words side by side are the index. Every
window of BLOCK words of every text probes it. A repeat of at least twice BLOCK words
holds a whole reference block, so hits mark all places where repeats can lie. There,
whole windows are compared, and neighbouring ones merge into maximal exact repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreg.llm.repeats import Windows, covered, exchange, high_bits, identified, lists, span, with_found
from adreg.llm.tables import stored
from adreg.llm.text import Block, blocks

_KEPT = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])
_KEPT_DDL = "n_words long, n_removed long, kept_text string"


def _anchors(block_words: int):
    def find(block: Block, _: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        at, hashes = block.windows(block_words)
        text = block.word_text[at]
        start = at - block.first_word[text]
        return text, hashes, np.zeros(len(at), dtype=np.uint64), start

    def settle(windows: Windows) -> Windows:
        """All windows whose hash a reference block has."""
        same, _ = windows.same()
        group = np.cumsum(~same) - 1
        indexed = np.zeros(len(group), dtype=bool)
        indexed[group[windows.value % np.uint64(block_words) == 0]] = True
        return windows[indexed[group]]

    return find, settle


def _repeats(words: int, block_words: int):
    def find(block: Block, rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        at, hashes = block.windows(words)
        text, hits = lists(rows.column("found"))
        hit = np.zeros(len(block.starts) + 1, dtype=np.int64)
        hit[block.first_word[text] + hits + 1] = 1
        hits_before = np.cumsum(hit)
        near = hits_before[at + words - block_words + 1] > hits_before[at]
        at, hashes = at[near], hashes[near]
        text = block.word_text[at]
        return text, hashes, high_bits(hashes), span(at - block.first_word[text], words)

    def settle(windows: Windows) -> Windows:
        """All but the first window of each hash."""
        earlier, _ = windows.copies()
        return windows[earlier]

    return find, settle


def _kept(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans in batches:
        parts, done = [], 0
        for block in blocks(texts):
            removed = covered(spans.slice(done, block.n), block.first_word)
            done += block.n
            kept = np.flatnonzero(~removed)
            text = block.word_text[kept]
            change = np.zeros(len(block.data) + 2, dtype=np.int8)
            change[block.starts[kept]] += 1
            gap = np.append(text[1:] == text[:-1], False)[: len(kept)]  # a word that another follows keeps a space
            np.subtract.at(change, block.ends[kept] + gap, 1)
            inside = np.cumsum(change[:-2], dtype=np.int8) > 0
            data = block.data.copy()
            data[block.ends[kept][gap]] = 0x20
            parts.append(_measured(block, removed, data, inside))
        yield pa.concat_arrays(parts) if parts else pa.array([], _KEPT)


def _cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Like `_kept`, but the white space between kept words stays as it is."""
    for texts, spans in batches:
        parts, done = [], 0
        for block in blocks(texts):
            removed = covered(spans.slice(done, block.n), block.first_word)
            done += block.n
            gone = np.flatnonzero(removed)
            text = block.word_text
            last = np.append(text[1:] != text[:-1], True)[: len(text)]
            until = np.where(last, block.ends, np.append(block.starts[1:], 0)[: len(text)])
            change = np.zeros(len(block.data) + 1, dtype=np.int8)
            change[block.starts[gone]] += 1
            np.subtract.at(change, until[gone], 1)
            parts.append(_measured(block, removed, block.data, np.cumsum(change[:-1], dtype=np.int8) == 0))
        yield pa.concat_arrays(parts) if parts else pa.array([], _KEPT)


def _measured(block: Block, removed: np.ndarray, data: np.ndarray, inside: np.ndarray) -> pa.StructArray:
    """Words, removed words and the bytes `inside` what is kept, for each text of a block."""
    offsets = np.append(0, np.cumsum(inside))[block.offsets]
    text = pa.LargeStringArray.from_buffers(block.n, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside])).cast(pa.string())
    sizes = pa.array(block.n_words), pa.array(np.bincount(block.word_text[removed], minlength=block.n))
    return pa.StructArray.from_arrays([*sizes, text], names=["n_words", "n_removed", "kept_text"])


def _with_spans(documents: DataFrame, words: int, block_words: int) -> DataFrame:
    """The documents as `identified`, with the merged spans of their later repeats as `found`."""
    texts = identified(documents)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    hits = stored(exchange(texts, *_anchors(block_words), windows=size // 5), "anchor-hits")
    repeats = exchange(with_found(texts, hits, "inner"), *_repeats(words, block_words), windows=size // 10, merge=True)  # merged there, as a step of its own needs a second Python worker for each task
    return with_found(texts, stored(repeats, "repeat-spans"))


def remove_repeats(documents: DataFrame, words: int = 20, block_words: int | None = None) -> DataFrame:
    """Drop every word in a window of `words` words that also starts earlier: in a smaller doc_id, or before in the text.

    Windows are judged on the input. Returns doc_id, n_words, n_removed and kept_text,
    the kept words joined by one space. Rows that repeat a doc_id and text are one
    document and get equal results; a null doc_id comes before all others. Null and
    empty texts have no words.
    """
    kept = F.arrow_udf(_kept, _KEPT_DDL)("text", "found")
    return _with_spans(documents, words, block_words or words // 2).select("doc_id", kept.alias("_kept")).select("doc_id", "_kept.*")


def without_later_passages(documents: DataFrame, words: int = 20) -> DataFrame:
    """`documents` with the later copies of passages of at least `words` words cut from `text`, all else as it is.

    Documents of which no word is left go, and so do those that had none.
    """
    cut = _with_spans(documents, words, words // 2).select("doc_id", "_rest", F.arrow_udf(_cut, _KEPT_DDL)("text", "found").alias("_kept"))
    own = {"doc_id": F.col("doc_id"), "text": F.col("_kept.kept_text").alias("text")}
    return cut.where("_kept.n_words > _kept.n_removed").select(*(own.get(c, F.col(f"_rest.`{c}`").alias(c)) for c in documents.columns))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents of `root` without their repeated passages of 20 words, as a digest of what is kept."""
    kept = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
