"""Language identification by unigram piece models, summed over all segmentations.

A word's probability in a language is the sum, over every way to cut it into pieces
of a fixed public vocabulary, of the product of the pieces' probabilities (forward
algorithm). Pieces never cross words, so each distinct word is scored once a block
and a text's score is the sum over its words. Piece probabilities are learned by
expectation maximisation from labelled texts.

Words are runs of letters in lower case; runs longer than MAX_WORD letters are scored
in parts. Other characters say nothing about the language.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adreg.llm.tables import sampled
from adreg.llm.text import Block, blocks, mix, prefix_sums, span_hashes

MAX_WORD = 24
MAX_PIECE = 8
UNKNOWN = "und"
_BLOCK = 400_000
_WORD_START = 0x2581  # the vocabulary's mark for a piece at the start of a word


def piece_vocabulary(path: str | None = None) -> list[str]:
    """Pieces of a sentencepiece model, lower-cased. Default: piece_bpe_32k.model in $TOKENIZER_DIR."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if 0 < len(p) <= MAX_PIECE and p.lstrip(chr(_WORD_START)).isalpha()})


@cache
def _letters() -> np.ndarray:
    """For each code point: its lower-case letter, or 0."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for i in range(0x32000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def _letter_words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letters of a block, starts and ends of its words, and the text that holds each word."""
    chars = _letters()[np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)]
    leads = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    offsets = leads[block.offsets]
    inside = chars != 0
    edge = np.zeros(len(chars) + 1, dtype=bool)
    edge[offsets] = True
    shifted = np.concatenate([[False], inside])
    starts = np.flatnonzero(inside & (~shifted[:-1] | edge[:-1]))
    ends = np.flatnonzero(inside & (~np.concatenate([inside[1:], [False]]) | edge[1:])) + 1
    parts = -(-(ends - starts) // MAX_WORD)
    if parts.max(initial=1) > 1:
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + nth * MAX_WORD
        ends = np.minimum(starts + MAX_WORD, np.repeat(ends, parts))
    return chars, starts, ends, np.searchsorted(offsets, starts, side="right") - 1


class Lattice:
    """All vocabulary pieces within some words: piece[length][word, end], -1 where there is none."""

    def __init__(self, keys: np.ndarray, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.order = np.argsort(starts - ends, kind="stable")  # longest first
        starts, sizes = starts[self.order], (ends - starts)[self.order]
        self.n, self.sizes = len(starts), sizes
        # each word follows its start mark
        self.width = int(sizes.max(initial=0)) + 1
        grid = np.zeros((self.n, self.width), dtype=np.uint64)
        grid[:, 0] = _WORD_START
        at = np.arange(self.width - 1)
        grid[:, 1:] = np.where(at < sizes[:, None], chars[np.minimum(starts[:, None] + at, len(chars) - 1)], 0) if self.n else 0
        self.longer = [int(np.searchsorted(-sizes, -end, side="right")) for end in range(self.width)]
        flat = prefix_sums(mix(grid.ravel()))
        slots = _slots(keys)
        self.pieces: dict[tuple[int, int], np.ndarray] = {}
        for end in range(1, self.width + 1):
            rows = np.arange(self.longer[end - 1]) * self.width
            for size in range(1, min(end, MAX_PIECE) + 1):
                self.pieces[end, size] = _find(keys, slots, span_hashes(flat, rows + end - size, rows + end))


def _slots(keys: np.ndarray) -> np.ndarray:
    """First key of each of 2**18 equal hash ranges."""
    return np.searchsorted(keys, np.arange(1 << 18, dtype=np.uint64) << np.uint64(46))


def _find(keys: np.ndarray, slots: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = slots[wanted >> np.uint64(46)]
    found = np.full(len(wanted), len(keys), dtype=np.int32)
    for _ in range(int(np.diff(slots, append=len(keys)).max())):
        here = np.minimum(at, len(keys) - 1)
        found = np.where(keys[here] == wanted, here.astype(np.int32), found)
        at = at + 1
    return found


@dataclass
class LanguageModel:
    """Piece probabilities for each language; the last column stands for no piece."""

    languages: list[str]
    keys: np.ndarray
    probabilities: np.ndarray
    unknown: float = 1e-9  # of a letter outside the vocabulary

    def forward(self, lattice: Lattice, language: int) -> np.ndarray:
        """alpha[end, word]: probability of the word's first `end` characters."""
        p = self.probabilities[language]
        alpha = np.zeros((lattice.width + 1, lattice.n))
        alpha[0] = 1
        for end in range(1, lattice.width + 1):
            n = lattice.longer[end - 1]
            total = alpha[end - 1, :n] * self.unknown
            for size in range(1, min(end, MAX_PIECE) + 1):
                total += alpha[end - size, :n] * p[lattice.pieces[end, size]]
            alpha[end, :n] = total
        return alpha

    def word_scores(self, lattice: Lattice) -> np.ndarray:
        """Log probability of each word in each language."""
        scores = np.empty((len(self.languages), lattice.n))
        for k in range(len(self.languages)):
            alpha = self.forward(lattice, k)
            scores[k, lattice.order] = np.log(alpha[lattice.sizes + 1, np.arange(lattice.n)])
        return scores

    def expected(self, lattice: Lattice, language: int, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece over all segmentations of the counted words."""
        p, counts = self.probabilities[language], counts[lattice.order]
        alpha = self.forward(lattice, language)
        every = np.arange(lattice.n)
        beta = np.zeros_like(alpha)
        beta[lattice.sizes + 1, every] = counts / alpha[lattice.sizes + 1, every]
        used = np.zeros(len(p))
        for end in range(lattice.width, 0, -1):
            n = lattice.longer[end - 1]
            beta[end - 1, :n] += beta[end, :n] * self.unknown
            for size in range(1, min(end, MAX_PIECE) + 1):
                piece = lattice.pieces[end, size]
                onward = beta[end, :n] * p[piece]
                used += np.bincount(piece, alpha[end - size, :n] * onward, minlength=len(p))
                beta[end - size, :n] += onward
        return used


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch.column("lang").unique():
            mine = batch.filter(pc.equal(batch.column("lang"), lang))
            for block in blocks(mine.column("text"), _BLOCK):
                chars, starts, ends, _ = _letter_words(block)
                _, first, counts = np.unique(span_hashes(prefix_sums(mix(chars.astype(np.uint64))), starts, ends), return_index=True, return_counts=True)
                words = [chars[a:b].tobytes().decode("utf-32-le") for a, b in zip(starts[first], ends[first], strict=True)]
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang.as_py()] * len(words), pa.string()), "word": pa.array(words, pa.string()), "n": counts})


def train(labelled: DataFrame, vocabulary: list[str] | None = None, texts: int = 1000, rounds: int = 4) -> LanguageModel:
    """Learn piece probabilities from the `text` and `lang` columns of a sample of labelled rows.

    `texts` bounds the expected number of sampled rows for each language, and so what reaches
    the driver (their distinct words). Rows without a language or text are left out.
    """
    rows = sampled(labelled.select("text", "lang").where("lang IS NOT NULL"), texts, "lang")
    counted = rows.mapInArrow(_word_counts, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).toPandas()
    vocabulary = vocabulary or piece_vocabulary()
    data = np.frombuffer("".join(vocabulary).encode("utf-32-le"), dtype=np.uint32)
    ends = np.cumsum([len(p) for p in vocabulary])
    keys = np.unique(span_hashes(prefix_sums(mix(data.astype(np.uint64))), np.concatenate([[0], ends[:-1]]), ends))
    languages = sorted(counted["lang"].unique())
    even = np.full((len(languages), len(keys) + 1), 1 / max(1, len(keys)))
    even[:, -1] = 0
    model = LanguageModel(languages, keys, even)
    for k, lang in enumerate(languages):
        own = counted[counted["lang"] == lang]
        chars = np.frombuffer("".join(own["word"]).encode("utf-32-le"), dtype=np.uint32)
        ends = np.cumsum(own["word"].str.len().to_numpy())
        lattice = Lattice(keys, chars, np.concatenate([[0], ends[:-1]]), ends)
        for _ in range(rounds):
            used = model.expected(lattice, k, own["n"].to_numpy(dtype=float))
            used[:-1] += 0.01
            used[-1] = 0
            model.probabilities[k] = used / used.sum()
    return model


def identify(model: LanguageModel, text: str | Column) -> Column:
    """Struct of the most likely language of a text, `lang`, and its posterior probability, `score`.

    Null texts and texts without a letter get `und` and 0. Equally likely languages
    go to the first by name.
    """
    session = SparkSession.active().sparkContext
    shared = session.broadcast(model)  # 32,000 pieces at most for each language

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for texts in batches:
            best, score = [np.zeros(0, dtype=int)], [np.zeros(0)]
            for block in blocks(texts, _BLOCK):
                chars, starts, ends, text = _letter_words(block)
                hashes = span_hashes(prefix_sums(mix(chars.astype(np.uint64))), starts, ends)
                _, first, word = np.unique(hashes, return_index=True, return_inverse=True)
                by_word = model.word_scores(Lattice(model.keys, chars, starts[first], ends[first]))
                total = np.stack([np.bincount(text, x[word], minlength=block.n) for x in by_word]) if model.languages else np.zeros((1, block.n))
                top = total.argmax(axis=0)
                sure = 1 / np.exp(total - total.max(axis=0)).sum(axis=0)
                silent = np.bincount(text, minlength=block.n) == 0 if model.languages else np.ones(block.n, dtype=bool)
                best.append(np.where(silent, len(model.languages), top))
                score.append(np.where(silent, 0.0, sure))
            yield pa.StructArray.from_arrays([pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(score))], names=["lang", "score"])

    return F.arrow_udf(judge, "lang string, score double")(text)


def predicted_languages(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Predicted language of every document of `root`; documents of one hash class in four are held out of training."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(documents.where(~held_out), piece_vocabulary(vocabulary))
    found = documents.select("doc_id", held_out.alias("held_out"), identify(model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
