"""Quality classifier: ordinal regression on graded ratings.

A cumulative-link model gives every text one latent score, the sum of the weights of
its hashed features, and places ordered thresholds on it: P(grade <= k) is
sigmoid(threshold[k] - score). All grades share the weights. Selection uses the
expected grade or the probability of reaching a grade.

Features are the distinct words of a text in lower case and their first PREFIX bytes,
its runs of punctuation, and whether a word follows itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adreg.llm.tables import sampled
from adreg.llm.text import Block, blocks, mix

BUCKETS = 1 << 18
PREFIX = 5
_KIND = np.ones(256, dtype=np.uint8)  # 0: space, 1: letters and digits, 2: punctuation
_KIND[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = 2
_KIND[: 0x21] = 0


def _features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text and feature, sorted by text."""
    block = block.lowered()
    kinds = _KIND[block.data]
    edge = np.zeros(len(kinds) + 1, dtype=bool)
    edge[block.offsets] = True
    edge[1:-1] |= kinds[1:] != kinds[:-1]
    bounds = np.flatnonzero(edge)
    starts, ends = bounds[:-1], bounds[1:]
    filled = kinds[starts] != 0 if len(starts) else np.zeros(0, dtype=bool)
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(block.offsets, starts, side="right") - 1
    hashes = block.hashes(starts, ends)
    words = kinds[starts] == 1 if len(starts) else np.zeros(0, dtype=bool)
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]) & words[1:]) + 1
    long = np.flatnonzero(words & (ends - starts > PREFIX))
    stems = mix(block.hashes(starts[long], starts[long] + PREFIX))  # apart from whole words of PREFIX bytes
    ids = np.concatenate([hashes >> np.uint64(46), stems >> np.uint64(46), np.zeros(len(again), dtype=np.uint64)]).astype(np.int64)
    pairs = np.unique(np.concatenate([text, text[long], text[again]]) * BUCKETS + ids)
    return pairs // BUCKETS, pairs % BUCKETS


@dataclass
class OrdinalModel:
    """`weights` of the hashed features and increasing `thresholds` between the grades 0, 1, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each threshold k (rows) and score (columns)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[:, None] - scores, -50, 50)))


def _feature_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grades, done = batch.column("grade"), 0
        for block in blocks(batch.column("text")):
            text, ids = _features(block)
            bounds = np.searchsorted(text, np.arange(block.n + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([grades.slice(done, block.n), lists], names=["grade", "ids"])
            done += block.n


def train(rated: DataFrame, texts: int = 8000, steps: int = 1000, min_texts: int = 4, rate: float = 0.1, decay: float = 1e-3) -> OrdinalModel:
    """Fit the model to the columns `text` and `grade` (0, 1, ...) of rated rows.

    `texts` bounds the expected number of sampled rows; only their feature numbers
    reach the driver. `steps` is the least number of batches of 64 texts to learn from. Features of fewer than `min_texts` sampled texts are ignored.
    Rows without a text or grade are left out.
    """
    rated = rated.select("text", F.col("grade").cast("int").alias("grade")).where("text IS NOT NULL AND grade IS NOT NULL")
    sample = sampled(rated, texts).mapInArrow(_feature_lists, "grade int, ids array<int>").toArrow().combine_chunks()
    grade = sample.column("grade").to_numpy().astype(np.int64)
    lists = sample.column("ids").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy()) if len(lists) else np.zeros(0, dtype=int)
    ids = lists.flatten().to_numpy().astype(np.int64) if len(lists) else np.zeros(0, dtype=np.int64)
    common = np.bincount(ids, minlength=BUCKETS) >= min_texts
    row = np.repeat(np.arange(len(grade)), sizes)[common[ids]]
    ids = ids[common[ids]]
    bounds = np.searchsorted(row, np.arange(len(grade) + 1))

    levels = int(grade.max(initial=1))
    below = np.array([(np.sum(grade <= k) + 1) / (len(grade) + 2) for k in range(levels)])
    model = OrdinalModel(np.zeros(BUCKETS), np.log(below / (1 - below)))
    seen, moved = np.full(BUCKETS, 1e-6), np.full(levels, 1e-6)
    random = np.random.default_rng(0)
    batches = max(1, len(grade) // 64)
    for _ in range(-(-steps // batches)):
        for batch in np.array_split(random.permutation(len(grade)), batches):
            picked = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in batch]) if len(batch) else batch
            own, at = ids[picked], np.repeat(np.arange(len(batch)), bounds[batch + 1] - bounds[batch])
            score = np.bincount(at, model.weights[own], minlength=len(batch))
            above = np.vstack([np.ones(len(batch)), model.at_least(score), np.zeros(len(batch))])
            high, low = above[grade[batch], np.arange(len(batch))], above[grade[batch] + 1, np.arange(len(batch))]
            slope = 1 - (1 - low) - (1 - high)
            used, place = np.unique(own, return_inverse=True)
            step = np.bincount(place, slope[at], minlength=len(used)) + decay * len(batch) * model.weights[used]
            seen[used] += step**2
            model.weights[used] -= rate * step / np.sqrt(seen[used])
            share_of = np.maximum(high - low, 1e-9)
            pull = np.array([np.sum(np.where(grade[batch] == k, -low * (1 - low) / share_of, 0) + np.where(grade[batch] == k + 1, high * (1 - high) / share_of, 0)) for k in range(levels)])
            moved += pull**2
            model.thresholds = np.sort(model.thresholds - rate * pull / np.sqrt(moved))
    return model


def grade(model: OrdinalModel, text: str | Column) -> Column:
    """Struct for a text: `expected_grade`, and `at_least`, the probabilities of grade 1 or more, 2 or more, ...

    A null or empty text has no features and so the model's base score.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)  # BUCKETS weights

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for texts in batches:
            scores = [np.zeros(0)]
            for block in blocks(texts):
                at, ids = _features(block)
                scores.append(np.bincount(at, model.weights[ids], minlength=block.n))
            tails = model.at_least(np.concatenate(scores))
            bounds = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * len(tails))
            yield pa.StructArray.from_arrays([pa.array(tails.sum(axis=0)), pa.ListArray.from_arrays(bounds, pa.array(tails.T.ravel()))], names=["expected_grade", "at_least"])

    return F.arrow_udf(judge, "expected_grade double, at_least array<double>")(text)


def rated_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Text and grade of labelled documents: 0 toxic, 1 of low quality, 2 good."""
    labels = labels.where("quality IS NOT NULL AND toxic IS NOT NULL").select(
        "doc_id", F.when(F.col("toxic") == 1, 0).otherwise(1 + F.col("quality")).alias("grade"))
    return documents.select("doc_id", "text").join(labels, "doc_id").select("text", "grade")


def graded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document of `root` with its expected grade and the probability that it is good; `kept` from one half."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = train(rated_documents(documents, spark.read.parquet(f"{root}/labels.parquet")))
    found = documents.select("doc_id", grade(model, "text").alias("found"))
    good = F.element_at("found.at_least", -1)
    return found.select("doc_id", "found.expected_grade", good.alias("p_good"), (good >= 0.5).alias("kept"))
