"""From raw documents to packed training sequences, in five stages.

Every stage reads what the one before it kept, written as Parquet in the shared folder.
All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreg.llm import decontamination, language_id, near_dedup, packing, substring_dedup, suffix_dedup
from adreg.llm.tables import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts in which a learned language is recognised."""
    model = language_id.train(docs)
    return docs.where(language_id.identify(model, "text")["lang"] != language_id.UNKNOWN)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.without_near_duplicates(docs)


def repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later copies of passages of more than 50 words, and of long strings of fewer words, out of the texts."""
    docs = stored(suffix_dedup.without_later_copies(docs), "without-long-strings")
    docs = substring_dedup.without_later_passages(docs, words=51)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts that contain no item of the benchmark."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return docs.where(F.size(decontamination.item_matches(items, "text")) == 0)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every token of the remaining texts its place in a training sequence."""
    return packing.pack_texts(docs)


STAGES = [
    ("language ID", known_language),
    ("near duplicates", near_duplicates),
    ("repeated strings", repeated_strings),
    ("benchmark decontamination", benchmark_items),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
