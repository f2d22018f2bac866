"""Reading register tables stored as Parquet, one folder or file per table.

Tables are read with their declared schema so that a partition column written
as `region=50` comes back as bigint, never as an inferred int, and so that a
table written by an older run with fewer columns still lines up.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreg import schemas


def table_path(root: str, name: str) -> str:
    """Location of table `name` under `root`: `<root>/<name>.parquet`, else `<root>/<name>`."""
    root = root.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    if "://" in root and not root.startswith("file:"):
        return candidate
    local = candidate.removeprefix("file:")
    return candidate if os.path.exists(local) else f"{root}/{name}"


def read_table(spark: SparkSession, root: str, name: str, path: str | None = None) -> DataFrame:
    """Read register table `name` with its declared schema and column order."""
    schema = schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(path or table_path(root, name))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


class Register:
    """The register tables under one root folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.table(name)
        raise AttributeError(name)


class StoredRegister(Register):
    """Regional tables from a store, region-partitioned and kept up to date; all others from `register`."""

    def __init__(self, spark: SparkSession, store: str, register: Register):
        super().__init__(spark, store)
        self.register = register

    def table(self, name: str) -> DataFrame:
        if name not in schemas.REGIONAL:
            return self.register.table(name)
        return read_table(self.spark, self.root, name, f"{self.root}/{name}")
