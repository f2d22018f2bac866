"""Writing register tables and job results.

Regional tables are written partitioned by `region`, so that per-region reads prune
to one folder and a refresh of some regions rewrites only their folders
(dynamic partition overwrite). Rows are laid out by their lookup keys inside each
region so Parquet min/max statistics let key lookups skip most row groups.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lookup keys after `region`, per regional table: the sort order inside each region.
LOOKUP_KEYS = {
    "addressobjects": ["objectid", "isactive"],
    "adm_hierarchy": ["objectid", "isactive"],
    "mun_hierarchy": ["objectid", "isactive"],
    "addr_obj_params": ["typeid", "objectid"],
    "houses_params": ["typeid", "objectid", "startdate", "enddate"],
    "houses": ["id"],
    "house_directory": ["zip_code", "addr_objectid", "housenum"],
    "street_postcodes": ["zip_code"],
}
# Keys that tables are also looked up by, though not sorted by them.
SECOND_KEYS = {"houses": ["objectid"], "houses_params": ["objectid"], "addr_obj_params": ["objectid"]}


def second_key_options(columns: Sequence[str]) -> dict[str, str]:
    """Parquet options that keep a Bloom filter of each column, so that lookups skip row groups without the value.

    Filters are as small as their values allow, and left out where a dictionary of the values serves as well.
    """
    if not columns:
        return {}
    return {f"parquet.bloom.filter.enabled#{c}": "true" for c in columns} | {"parquet.bloom.filter.adaptive.enabled": "true"}


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever storage `path` names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                mode: str = "overwrite", sort_within: Sequence[str] | None = None, second_keys: Sequence[str] = ()) -> None:
    """Write `df` as Parquet; with `partition_by`, one folder per value.

    "overwrite" replaces the whole table, whatever the session's partition overwrite mode.
    """
    out = df
    if partition_by:
        # Cluster rows of one partition value together without shuffling on it alone:
        # the key columns spread a large region over many tasks.
        cluster = list(partition_by) + list(sort_within or [])
        out = out.repartitionByRange(*cluster) if sort_within else out
        out = out.sortWithinPartitions(*cluster)
    elif sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode(mode).option("partitionOverwriteMode", "static").options(**second_key_options(second_keys))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_clustered(df: DataFrame, path: str, keys: Sequence[str], second_keys: Sequence[str] = ()) -> None:
    """Partition by region and sort inside each region by `keys`, for lookups by these and by `second_keys`.

    `repartitionByRange` on `(region, *keys)` samples the key distribution, so a
    region holding a large share of rows is spread over several sorted files.
    """
    write_table(df, path, partition_by=["region"], sort_within=keys, second_keys=second_keys)


def replace_regions(df: DataFrame, path: str, sort_within: Sequence[str] | None = None, second_keys: Sequence[str] = ()) -> None:
    """Overwrite only the region folders present in `df`; other regions stay untouched."""
    out = df.sortWithinPartitions("region", *(sort_within or []))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**second_key_options(second_keys))
     .partitionBy("region").parquet(path))


def empty_regions(spark: SparkSession, path: str, regions: Sequence[int], schema: T.StructType) -> None:
    """Take all rows of `regions` out of a region-partitioned table; regions it lacks are skipped."""
    held = [int(r) for r in regions if exists(spark, f"{path}/region={int(r)}")]
    if not held:
        return
    suffix = uuid.uuid4().hex[:12]
    table, no_rows = f"adreg_refresh_{suffix}", f"adreg_refresh_empty_{suffix}"
    columns = [f for f in schema.fields if f.name != "region"]
    spark.createDataFrame([], T.StructType(columns)).createOrReplaceTempView(no_rows)
    names = ", ".join(f"`{f.name}`" for f in columns)
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    try:
        for region in held:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (region = {region}) SELECT {names} FROM {no_rows}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.dropTempView(no_rows)


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table with its declared schema and column order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name) for f in schema.fields])


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 100_000,
               properties: dict | None = None) -> None:
    """Replace a relational table with `df`, sending rows in batches of `batch_size`.

    Each task opens its own connection, so the number of concurrent connections is
    the number of partitions; coalesce first if the database limits them.
    """
    writer = (df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).option("truncate", "false"))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
