"""Register storage: typed tables created up front, region partitions, key-sorted layout.

Regional tables are partitioned by region and, inside a region, sorted by their
lookup keys (the keys the directory and roll-up jobs filter and join on), so a
lookup of one object reads one region folder and, thanks to Parquet min/max
statistics, few row groups in it. Keys a table is not sorted by have Bloom filters.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreg import schemas
from adreg.sources.register import Register
from adreg.sources.sinks import LOOKUP_KEYS, SECOND_KEYS, read_back, write_clustered
from adreg.session import work_dir

REGIONAL_TABLES = ["addressobjects", "adm_hierarchy", "mun_hierarchy", "houses", "houses_params", "addr_obj_params"]


def _ddl_columns(name: str) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.TABLES[name].fields)


def create_register_tables(spark: SparkSession, database: str, location: str,
                           names: Sequence[str] = tuple(REGIONAL_TABLES) + tuple(schemas.DICTIONARIES)) -> list[str]:
    """Create the typed register tables if they do not exist yet; regional ones by region.

    Existing tables keep their data. Returns the qualified table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    created = []
    for name in names:
        part = " PARTITIONED BY (region)" if name in schemas.REGIONAL else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({_ddl_columns(name)}) USING parquet"
                  f"{part} LOCATION '{location.rstrip('/')}/{name}'")
        created.append(f"`{database}`.`{name}`")
    return created


def append_load(df: DataFrame, table: str) -> None:
    """Full load with no existence check: rows are appended as they come.

    Inserts are positional and a partitioned table keeps `region` last, so the
    columns are put in the table's own order first.
    """
    order = df.sparkSession.table(table).columns
    df.select(*order).write.insertInto(table, overwrite=False)


def register_layout(spark: SparkSession, reg: Register, store: str,
                    tables: Sequence[str] = tuple(REGIONAL_TABLES)) -> dict[str, str]:
    """Write the regional tables partitioned by region and sorted by lookup keys inside each."""
    paths = {}
    for t in tables:
        paths[t] = f"{store}/{t}"
        write_clustered(reg.table(t), paths[t], LOOKUP_KEYS[t], SECOND_KEYS.get(t, ()))
    return paths


def scan_region(spark: SparkSession, table_path: str, table: str, region: int) -> DataFrame:
    """Rows of one region of a region-partitioned table; the filter prunes to that folder."""
    return read_back(spark, table_path, schemas.TABLES[table]).where(F.col("region") == region)


# Jobs over a register folder -------------------------------------------------------------

def create_register_tables_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Create the tables (twice, to show it is safe), load the register into them, count rows."""
    out = out or work_dir(spark, "register_tables")
    database = f"adreg_{uuid.uuid4().hex[:10]}"
    reg = Register(spark, root)
    names = REGIONAL_TABLES + ["housetypes", "addhousetypes", "paramtypes", "objectlevels"]
    create_register_tables(spark, database, out, names)
    create_register_tables(spark, database, out, names)
    for name in names:
        append_load(reg.table(name), f"`{database}`.`{name}`")
    counts = [spark.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), F.lit(name in schemas.REGIONAL).alias("partitioned"), "rows")
              for name in names]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def register_layout_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Lay out all six regional tables; return houses_params read back with declared types."""
    out = out or work_dir(spark, "register_layout")
    paths = register_layout(spark, Register(spark, root), out)
    return read_back(spark, paths["houses_params"], schemas.HOUSES_PARAMS)


def region_partition_scan_job(spark: SparkSession, root: str, region: int = 50, out: str | None = None) -> DataFrame:
    """Lay out one region's house attributes as its partition, then read that partition alone."""
    out = f"{out or work_dir(spark, 'region_partition_scan')}/houses_params"
    write_clustered(Register(spark, root).houses_params.where(F.col("region") == region), out, LOOKUP_KEYS["houses_params"])
    return scan_region(spark, out, "houses_params", region)
