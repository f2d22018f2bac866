"""Postal directories: houses with their street and postcode, streets per postcode and
houses per street.

The base table matches each current house with its postcode valid on a date, its
direct parent in the municipal tree (at any level) and the decoded building types.
An external postcode-to-city lookup then names the city of each postcode, and the
list tables group by names, not ids, as printed directories do.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreg import schemas
from adreg.functions.expressions import house_label, tidy_separators, valid_at
from adreg.operators.hierarchy import active_edges, nearest_ancestor
from adreg.operators.lists import ordered_list
from adreg.operators.lookup import decode, scalar_lookup
from adreg.operators.skew import hot_keys, spread_join
from adreg.operators.versions import active_only, latest_version
from adreg.sources.register import Register
from adreg.sources.sinks import empty_regions, read_back, replace_regions, write_table
from adreg.session import work_dir

AS_OF = dt.date(2024, 10, 30)
# Earlier date that lists of renamed streets compare with.
RENAMED_SINCE = dt.date(2018, 1, 1)
POSTCODE = 5
DIRECTORY_COLUMNS = [f.name for f in schemas.HOUSE_DIRECTORY.fields]
# Object levels of cities and settlements, and of streets.
SETTLEMENT_LEVELS = (5, 6)
STREET_LEVEL = 8


def _in_regions(df: DataFrame, regions: Sequence[int] | None) -> DataFrame:
    return df if regions is None else df.where(F.col("region").isin(list(regions)))


def house_directory(houses: DataFrame, house_params: DataFrame, mun: DataFrame, objects: DataFrame,
                    housetypes: DataFrame, addhousetypes: DataFrame, as_of=AS_OF,
                    regions: Sequence[int] | None = None, keep_duplicates: bool = False,
                    house_objectid: int | None = None) -> DataFrame:
    """Each active house with its valid postcode, direct municipal parent and decoded types.

    Matches stay inside one region: an active house version, a postcode row valid on
    `as_of`, an active municipal edge of the house, an active municipal edge of its
    parent, and an active object version of that parent. By default identical result
    rows collapse; with `keep_duplicates` every combination of matching input rows is
    kept, so repeated edges, attributes or dictionary rows multiply the output.
    `house_objectid` restricts the houses to one object (a spot check).
    """
    h = _in_regions(houses, regions).where(F.col("isactive") == 1)
    p = _in_regions(house_params, regions).where((F.col("typeid") == POSTCODE) & valid_at(as_of))
    m = _in_regions(mun, regions).where(F.col("isactive") == 1)
    s = _in_regions(objects, regions).where(F.col("isactive") == 1)
    if house_objectid is not None:
        h = h.where(F.col("objectid") == house_objectid)
        p = p.where(F.col("objectid") == house_objectid)

    h = h.select("region", "objectid", "housenum", "housetype", "addtype1", "addnum1", "addtype2", "addnum2")
    p = p.select("region", "objectid", F.col("value").alias("zip_code"))
    child = m.select("region", "objectid", "parentobjid")
    parent_edge = m.select("region", F.col("objectid").alias("parentobjid"))
    parent = s.select("region", F.col("objectid").alias("parentobjid"), "typename", "name", "level")
    if not keep_duplicates:
        # Repeats collapse map-side before joining: many copies of one house, attribute
        # or edge row would otherwise all meet in one join task and multiply there.
        h, p, child, parent = h.distinct(), p.distinct(), child.distinct(), parent.distinct()
    parent = parent.join(parent_edge, ["region", "parentobjid"], "inner" if keep_duplicates else "left_semi")

    rows = h.join(p, ["region", "objectid"]).join(child, ["region", "objectid"])
    rows = decode(rows, housetypes, "housetype", "_housetype", dedupe=not keep_duplicates)
    rows = decode(rows, addhousetypes, "addtype1", "_addtype1", dedupe=not keep_duplicates)
    rows = decode(rows, addhousetypes, "addtype2", "_addtype2", dedupe=not keep_duplicates)
    rows = rows.select(
        "region", F.col("objectid").alias("h_objectid"), "parentobjid", "zip_code",
        F.col("_housetype").alias("housetype"), "housenum", F.col("_addtype1").alias("addtype1"), "addnum1",
        F.col("_addtype2").alias("addtype2"), "addnum2")
    # A parent with millions of houses is joined in several tasks. Every combination of rows is
    # kept or, distinct houses and parents giving distinct pairs, nothing is grouped after the join.
    if not keep_duplicates:
        rows = rows.distinct()
    keys = ["region", "parentobjid"]
    joined = spread_join(rows, parent, keys, ["h_objectid"], hot_keys(child, keys))
    return joined.withColumnRenamed("parentobjid", "addr_objectid").select(*DIRECTORY_COLUMNS)


def normalize_city_index(cities: DataFrame) -> DataFrame:
    """Set `zip_code` to the decimal text of `code` wherever `code` is present."""
    return cities.select("code", F.when(F.col("code").isNotNull(), F.col("code").cast("string"))
                         .otherwise(F.col("zip_code")).alias("zip_code"), "city_name")


def city_of(df: DataFrame, cities: DataFrame, zip_col: str, out: str) -> DataFrame:
    """Look up the city of `zip_col` in the normalised lookup; a used postcode held twice stops the job."""
    return scalar_lookup(df, cities, zip_col, "zip_code", "city_name", out, what="city lookup")


def attach_city(directory: DataFrame, cities: DataFrame, regions: Sequence[int] | None = None) -> DataFrame:
    """Stamp each directory row that has a house with the city of its postcode (null if none).

    With `regions`, only rows of those regions are stamped; the others keep the
    `city_name` they already have (null when the column is new).
    """
    looked = city_of(directory, cities, "zip_code", "_city")
    scope = F.col("h_objectid").isNotNull()
    if regions is not None:
        scope = scope & F.col("region").isin(list(regions))
    old = F.col("city_name") if "city_name" in directory.columns else F.lit(None).cast("string")
    cols = [c for c in directory.columns if c != "city_name"]
    return looked.select(*cols, F.when(scope, F.col("_city")).otherwise(old).alias("city_name"))


def street_postcodes(directory: DataFrame, cities: DataFrame, regions: Sequence[int] | None = None) -> DataFrame:
    """Distinct street and postcode pairs with the city of each postcode, optionally for some regions."""
    pairs = _in_regions(directory, regions).select("region", "level", "zip_code", "typename", "name").distinct()
    return city_of(pairs, cities, "zip_code", "city")


def streets_by_postcode(streets: DataFrame, cities: DataFrame) -> DataFrame:
    """Per (region, postcode): the city and the street names, sorted and joined by ", "."""
    lists = ordered_list(streets, ["region", "zip_code"], "name", ["`name` ASC"], ", ", "name",
                         spread=F.substring("name", 1, 1))
    return city_of(lists, cities, "zip_code", "city_name").select("region", "city_name", "zip_code", "name")


def houses_by_street_raw(directory: DataFrame, cities: DataFrame) -> DataFrame:
    """Per (region, postcode, street type, street name): the city and house labels joined by ",".

    Labels are ordered by house number as text (so 10 before 2), null numbers last,
    ties by label.
    """
    labelled = directory.withColumn("_label", house_label(
        F.col("housenum"), F.col("housetype"), F.col("addtype1"), F.col("addnum1"), F.col("addtype2"),
        F.col("addnum2")))
    lists = ordered_list(labelled, ["region", "zip_code", "typename", "name"], "_label",
                         ["`housenum` ASC NULLS LAST", "`_label` ASC"], ",", "housenum",
                         spread=F.substring("housenum", 1, 2))
    return (city_of(lists, cities, "zip_code", "city_name")
            .select("region", "city_name", "zip_code", "typename", "name", "housenum"))


def houses_by_street(directory: DataFrame, cities: DataFrame) -> DataFrame:
    """The published house lists: the raw lists with every " ," turned into ", "."""
    raw = houses_by_street_raw(directory, cities)
    return raw.withColumn("housenum", tidy_separators(F.col("housenum")))


def street_directory_by_settlement(directory: DataFrame, mun: DataFrame, objects: DataFrame,
                                   settlement_levels: Sequence[int] = SETTLEMENT_LEVELS,
                                   street_level: int = STREET_LEVEL) -> DataFrame:
    """Streets grouped under their settlement, each with its postcodes and number of houses.

    Streets are the directory's parents at `street_level`. Each street's postcodes are
    the distinct non-empty postcodes of its houses, sorted and joined by ", " (null when
    there are none); `houses` counts its distinct houses. The settlement is the nearest
    object of `settlement_levels` (city or settlement) up the municipal tree, walking
    only through current address objects; a street with none keeps null settlement
    columns, and a street with two equally near settlements appears under both.

    A street's postcodes are gathered as a set with a map-side step, so even a street
    holding a large share of all houses sends only its few distinct postcodes through
    the shuffle. The walk starts from streets and follows edges between address
    objects only, so the far larger house edges are never walked.
    """
    keys = ["region", "addr_objectid", "typename", "name"]
    postcode = F.when(F.col("zip_code") != "", F.col("zip_code"))
    streets = (directory.where(F.col("level") == street_level).groupBy(*keys)
               .agg(F.array_sort(F.collect_set(postcode)).alias("_zips"),
                    F.count_distinct("h_objectid").alias("houses")))
    current = active_only(objects)
    edges = active_edges(mun).join(current.select("region", "objectid").distinct(), ["region", "objectid"],
                                   "left_semi")
    places = current.where(F.col("level").isin(list(settlement_levels)))
    seeds = streets.select("region", F.col("addr_objectid").alias("objectid"))
    nearest = nearest_ancestor(edges, seeds, places.select("region", "objectid")).select(
        "region", F.col("objectid").alias("addr_objectid"), F.col("ancestor_objectid").alias("settlement_objectid"))
    labels = places.select("region", F.col("objectid").alias("settlement_objectid"),
                           F.col("typename").alias("settlement_typename"), F.col("name").alias("settlement_name"),
                           F.col("level").alias("settlement_level")).distinct()
    return (streets.join(nearest, ["region", "addr_objectid"], "left")
            .join(labels, ["region", "settlement_objectid"], "left")
            .select("region", "settlement_objectid", "settlement_typename", "settlement_name", "settlement_level",
                    F.col("addr_objectid").alias("street_objectid"), F.col("typename").alias("street_typename"),
                    F.col("name").alias("street_name"),
                    F.when(F.size("_zips") > 0, F.array_join("_zips", ", ")).alias("postcodes"), "houses"))


def street_renames(objects: DataFrame, directory: DataFrame, before=RENAMED_SINCE, after=AS_OF) -> DataFrame:
    """Streets whose name or type differs between two dates, with the postcodes of their houses.

    On each date the version valid then counts, whatever its activity flag; of several
    the latest startdate, then the highest id. A street without a version on one of the
    dates gives no row. `postcodes` are the distinct non-empty ones, sorted.
    """
    streets = objects.where(F.col("level") == STREET_LEVEL)

    def named(date, suffix: str) -> DataFrame:
        rows = latest_version(streets.where(valid_at(date)), ["region", "objectid"], ["typename", "name"])
        return rows.withColumnsRenamed({c: f"{c}_{suffix}" for c in ("typename", "name")})

    same = (F.col("typename_before").eqNullSafe(F.col("typename_after"))
            & F.col("name_before").eqNullSafe(F.col("name_after")))
    renamed = named(before, "before").join(named(after, "after"), ["region", "objectid"]).where(~same)
    postcodes = (directory.where(F.col("zip_code") != "").groupBy("region", F.col("addr_objectid").alias("objectid"))
                 .agg(F.array_sort(F.collect_set("zip_code")).alias("postcodes")))
    return (renamed.join(postcodes, ["region", "objectid"], "left")
            .withColumn("postcodes", F.coalesce("postcodes", F.array().cast("array<string>"))))


# Jobs over a register folder -------------------------------------------------------------

def _directory(reg: Register, as_of=AS_OF, regions=None, keep_duplicates=False, house_objectid=None):
    return house_directory(reg.houses, reg.houses_params, reg.mun_hierarchy, reg.addressobjects,
                           reg.housetypes, reg.addhousetypes, as_of, regions, keep_duplicates, house_objectid)


def _stored(spark: SparkSession, df: DataFrame, path: str, sort_within: Sequence[str] | None = None) -> DataFrame:
    """Write a directory table by region and read it back."""
    write_table(df, path, partition_by=["region"], sort_within=sort_within)
    return read_back(spark, path, df.schema)


def published_directory(spark: SparkSession, reg: Register, path: str, as_of=AS_OF, regions=None) -> DataFrame:
    """Write the house directory of `reg` by region, sorted by postcode, street and number; return the table."""
    return _stored(spark, _directory(reg, as_of, regions), path, ["zip_code", "addr_objectid", "housenum"])


def house_directory_job(spark: SparkSession, root: str, as_of=AS_OF, regions=None, out: str | None = None) -> DataFrame:
    """Write the house directory, which the list jobs read, and return it."""
    out = out or work_dir(spark, "house_directory")
    return published_directory(spark, Register(spark, root), f"{out}/house_directory", as_of, regions)


def house_directory_all_job(spark: SparkSession, root: str, as_of=AS_OF, regions=None) -> DataFrame:
    return _directory(Register(spark, root), as_of, regions, keep_duplicates=True)


def house_address_job(spark: SparkSession, root: str, objectid: int = 10050000000, as_of=AS_OF) -> DataFrame:
    """Directory rows of one house; only the regions that hold it are read."""
    reg = Register(spark, root)
    held = reg.houses.where(F.col("objectid") == objectid).select("region").distinct()
    return _directory(reg, as_of, [r.region for r in held.collect()], house_objectid=objectid)


def normalize_city_index_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize_city_index(Register(spark, root).city_indexes)


def attach_city_job(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    reg = Register(spark, root)
    return attach_city(_directory(reg, as_of), normalize_city_index(reg.city_indexes))


def street_postcodes_job(spark: SparkSession, root: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Write the house directory and, from it, the street and postcode pairs."""
    out = out or work_dir(spark, "street_postcodes")
    cities = normalize_city_index(Register(spark, root).city_indexes)
    directory = house_directory_job(spark, root, as_of, out=out)
    return _stored(spark, street_postcodes(directory, cities), f"{out}/street_postcodes")


def streets_by_postcode_job(spark: SparkSession, root: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Write the street and postcode pairs and, from them, the streets of each postcode."""
    out = out or work_dir(spark, "streets_by_postcode")
    cities = normalize_city_index(Register(spark, root).city_indexes)
    streets = street_postcodes_job(spark, root, as_of, out)
    return _stored(spark, streets_by_postcode(streets, cities), f"{out}/streets_by_postcode")


def houses_by_street_raw_job(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    cities = normalize_city_index(Register(spark, root).city_indexes)
    return houses_by_street_raw(house_directory_job(spark, root, as_of), cities)


def houses_by_street_job(spark: SparkSession, root: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Write the house directory and, from it, the published house lists."""
    out = out or work_dir(spark, "houses_by_street")
    cities = normalize_city_index(Register(spark, root).city_indexes)
    directory = house_directory_job(spark, root, as_of, out=out)
    return _stored(spark, houses_by_street(directory, cities), f"{out}/houses_by_street")


PUBLISHED = ["house_directory", "street_postcodes", "streets_by_postcode", "houses_by_street"]


def publish_postal_directory(spark: SparkSession, reg: Register, out: str, as_of=AS_OF,
                             regions: Sequence[int] | None = None) -> dict[str, str]:
    """Build and write every directory table under `out`; returns their locations.

    The house directory is written once and every list job reads it back, so the
    eight-way match runs a single time. Written tables: house_directory,
    city_indexes (normalised copy), house_directory_city (with city names),
    street_postcodes, streets_by_postcode and houses_by_street.
    """
    paths = {name: f"{out}/{name}" for name in
             ["house_directory", "city_indexes", "house_directory_city", *PUBLISHED[1:]]}
    write_table(_directory(reg, as_of, regions), paths["house_directory"], partition_by=["region"],
                sort_within=["zip_code", "addr_objectid", "housenum"])
    directory = read_back(spark, paths["house_directory"], schemas.HOUSE_DIRECTORY)
    write_table(normalize_city_index(reg.city_indexes), paths["city_indexes"])
    cities = read_back(spark, paths["city_indexes"], schemas.CITY_INDEXES)
    write_table(attach_city(directory, cities), paths["house_directory_city"], partition_by=["region"])
    write_table(street_postcodes(directory, cities), paths["street_postcodes"], partition_by=["region"])
    streets = read_back(spark, paths["street_postcodes"], schemas.STREET_POSTCODES)
    write_table(streets_by_postcode(streets, cities), paths["streets_by_postcode"], partition_by=["region"])
    write_table(houses_by_street(directory, cities), paths["houses_by_street"], partition_by=["region"])
    return paths


def postal_directory_job(spark: SparkSession, root: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Whole directory run; returns the published house lists read back."""
    out = out or work_dir(spark, "postal_directory")
    paths = publish_postal_directory(spark, Register(spark, root), out, as_of)
    return read_back(spark, paths["houses_by_street"], schemas.HOUSES_BY_STREET)


def output_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Row counts of the published directory tables, in one job."""
    counts = [spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows") for name in PUBLISHED]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def output_counts_job(spark: SparkSession, root: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "postal_directory")
    return output_counts(spark, publish_postal_directory(spark, Register(spark, root), out, as_of))


def refresh_regions(spark: SparkSession, fresh: DataFrame, table_path: str, regions: Sequence[int],
                    staging: str) -> None:
    """Replace the listed regions of a region-partitioned table with `fresh` rows.

    Only the listed regions' partitions are rewritten; every other region keeps its
    files. `fresh` is first staged, so it is computed once. Regions with new rows are
    replaced by one dynamic partition overwrite; a listed region without new rows is
    emptied by a static partition overwrite with no rows. Running the same refresh
    again leaves the table as it is.
    """
    regions = sorted({int(r) for r in regions})
    fresh = fresh.where(F.col("region").isin(regions))
    write_table(fresh, staging, partition_by=["region"])
    staged = spark.read.schema(fresh.schema).parquet(staging)
    replace_regions(staged, table_path)
    present = {r.region for r in staged.select("region").distinct().collect()}
    stored = {r.region for r in spark.read.schema(fresh.schema).parquet(table_path).select("region").distinct().collect()}
    empty_regions(spark, table_path, sorted(set(regions) & stored - present), fresh.schema)


def regional_refresh_job(spark: SparkSession, root: str, first_as_of=dt.date(2024, 10, 1), as_of=AS_OF,
                         regions: Sequence[int] = tuple(range(1, 19)), out: str | None = None) -> DataFrame:
    """Publish the directory for all regions on `first_as_of`, then refresh `regions` on `as_of`."""
    reg = Register(spark, root)
    out = out or work_dir(spark, "regional_refresh")
    table = f"{out}/house_directory"
    write_table(_directory(reg, first_as_of), table, partition_by=["region"],
                sort_within=["zip_code", "addr_objectid", "housenum"])
    refresh_regions(spark, _directory(reg, as_of, regions), table, regions, f"{out}/staging")
    return read_back(spark, table, schemas.HOUSE_DIRECTORY)


def street_directory_by_settlement_job(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    reg = Register(spark, root)
    return street_directory_by_settlement(_directory(reg, as_of), reg.mun_hierarchy, reg.addressobjects)


def street_renames_job(spark: SparkSession, root: str, before=RENAMED_SINCE, after=AS_OF) -> DataFrame:
    return street_renames(Register(spark, root).addressobjects, house_directory_job(spark, root, after), before, after)
