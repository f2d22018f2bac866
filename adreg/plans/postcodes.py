"""What the register's own houses say about postcodes: how well founded a settlement's
postcode is, which one a house without any should have, which city a postcode belongs to,
and which house numbers of a street it covers.

Houses are counted together by their parents and carried up a closure of the address
objects, so the tree joins grow with streets and postcodes rather than with houses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adreg import schemas
from adreg.operators.hierarchy import KEYS, active_edges, parent_sets, reach_through, totals_above, walkable_nodes, write_round
from adreg.operators.skew import hot_keys, spread_join
from adreg.operators.versions import active_only, latest_version
from adreg.plans.directory import SETTLEMENT_LEVELS, house_directory_job, normalize_city_index
from adreg.plans.settlement import AS_OF, PUBLISHED_LEVELS, house_postcodes
from adreg.session import work_dir
from adreg.sources.register import Register
from adreg.sources.sinks import read_back, write_table

MOST_DIGITS = 9  # longer house numbers are typing errors
EVIDENCE = schemas.struct("region bigint, objectid bigint, zip_code string, houses bigint, postcodes bigint, with_zip_code bigint, "
                          "standing bigint, main_zip_code string, with_main bigint, deciding_house bigint")


def _most_frequent(count: str, value: str) -> F.Column:
    """The `value` with the greatest `count`, smallest in code-point order among equals, as a struct of both."""
    return F.min(F.struct((-F.col(count)).alias("_n"), F.col(value).alias("value"), F.col(count).alias("count")))


def settlement_postcode_evidence(houses: DataFrame, postcodes: DataFrame, adm: DataFrame, objects: DataFrame) -> DataFrame:
    """How many houses stand behind the postcode that the roll-up gives each object of levels 1 to 6.

    The smallest postcode below an object wins there, so one wrong house can decide it.
    `with_zip_code` houses have the winning postcode, `standing` of them still exist, and
    `main_zip_code` is what most houses have. `deciding_house` names the house where a single one decides.
    Houses without a postcode are left out; an empty text counts as one.
    """
    nodes, edges = write_round(walkable_nodes(adm, objects), "nodes"), active_edges(adm)
    standing = active_only(houses).select(*KEYS).distinct().withColumn("_standing", F.lit(1))
    carried = (postcodes.where(F.col("value").isNotNull()).join(parent_sets(edges, nodes), KEYS).join(standing, KEYS, "left")
               .withColumns({"houses": F.lit(1), "standing": F.coalesce("_standing", F.lit(0))}))
    below = totals_above(carried, reach_through(edges, nodes), ["value"], ["houses", "standing"])
    published = active_only(objects).where(F.col("level").isin(list(PUBLISHED_LEVELS))).select(*KEYS).distinct()
    found = below.join(published, KEYS, "left_semi").groupBy(*KEYS).agg(
        F.min(F.struct("value", "houses", "standing", "leaf")).alias("_least"), _most_frequent("houses", "value").alias("_main"),
        F.sum("houses").alias("houses"), F.count(F.lit(1)).alias("postcodes"))
    return found.select(*KEYS, F.col("_least.value").alias("zip_code"), "houses", "postcodes",
                        F.col("_least.houses").alias("with_zip_code"), F.col("_least.standing").alias("standing"),
                        F.col("_main.value").alias("main_zip_code"), F.col("_main.count").alias("with_main"),
                        F.when(F.col("_least.houses") == 1, F.col("_least.leaf")).alias("deciding_house"))


def current_houses(houses: DataFrame, postcodes: DataFrame, edges: DataFrame) -> DataFrame:
    """`(region, objectid, zip_code)` of houses that exist and hang in the tree; an empty postcode is null."""
    filled = postcodes.where(F.col("value") != "").select(*KEYS, F.col("value").alias("zip_code"))
    return (active_only(houses).select(*KEYS).distinct().join(edges.select(*KEYS).distinct(), KEYS, "left_semi")
            .join(filled, KEYS, "left"))


def propose_missing_postcodes(houses: DataFrame, postcodes: DataFrame, adm: DataFrame, objects: DataFrame) -> DataFrame:
    """A postcode for every current house without one, from the houses nearest to it in the tree.

    The source is the closest object above the house that also has houses with a postcode
    below it; the lowest objectid wins among equally close ones. The postcode most of those
    donors have is proposed, with the number of `donors` and of those `agreeing`. A
    house without any source keeps a null postcode and zero donors.

    Sources are searched once for each set of parents, and given back to the houses in a
    join that splits parents of very many houses.
    """
    nodes, edges = write_round(walkable_nodes(adm, objects), "nodes"), active_edges(adm)
    reach = write_round(reach_through(edges, nodes), "reach")
    known = write_round(current_houses(houses, postcodes, edges).join(parent_sets(edges, nodes), KEYS, "left"), "houses")

    donors = known.where(F.col("zip_code").isNotNull() & F.col("parents").isNotNull()).withColumn("donors", F.lit(1))
    sources = (totals_above(donors, reach, ["zip_code"], ["donors"]).groupBy("region", F.col("objectid").alias("source_objectid"))
               .agg(_most_frequent("donors", "zip_code").alias("_main"), F.sum("donors").alias("donors"))
               .select("region", "source_objectid", F.col("_main.value").alias("zip_code"), "donors", F.col("_main.count").alias("agreeing")))
    sources = write_round(sources, "sources")

    lacking = known.where(F.col("zip_code").isNull()).select(*KEYS, F.coalesce("parents", F.array().cast("array<bigint>")).alias("parents"))
    groups = lacking.select("region", "parents").distinct()
    nearest = (groups.withColumn("parentobjid", F.explode("parents")).join(reach, ["region", "parentobjid"])
               .withColumnRenamed("ancestor_objectid", "source_objectid").join(sources, ["region", "source_objectid"])
               .groupBy("region", "parents").agg(F.min(F.struct("depth", "source_objectid", "zip_code", "donors", "agreeing")).alias("_s")))
    proposals = groups.join(nearest, ["region", "parents"], "left")
    found = spread_join(lacking, proposals, ["region", "parents"], ["objectid"], hot_keys(lacking, ["region", "parents"]))
    none = F.lit(0).cast("bigint")
    return found.select(*KEYS, "_s.zip_code", "_s.source_objectid", "_s.depth", F.coalesce("_s.donors", none).alias("donors"),
                        F.coalesce("_s.agreeing", none).alias("agreeing"))


def complete_city_lookup(cities: DataFrame, houses: DataFrame, postcodes: DataFrame, adm: DataFrame, objects: DataFrame) -> DataFrame:
    """City of every postcode that the lookup or a current house has: `(zip_code, city_name, source, houses)`.

    Names of the lookup stay. Where it has none, the city or settlement with the most houses
    of that postcode below it gives the name; ties go to the higher level, then the lower
    region and objectid. `source` says which of the two it was, null if neither.
    """
    nodes, edges = write_round(walkable_nodes(adm, objects), "nodes"), active_edges(adm)
    used = write_round(current_houses(houses, postcodes, edges).where(F.col("zip_code").isNotNull()), "houses")
    below = totals_above(used.join(parent_sets(edges, nodes), KEYS).withColumn("houses", F.lit(1)), reach_through(edges, nodes),
                         ["zip_code"], ["houses"])
    # An object's latest version decides its level and name, so it is picked among all published levels.
    named = (latest_version(active_only(objects).where(F.col("level").isin(list(PUBLISHED_LEVELS))), KEYS, ["level", "name"])
             .where(F.col("level").isin(list(SETTLEMENT_LEVELS)) & (F.col("name") != "")))
    place = F.min(F.struct((-F.col("houses")).alias("_n"), "level", "region", "objectid", "name"))
    largest = below.join(named, KEYS).groupBy("zip_code").agg(place.alias("_place"))
    counts = used.groupBy("zip_code").agg(F.count(F.lit(1)).alias("houses"))
    external = (normalize_city_index(cities).where(F.col("zip_code").isNotNull()).groupBy("zip_code")
                .agg(F.min(F.when(F.col("city_name") != "", F.col("city_name"))).alias("_external")))
    own = F.col("_place.name")
    return (external.join(counts, "zip_code", "full").join(largest, "zip_code", "left")
            .select("zip_code", F.coalesce("_external", own).alias("city_name"),
                    F.when(F.col("_external").isNotNull(), "external").when(own.isNotNull(), "register").alias("source"),
                    F.coalesce("houses", F.lit(0).cast("bigint")).alias("houses")))


def numbered_houses(directory: DataFrame) -> DataFrame:
    """Directory rows with a postcode and the `number` that starts their house number, null if none does."""
    digits = F.regexp_extract(F.coalesce("housenum", F.lit("")), "^ *([0-9]+)", 1)
    number = F.when(F.length(digits).between(1, MOST_DIGITS), digits).cast("bigint")
    return (directory.where(F.col("zip_code") != "")
            .select("region", "addr_objectid", "h_objectid", "housenum", "zip_code", number.alias("number")).distinct())


def postcode_number_ranges(numbered: DataFrame, objects: DataFrame) -> DataFrame:
    """House numbers of each street and postcode, as ranges for the even and the odd side.

    A range goes on over numbers that no house has, and ends at a number whose houses all
    have other postcodes. Numbers are ordered without their houses, so a window holds the
    distinct numbers of one side of a street.
    """
    side = ["region", "addr_objectid", "side"]
    houses = numbered.where(F.col("number").isNotNull()).withColumn("side", F.when(F.col("number") % 2 == 0, "even").otherwise("odd"))
    held = houses.select(*side, "number", "zip_code").distinct()
    order = Window.partitionBy(*side).orderBy("number")
    own = Window.partitionBy(*side, "zip_code").orderBy("number")
    # Place among all numbers of the side less place among those of the postcode: constant along a range.
    placed = held.withColumn("_range", F.dense_rank().over(order) - F.row_number().over(own))
    ranges = (houses.join(placed, [*side, "number", "zip_code"]).groupBy(*side, "zip_code", "_range")
              .agg(F.min("number").alias("number_from"), F.max("number").alias("number_to"), F.count_distinct("h_objectid").alias("houses")))
    streets = latest_version(active_only(objects), KEYS, ["typename", "name"]).withColumnRenamed("objectid", "addr_objectid")
    return (ranges.join(streets, ["region", "addr_objectid"], "left")
            .select("region", "addr_objectid", "typename", "name", "side", "zip_code", "number_from", "number_to", "houses"))


# Jobs over a register folder -------------------------------------------------------------

def settlement_postcode_evidence_job(spark: SparkSession, root: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Write the evidence and, as report_deciding_houses, the houses that alone decide a postcode; return the evidence."""
    reg = Register(spark, root)
    out = out or work_dir(spark, "settlement_postcode_evidence")
    write_table(settlement_postcode_evidence(reg.houses, house_postcodes(reg.houses_params, as_of), reg.adm_hierarchy, reg.addressobjects),
                f"{out}/evidence")
    evidence = read_back(spark, f"{out}/evidence", EVIDENCE)
    write_table(evidence.where(F.col("deciding_house").isNotNull())
                .select("region", "objectid", "deciding_house", "zip_code", "houses", "main_zip_code"), f"{out}/report_deciding_houses")
    return evidence.drop("deciding_house")


def propose_missing_postcodes_job(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    reg = Register(spark, root)
    return propose_missing_postcodes(reg.houses, house_postcodes(reg.houses_params, as_of), reg.adm_hierarchy, reg.addressobjects)


def complete_city_lookup_job(spark: SparkSession, root: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Write the completed lookup and return it with its sources.

    `<out>/city_indexes` has the columns of the external lookup, so that the directory jobs can read it instead.
    """
    reg = Register(spark, root)
    out = out or work_dir(spark, "complete_city_lookup")
    full = complete_city_lookup(reg.city_indexes, reg.houses, house_postcodes(reg.houses_params, as_of), reg.adm_hierarchy, reg.addressobjects)
    write_table(full, f"{out}/city_sources")
    lookup = read_back(spark, f"{out}/city_sources", full.schema)
    # A code is kept only where it gives back the postcode: leading zeros would be lost.
    code = F.expr("try_cast(zip_code AS bigint)")
    write_table(lookup.select(F.when(code.cast("string") == F.col("zip_code"), code).alias("code"), "zip_code", "city_name"),
                f"{out}/city_indexes")
    return lookup


def postcode_number_ranges_job(spark: SparkSession, root: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Write the ranges and, as report_without_number, the houses left out for want of a number; return the ranges."""
    out = out or work_dir(spark, "postcode_number_ranges")
    numbered = numbered_houses(house_directory_job(spark, root, as_of, out=out))
    write_table(numbered.where(F.col("number").isNull()).drop("number"), f"{out}/report_without_number")
    ranges = postcode_number_ranges(numbered, Register(spark, root).addressobjects)
    write_table(ranges, f"{out}/postcode_number_ranges", partition_by=["region"], sort_within=["addr_objectid", "side", "number_from"])
    return read_back(spark, f"{out}/postcode_number_ranges", ranges.schema)
