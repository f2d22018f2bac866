"""Profiles and snapshots of the register: what codes occur, what is valid on a date,
and spot checks of single objects or regions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreg.functions.expressions import house_label
from adreg.operators.lookup import decode
from adreg.operators.versions import active_only, snapshot, typed_values_wide, value_runs
from adreg.plans.settlement import house_postcodes, house_postcodes_two_dates
from adreg.sources.register import Register

AS_OF = dt.date(2024, 10, 30)
POSTCODE = 5

# House attribute types and the column each gets in the wide view.
HOUSE_ATTRIBUTES = {1: "ifns_fl", 2: "ifns_ul", 3: "terr_ifns_fl", 4: "terr_ifns_ul", 5: "postcode",
                    6: "okato", 7: "oktmo", 8: "cadastral"}


def house_type_profile(houses: DataFrame) -> DataFrame:
    """Sorted distinct (region, housetype, addtype1, addtype2) over all house versions."""
    cols = ["region", "housetype", "addtype1", "addtype2"]
    return houses.select(*cols).distinct().orderBy(*[F.col(c).asc_nulls_last() for c in cols])


def addtype_values(houses: DataFrame) -> DataFrame:
    """Sorted distinct second additional building type codes, null last."""
    return houses.select("addtype2").distinct().orderBy(F.col("addtype2").asc_nulls_last())


def decoded_types(houses: DataFrame, housetypes: DataFrame, addhousetypes: DataFrame) -> DataFrame:
    """Every house version with its three type codes replaced by dictionary descriptions."""
    out = decode(houses, housetypes, "housetype", "housetype_descr")
    out = decode(out, addhousetypes, "addtype1", "addtype1_descr")
    return decode(out, addhousetypes, "addtype2", "addtype2_descr")


def house_labels(houses: DataFrame, housetypes: DataFrame, addhousetypes: DataFrame) -> DataFrame:
    """Printable label of every house version: number, decoded type, additional types and numbers."""
    d = decoded_types(houses, housetypes, addhousetypes)
    return d.select("region", "id", "objectid",
                    house_label(F.col("housenum"), F.col("housetype_descr"), F.col("addtype1_descr"),
                                F.col("addnum1"), F.col("addtype2_descr"), F.col("addnum2")).alias("label"))


def param_samples(house_params: DataFrame, object_params: DataFrame, region: int,
                  typeids=(5, 6, 10)) -> DataFrame:
    """One example value per attribute type and source in one region, to eyeball formats."""
    def sample(df: DataFrame, source: str) -> DataFrame:
        return (df.where((F.col("region") == region) & F.col("typeid").isin(list(typeids)))
                .groupBy("typeid").agg(F.min("value").alias("value"))
                .select(F.lit(source).alias("source"), "typeid", "value"))
    return sample(house_params, "house").unionByName(sample(object_params, "object"))


def object_codes(objects: DataFrame, params: DataFrame, as_of=AS_OF, limit: int = 50) -> DataFrame:
    """A sample of `limit` OKATO and KLADR codes of current regions, cities and settlements."""
    obj = active_only(objects).where(F.col("level").isin(1, 4, 5, 6)).select("region", "objectid", "typename", "name")
    codes = snapshot(params, as_of, [6, 10]).select("region", "objectid", "typeid", "value")
    return obj.join(codes, ["region", "objectid"]).select("typename", "name", "typeid", "value").limit(limit)


def region_postcode_coverage(houses: DataFrame, house_params: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per region: current houses, and how many have a non-empty postcode valid on `as_of`."""
    current = active_only(houses).select("region", "objectid").distinct()
    coded = (house_postcodes(house_params, as_of)
             .where(F.col("value").isNotNull() & (F.col("value") != ""))
             .select("region", "objectid", F.lit(1).alias("_has")))
    return (current.join(coded, ["region", "objectid"], "left")
            .groupBy("region")
            .agg(F.count(F.lit(1)).alias("houses"), F.count("_has").alias("with_postcode"))
            .withColumn("without_postcode", F.col("houses") - F.col("with_postcode")))


def postcode_cardinality_approx(house_params: DataFrame, as_of=AS_OF, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct postcodes per region (HyperLogLog++; `rsd` relative standard deviation).

    Each region's sketch is built map-side and merged, so the largest table is read once
    with no shuffle of its rows.
    """
    valid = snapshot(house_params, as_of, [5]).where(F.col("value").isNotNull())
    return (valid.groupBy("region")
            .agg(F.approx_count_distinct("value", rsd).cast("double").alias("distinct_postcodes")))


def attribute_snapshot(house_params: DataFrame, as_of=AS_OF) -> DataFrame:
    """Every attribute version valid on `as_of`, repeats included."""
    return snapshot(house_params, as_of)


def house_attributes_wide(house_params: DataFrame, as_of=AS_OF) -> DataFrame:
    """One row per house with each attribute valid on `as_of` in its own column."""
    return typed_values_wide(house_params, as_of, HOUSE_ATTRIBUTES)


def postcode_changes_between(house_params: DataFrame, before=dt.date(2024, 1, 1), after=AS_OF) -> DataFrame:
    """Houses whose postcode differs between two dates; a missing house counts as null."""
    both = house_postcodes_two_dates(house_params, before, after)
    return both.where(~F.col("value_before").eqNullSafe(F.col("value_after")))


def postcode_history(house_params: DataFrame) -> DataFrame:
    """Every postcode each house has had, as date ranges; runs of versions sharing a value merge.

    A house's postcode versions are ordered by startdate, then id. Consecutive versions
    with the same value (two nulls count as the same) form one row, from the run's first
    startdate to its latest enddate, with `seq` its place in the house's history and
    `versions` the versions it merges. A version without a startdate is left out.
    """
    return value_runs(house_params.where(F.col("typeid") == POSTCODE), ["region", "objectid"], ["value"])


def object_name_history(objects: DataFrame) -> DataFrame:
    """Every name, type and level each address object has had, as date ranges.

    All versions count, active or not, ordered by startdate then id; consecutive
    versions with the same type, name and level merge into one row. A rename, a change
    of type (village to town) or of level starts a new row; a version without a
    startdate is left out.
    """
    return value_runs(objects, ["region", "objectid"], ["typename", "name", "level"])


def lookup_object(df: DataFrame, region: int, objectid: int) -> DataFrame:
    """All rows of one object in one region; both filters reach the Parquet scan."""
    return df.where((F.col("region") == region) & (F.col("objectid") == objectid))


# Jobs over a register folder -------------------------------------------------------------

def house_type_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return house_type_profile(Register(spark, root).houses)


def addtype_values_job(spark: SparkSession, root: str) -> DataFrame:
    return addtype_values(Register(spark, root).houses)


def decode_house_types_job(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return decoded_types(reg.houses, reg.housetypes, reg.addhousetypes).select(
        "region", "id", "objectid", "housetype_descr", "addtype1_descr", "addtype2_descr")


def house_labels_job(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return house_labels(reg.houses, reg.housetypes, reg.addhousetypes)


def param_samples_job(spark: SparkSession, root: str, region: int = 50) -> DataFrame:
    reg = Register(spark, root)
    return param_samples(reg.houses_params, reg.addr_obj_params, region)


def object_codes_job(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    reg = Register(spark, root)
    return object_codes(reg.addressobjects, reg.addr_obj_params, as_of)


def region_postcode_coverage_job(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    reg = Register(spark, root)
    return region_postcode_coverage(reg.houses, reg.houses_params, as_of)


def postcode_cardinality_approx_job(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return postcode_cardinality_approx(Register(spark, root).houses_params, as_of)


def attribute_snapshot_job(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return attribute_snapshot(Register(spark, root).houses_params, as_of)


def house_attributes_wide_job(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return house_attributes_wide(Register(spark, root).houses_params, as_of)


def postcode_changes_between_job(spark: SparkSession, root: str) -> DataFrame:
    return postcode_changes_between(Register(spark, root).houses_params)


def object_edge_lookup_job(spark: SparkSession, root: str, region: int = 50, objectid: int = 1000500) -> DataFrame:
    return lookup_object(Register(spark, root).adm_hierarchy, region, objectid)


def postcode_history_job(spark: SparkSession, root: str) -> DataFrame:
    return postcode_history(Register(spark, root).houses_params)


def object_name_history_job(spark: SparkSession, root: str) -> DataFrame:
    return object_name_history(Register(spark, root).addressobjects)
