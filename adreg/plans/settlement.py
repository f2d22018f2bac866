"""Settlement postcodes: the smallest house postcode for every administrative object.

Only houses carry postcodes (attribute type 5). Each house's postcode is carried up
the administrative tree and each ancestor keeps the smallest; objects of levels 1 to
6 (region subject down to settlement) are published, then enriched with their GUID
and the OKATO, OKTMO and KLADR classifier codes valid on the same date.

Trees and names are always the current ones; the date applies to attributes only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreg import schemas
from adreg.functions.expressions import canonical_guid, valid_at
from adreg.operators.hierarchy import active_edges, ancestor_pairs, propagate_min_up, walkable_nodes
from adreg.operators.lookup import update_from
from adreg.operators.quality import check_unique, duplicate_groups
from adreg.operators.versions import active_only, latest_version, snapshot, typed_values_wide
from adreg.sources.register import Register
from adreg.sources.sinks import read_back, write_table
from adreg.session import work_dir

AS_OF = dt.date(2024, 10, 30)
# Earlier date that change reports compare against.
BEFORE = dt.date(2024, 1, 1)

# Attribute types of the register.
POSTCODE = 5
OKATO = 6
OKTMO = 7
KLADR = 10

# Region subjects down to settlements; planning elements and streets only pass values on.
PUBLISHED_LEVELS = (1, 2, 3, 4, 5, 6)
ROLLUP_COLUMNS = ["region", "zip_code", "typename", "name", "level", "objectid"]
RESULT_KEY = ["region", "objectid", "typename", "name", "level"]
# One row per house, and one per object, is what readers of the published tables expect.
PUBLISHED_KEY = ["region", "objectid"]


def house_postcodes(house_params: DataFrame, as_of=AS_OF, strict: bool = False) -> DataFrame:
    """`(region, objectid, value)`: each house's postcode valid on `as_of`.

    Values are kept byte for byte, empty and null included. Among several valid
    versions the latest startdate wins, then the highest id. With `strict`, a house
    with two different valid versions stops the job instead.
    """
    valid = snapshot(house_params, as_of, [POSTCODE])
    picked = latest_version(valid, ["region", "objectid"], ["value"])
    if not strict:
        return picked
    versions = valid.select("region", "objectid", "id").distinct().groupBy("region", "objectid").agg(
        F.count(F.lit(1)).alias("_versions"))
    checked = picked.join(versions, ["region", "objectid"]).withColumn(
        "value", F.when(F.col("_versions") > 1, F.raise_error(F.concat(
            F.lit("several postcodes valid for house "), F.col("objectid").cast("string"))).cast("string"))
        .otherwise(F.col("value")))
    return checked.select("region", "objectid", "value")


def postcode_conflicts(house_params: DataFrame, as_of=AS_OF) -> DataFrame:
    """Houses with two or more distinct postcode versions valid on `as_of`.

    Typically two versions sharing a boundary day. These break a one-postcode-per-house
    table and are what `house_postcodes` settles by latest startdate.
    """
    valid = snapshot(house_params, as_of, [POSTCODE]).distinct()
    return (valid.groupBy("region", "objectid")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("value").alias("n_values"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value"))
            .where(F.col("n_rows") >= 2))


def _rollup(postcodes: DataFrame, adm: DataFrame, objects: DataFrame, min_level: int | None,
            levels: list[int]) -> DataFrame:
    edges = active_edges(adm)
    nodes = walkable_nodes(adm, objects, min_level=min_level)
    return named_postcodes(propagate_min_up(postcodes.select("region", "objectid", "value"), edges, nodes), objects, levels)


def named_postcodes(reached: DataFrame, objects: DataFrame, levels: Sequence[int] = PUBLISHED_LEVELS) -> DataFrame:
    """Roll-up rows of the objects of `levels` in `reached` (region, objectid, value), one for each active name."""
    versions = (active_only(objects).where(F.col("level").isin(list(levels)))
                .select("region", "objectid", "typename", "name", "level").distinct())
    return (versions.join(reached, ["region", "objectid"])
            .select("region", F.col("value").alias("zip_code"), "typename", "name", "level", "objectid"))


def settlement_postcodes(postcodes: DataFrame, adm: DataFrame, objects: DataFrame) -> DataFrame:
    """Smallest carried house postcode for every reached object of levels 1 to 6.

    A house takes part through each of its active edges. A parent is reached when it
    has an active edge and an active object version; the walk continues from all its
    active edges. Levels 7 and 8 pass values on but give no row. One row per distinct
    `(region, objectid, typename, name, level)`, so an object with two differing active
    versions yields two rows (see `multiple_result_rows`).
    """
    return _rollup(postcodes, adm, objects, None, PUBLISHED_LEVELS)


def locality_postcodes(postcodes: DataFrame, adm: DataFrame, objects: DataFrame) -> DataFrame:
    """Settlement (level 6) postcodes, walking up only through objects above level 5.

    The walk stops below cities, districts and region subjects, so those never pass
    values sideways into other settlements.
    """
    return _rollup(postcodes, adm, objects, 5, [6])


def multiple_result_rows(result: DataFrame) -> DataFrame:
    """Objects holding more than one result row, e.g. two active versions with different names."""
    return duplicate_groups(result, PUBLISHED_KEY)


def object_guids(objects: DataFrame) -> DataFrame:
    """`(region, objectid, objectguid)` in canonical form from active versions; smallest wins."""
    return (active_only(objects).groupBy("region", "objectid")
            .agg(F.min(canonical_guid(F.col("objectguid"))).alias("objectguid")))


def malformed_guids(objects: DataFrame) -> DataFrame:
    """Active object versions whose GUID cannot be brought to canonical form."""
    return (active_only(objects).where(canonical_guid(F.col("objectguid")).isNull())
            .select("region", "objectid", "id", "objectguid").distinct())


def object_codes_wide(objects: DataFrame, params: DataFrame, as_of=AS_OF,
                      codes: dict[int, str] | None = None) -> DataFrame:
    """Classifier codes valid on `as_of` for objects with an active version, one column per type."""
    codes = codes or {OKATO: "okato", OKTMO: "oktmo", KLADR: "kladr"}
    wide = typed_values_wide(params, as_of, codes)
    current = active_only(objects).select("region", "objectid").distinct()
    return wide.join(current, ["region", "objectid"], "left_semi")


def attach_code(result: DataFrame, objects: DataFrame, params: DataFrame, typeid: int, column: str,
                as_of=AS_OF) -> DataFrame:
    """Add one classifier code column (null when none is valid or the object is not current)."""
    codes = object_codes_wide(objects, params, as_of, {typeid: column})
    return result.join(codes, ["region", "objectid"], "left").select(*result.columns, column)


def attach_guid(result: DataFrame, objects: DataFrame) -> DataFrame:
    """Add the canonical GUID of the object's active version (null if none or malformed)."""
    return result.join(object_guids(objects), ["region", "objectid"], "left").select(*result.columns, "objectguid")


def object_classifier_codes(objects: DataFrame, params: DataFrame, as_of=AS_OF) -> DataFrame:
    """Every current object with its OKATO, OKTMO and KLADR codes side by side; missing codes are null."""
    current = active_only(objects).select("region", "objectid").distinct()
    wide = typed_values_wide(params, as_of, {OKATO: "okato", OKTMO: "oktmo", KLADR: "kladr"})
    return current.join(wide, ["region", "objectid"], "left").select("region", "objectid", "okato", "oktmo", "kladr")


def enrich(result: DataFrame, objects: DataFrame, params: DataFrame, as_of=AS_OF) -> DataFrame:
    """GUID and the three classifier codes in one pass: one grouping of the attributes, two joins."""
    codes = object_codes_wide(objects, params, as_of)
    return (result.join(object_guids(objects), ["region", "objectid"], "left")
            .join(codes, ["region", "objectid"], "left")
            .select(*ROLLUP_COLUMNS, "objectguid", "okato", "kladr", "oktmo"))


def house_postcodes_two_dates(house_params: DataFrame, before, after) -> DataFrame:
    """`(region, objectid, value_before, value_after)`: each house's postcode on two dates.

    One scan and one grouping serve both dates: a version counts for a date when it is
    valid on it, and the latest startdate (then the highest id) wins as in
    `house_postcodes`. A house without a valid version on a date has null for it.
    """
    on_before, on_after = valid_at(before), valid_at(after)
    order = F.struct(F.col("startdate"), F.col("id"))
    picked = (house_params.where((F.col("typeid") == POSTCODE) & (on_before | on_after))
              .groupBy("region", "objectid")
              .agg(F.max_by(F.when(on_before, F.struct(F.col("value").alias("v"))), F.when(on_before, order))
                   .alias("_before"),
                   F.max_by(F.when(on_after, F.struct(F.col("value").alias("v"))), F.when(on_after, order))
                   .alias("_after")))
    return picked.select("region", "objectid", F.col("_before.v").alias("value_before"),
                         F.col("_after.v").alias("value_after"))


def settlement_postcode_changes(house_params: DataFrame, adm: DataFrame, objects: DataFrame,
                                before=BEFORE, after=AS_OF) -> DataFrame:
    """Objects of levels 1 to 6 whose rolled-up postcode differs between two dates.

    The roll-up is `settlement_postcodes` on each date; an object the roll-up does not
    reach on a date counts as null there, and two nulls are equal. Both dates ride one
    tree walk: each seed carries its two postcodes and every ancestor keeps the smallest
    of each, so the tree is walked once rather than twice. Houses with no postcode on
    either date cannot change a minimum and are left out before the walk.
    """
    seeds = (house_postcodes_two_dates(house_params, before, after)
             .where(F.col("value_before").isNotNull() | F.col("value_after").isNotNull()))
    edges = active_edges(adm)
    nodes = walkable_nodes(adm, objects)
    reached = propagate_min_up(seeds, edges, nodes, ["value_before", "value_after"])
    versions = (active_only(objects).where(F.col("level").isin(1, 2, 3, 4, 5, 6))
                .select("region", "objectid", "typename", "name", "level").distinct())
    return (versions.join(reached, ["region", "objectid"])
            .where(~F.col("value_before").eqNullSafe(F.col("value_after")))
            .select("region", "objectid", "typename", "name", "level",
                    F.col("value_before").alias("zip_before"), F.col("value_after").alias("zip_after")))


def settlements_without_postcode(result: DataFrame, adm: DataFrame, objects: DataFrame) -> DataFrame:
    """Current settlements in the administrative tree that the roll-up gives no postcode."""
    settled = active_only(objects).where(F.col("level") == 6)
    in_tree = active_only(adm).select("region", "objectid")
    candidates = (settled.join(in_tree, ["region", "objectid"], "left_semi")
                  .groupBy("region", "objectid").agg(F.min("name").alias("name")))
    with_code = result.where(F.col("zip_code").isNotNull()).select("region", "objectid")
    return candidates.join(with_code, ["region", "objectid"], "left_anti")


def settlement_house_counts(houses: DataFrame, postcodes: DataFrame, adm: DataFrame, objects: DataFrame) -> DataFrame:
    """Current houses below each object of levels 1 to 6, with and without a postcode.

    A house counts once for every object that `settlement_postcodes` would reach from it.
    Houses with the same direct parents reach the same objects, so they are counted
    together before the tree comes in; the closure covers address objects alone.
    """
    keys = ["region", "objectid"]
    nodes = walkable_nodes(adm, objects)
    parents = nodes.withColumnRenamed("objectid", "parentobjid")
    edges = active_edges(adm).join(parents, ["region", "parentobjid"], "left_semi")

    filled = postcodes.where(F.col("value") != "").select(*keys, F.lit(1).alias("_filled"))
    groups = (edges.join(active_only(houses).select(*keys).distinct(), keys, "left_semi")
              .groupBy(*keys).agg(F.array_sort(F.collect_set("parentobjid")).alias("parents"))
              .join(filled, keys, "left").groupBy("region", "parents")
              .agg(F.count(F.lit(1)).alias("houses"), F.count("_filled").alias("with_postcode")))

    above = ancestor_pairs(edges.join(nodes, keys, "left_semi")).drop("depth")
    above = above.unionByName(nodes.withColumn("ancestor_objectid", F.col("objectid"))).withColumnRenamed("objectid", "_parent")
    counts = (groups.withColumn("_parent", F.explode("parents")).join(above, ["region", "_parent"])
              .drop("_parent").distinct().groupBy("region", F.col("ancestor_objectid").alias("objectid"))
              .agg(F.sum("houses").alias("houses"), F.sum("with_postcode").alias("with_postcode")))
    named = latest_version(active_only(objects).where(F.col("level").between(1, 6)), keys, ["typename", "name", "level"])
    return named.join(counts, keys).withColumn("without_postcode", F.col("houses") - F.col("with_postcode"))


# Jobs over a register folder -------------------------------------------------------------

def _house_postcodes_table(spark: SparkSession, reg: Register, out: str, as_of) -> DataFrame:
    write_table(house_postcodes(reg.houses_params, as_of), f"{out}/house_postcodes",
                sort_within=["region", "objectid"])
    write_table(postcode_conflicts(reg.houses_params, as_of), f"{out}/report_postcode_conflicts")
    postcodes = read_back(spark, f"{out}/house_postcodes", schemas.HOUSE_POSTCODES)
    check_unique(postcodes, PUBLISHED_KEY)
    return postcodes


def house_postcodes_job(spark: SparkSession, root: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Write the house postcode table (and the conflicts report) and return it."""
    out = out or work_dir(spark, "house_postcodes")
    return _house_postcodes_table(spark, Register(spark, root), out, as_of)


def postcode_conflicts_job(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return postcode_conflicts(Register(spark, root).houses_params, as_of)


def settlement_postcodes_job(spark: SparkSession, root: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Write the roll-up and, as report_multiple_rows, the objects with more than one row; return the roll-up."""
    reg = Register(spark, root)
    out = out or work_dir(spark, "settlement_postcodes")
    rolled = settlement_postcodes(house_postcodes(reg.houses_params, as_of), reg.adm_hierarchy, reg.addressobjects)
    write_table(rolled, f"{out}/settlement_postcodes")
    result = read_back(spark, f"{out}/settlement_postcodes", rolled.schema)
    write_table(multiple_result_rows(result), f"{out}/report_multiple_rows")
    return result


def locality_postcodes_job(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    reg = Register(spark, root)
    return locality_postcodes(house_postcodes(reg.houses_params, as_of), reg.adm_hierarchy, reg.addressobjects)


def _report_malformed_guids(objects: DataFrame, result: DataFrame, out: str) -> None:
    reached = result.select("region", "objectid")
    write_table(malformed_guids(objects).join(reached, ["region", "objectid"], "left_semi"),
                f"{out}/report_malformed_guids")


def attach_guid_job(spark: SparkSession, root: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """The roll-up with GUIDs; malformed ones of its objects are written to report_malformed_guids."""
    objects = Register(spark, root).addressobjects
    out = out or work_dir(spark, "attach_guid")
    result = settlement_postcodes_job(spark, root, as_of, out)
    _report_malformed_guids(objects, result, out)
    return attach_guid(result, objects)


def _attach_code_job(spark, root, typeid, column, as_of):
    reg = Register(spark, root)
    return attach_code(settlement_postcodes_job(spark, root, as_of), reg.addressobjects, reg.addr_obj_params,
                       typeid, column, as_of)


def attach_okato_job(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return _attach_code_job(spark, root, OKATO, "okato", as_of)


def attach_oktmo_job(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return _attach_code_job(spark, root, OKTMO, "oktmo", as_of)


def attach_kladr_job(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return _attach_code_job(spark, root, KLADR, "kladr", as_of)


def object_classifier_codes_job(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    reg = Register(spark, root)
    return object_classifier_codes(reg.addressobjects, reg.addr_obj_params, as_of)


def settlement_register_job(spark: SparkSession, root: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Whole job: house postcodes table, roll-up, enrichment, published table and reports.

    Writes under `out`: house_postcodes, settlement_register, and the reports
    report_postcode_conflicts, report_multiple_rows and report_malformed_guids.
    Returns the published table read back.
    """
    reg = Register(spark, root)
    out = out or work_dir(spark, "settlement_register")
    postcodes = _house_postcodes_table(spark, reg, out, as_of)
    rolled = settlement_postcodes(postcodes, reg.adm_hierarchy, reg.addressobjects)
    write_table(enrich(rolled, reg.addressobjects, reg.addr_obj_params, as_of), f"{out}/settlement_register",
                sort_within=["region", "objectid"])
    published = read_back(spark, f"{out}/settlement_register", schemas.SETTLEMENT_REGISTER)
    write_table(multiple_result_rows(published), f"{out}/report_multiple_rows")
    _report_malformed_guids(reg.addressobjects, published, out)
    return published


def refresh_codes(stored: DataFrame, objects: DataFrame, params: DataFrame, as_of=AS_OF) -> DataFrame:
    """Bring the classifier codes of a published register to `as_of`.

    A code changes where the object is current and has a value of that type valid on
    `as_of`, even a null one; every other code, column and row stays as stored. `stored`
    is shuffled once for all three updates, which share their keys.
    """
    for typeid, column in ((OKATO, "okato"), (OKTMO, "oktmo"), (KLADR, "kladr")):
        codes = object_codes_wide(objects, params, as_of, {typeid: column})
        stored = update_from(stored, codes, ["region", "objectid"], [column])
    return stored


def refresh_settlement_codes_job(spark: SparkSession, root: str, first_as_of=dt.date(2018, 1, 1), as_of=AS_OF,
                                 out: str | None = None) -> DataFrame:
    """Publish the register for `first_as_of`, then update the codes of the stored table to `as_of`."""
    reg = Register(spark, root)
    out = out or work_dir(spark, "refresh_settlement_codes")
    stored = settlement_register_job(spark, root, first_as_of, out)
    write_table(refresh_codes(stored, reg.addressobjects, reg.addr_obj_params, as_of), f"{out}/refreshed")
    refreshed = read_back(spark, f"{out}/refreshed", schemas.SETTLEMENT_REGISTER)
    write_table(refreshed, f"{out}/settlement_register", sort_within=["region", "objectid"])
    return read_back(spark, f"{out}/settlement_register", schemas.SETTLEMENT_REGISTER)


def published_key_check_job(spark: SparkSession, root: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Rows, keys and repeated keys of both postcode tables, which readers expect to be unique by object.

    The rows behind every repeated key are written to `<out>/repeated_<table>`.
    """
    out = out or work_dir(spark, "published_key_check")
    counts = []
    for name, table in (("house_postcodes", house_postcodes_job(spark, root, as_of, out)),
                        ("settlement_postcodes", settlement_postcodes_job(spark, root, as_of, out))):
        write_table(table.join(duplicate_groups(table, PUBLISHED_KEY), PUBLISHED_KEY, "left_semi"),
                    f"{out}/repeated_{name}")
        by_key = table.groupBy(*PUBLISHED_KEY).agg(F.count(F.lit(1)).alias("_n"))
        counts.append(by_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n_rows"), F.count(F.lit(1)).alias("n_keys"),
                                 F.count(F.when(F.col("_n") > 1, 1)).alias("repeated_keys"))
                      .select(F.lit(name).alias("table_name"), "n_rows", "n_keys", "repeated_keys"))
    return counts[0].unionByName(counts[1])


def settlements_without_postcode_job(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    reg = Register(spark, root)
    return settlements_without_postcode(settlement_postcodes_job(spark, root, as_of), reg.adm_hierarchy,
                                        reg.addressobjects)



def settlement_postcode_changes_job(spark: SparkSession, root: str, before=BEFORE, after=AS_OF) -> DataFrame:
    reg = Register(spark, root)
    return settlement_postcode_changes(reg.houses_params, reg.adm_hierarchy, reg.addressobjects, before, after)


def settlement_house_counts_job(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    reg = Register(spark, root)
    return settlement_house_counts(reg.houses, house_postcodes(reg.houses_params, as_of), reg.adm_hierarchy,
                                   reg.addressobjects)
