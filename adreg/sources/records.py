"""XML records of the register dumps, parsed and typed on the JVM.

A dump file is an XML declaration, a root element and one self-closing record
element per row whose upper-case attributes are the table's columns; an absent
attribute is null. Records are parsed with regular-expression functions and typed
with `try_cast`, so a bad value rejects one record instead of
failing the read, and no row passes through Python.

`EntitySpec` declares what to load: file prefix, root and record element, typed
schema, keys and whether files sit in region folders. `ENTITIES` holds the specs
of the sixteen register entities.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adreg import schemas
from adreg.functions.expressions import xml_unescape

BOM = "﻿"
# Name and value of an attribute; the value stands between two double or two single quotes.
ATTRIBUTE = r"""([A-Za-z_][A-Za-z0-9_.:-]*)\s*=\s*["']((?<=")[^"]*(?=")|(?<=')[^']*(?='))["']"""
INTEGER = r"^-?[0-9]+$"
DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


@dataclass(frozen=True)
class EntitySpec:
    """How one entity of a dump is found, parsed and typed."""

    table: str
    prefix: str
    root_tag: str
    row_tag: str
    schema: T.StructType
    keys: tuple[str, ...]
    regional: bool = True
    attribute_names: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[T.StructField]:
        """Columns carried by attributes: every schema column except `region`."""
        return [f for f in self.schema.fields if f.name != "region"]

    def attribute(self, column: str) -> str:
        """Attribute name of a column; upper-case column name unless declared otherwise."""
        return self.attribute_names.get(column, column.upper())


def _regional(table, prefix, root, row):
    return EntitySpec(table, prefix, root, row, schemas.REGIONAL[table], ("region", "id"), True)


def _dictionary(table, prefix, root, row, key="id"):
    return EntitySpec(table, prefix, root, row, schemas.DICTIONARIES[table], (key,), False)


# Record layout of the register dump: file prefix, root element and record element per entity.
ENTITIES = {
    "addressobjects": _regional("addressobjects", "AS_ADDR_OBJ", "ADDRESSOBJECTS", "OBJECT"),
    "addr_obj_params": _regional("addr_obj_params", "AS_ADDR_OBJ_PARAMS", "PARAMS", "PARAM"),
    "adm_hierarchy": _regional("adm_hierarchy", "AS_ADM_HIERARCHY", "ITEMS", "ITEM"),
    "mun_hierarchy": _regional("mun_hierarchy", "AS_MUN_HIERARCHY", "ITEMS", "ITEM"),
    "houses": _regional("houses", "AS_HOUSES", "HOUSES", "HOUSE"),
    "houses_params": _regional("houses_params", "AS_HOUSES_PARAMS", "PARAMS", "PARAM"),
    "addhousetypes": _dictionary("addhousetypes", "AS_ADDHOUSE_TYPES", "HOUSETYPES", "HOUSETYPE"),
    "addressobjecttypes": _dictionary("addressobjecttypes", "AS_ADDR_OBJ_TYPES", "ADDRESSOBJECTTYPES",
                                      "ADDRESSOBJECTTYPE"),
    "apartmenttypes": _dictionary("apartmenttypes", "AS_APARTMENT_TYPES", "APARTMENTTYPES", "APARTMENTTYPE"),
    "housetypes": _dictionary("housetypes", "AS_HOUSE_TYPES", "HOUSETYPES", "HOUSETYPE"),
    "ndockinds": _dictionary("ndockinds", "AS_NORMATIVE_DOCS_KINDS", "NDOCKINDS", "NDOCKIND"),
    "ndoctypes": _dictionary("ndoctypes", "AS_NORMATIVE_DOCS_TYPES", "NDOCTYPES", "NDOCTYPE"),
    "objectlevels": _dictionary("objectlevels", "AS_OBJECT_LEVELS", "OBJECTLEVELS", "OBJECTLEVEL", key="level"),
    "operationtypes": _dictionary("operationtypes", "AS_OPERATION_TYPES", "OPERATIONTYPES", "OPERATIONTYPE"),
    "paramtypes": _dictionary("paramtypes", "AS_PARAM_TYPES", "PARAMTYPES", "PARAMTYPE"),
    "roomtypes": _dictionary("roomtypes", "AS_ROOM_TYPES", "ROOMTYPES", "ROOMTYPE"),
}
BY_PREFIX = {spec.prefix: spec for spec in ENTITIES.values()}


def register_entity(table: str, prefix: str, root_tag: str, row_tag: str, schema: T.StructType,
                    keys: tuple[str, ...], regional: bool = True,
                    attribute_names: dict[str, str] | None = None) -> EntitySpec:
    """Declare (or replace) an entity to load; the spec then drives the dump readers."""
    spec = EntitySpec(table, prefix, root_tag, row_tag, schema, tuple(keys), regional, dict(attribute_names or {}))
    ENTITIES[table] = spec
    BY_PREFIX[prefix] = spec
    return spec


def strip_bom(col: Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.when(col.startswith(BOM), F.substring(col, 2, 1 << 30)).otherwise(col)


def attributes(body: Column) -> Column:
    """`array<struct<n, v>>` of the attributes of one record, in written order, values unescaped."""
    written = F.arrays_zip(F.regexp_extract_all(body, F.lit(ATTRIBUTE), 1).alias("n"), F.regexp_extract_all(body, F.lit(ATTRIBUTE), 2).alias("v"))
    decoded = F.transform(written, lambda a: F.struct(a["n"].alias("n"), xml_unescape(a["v"]).alias("v")))
    return F.when(body.contains("&"), decoded).otherwise(written)


def _typed(value: str, data_type: T.DataType) -> str:
    """SQL expression of the text `value` as `data_type`, null where it doesn't convert."""
    if isinstance(data_type, T.LongType):
        return f"CASE WHEN {value} RLIKE '{INTEGER}' THEN try_cast({value} AS BIGINT) END"
    if isinstance(data_type, T.DateType):
        return f"CASE WHEN {value} RLIKE '{DATE}' THEN try_cast({value} AS DATE) END"
    return value


def conform(df: DataFrame, spec: EntitySpec, attrs: str = "_attrs", out: str = "_row") -> DataFrame:
    """Type the attributes in column `attrs` against `spec`.

    Adds `out`, a struct with one field per schema column except `region` (absent
    attribute: null), `_ok` (every attribute converts to its column type) and
    `_reason` (name of the first failing attribute in written order, null when
    valid). Attributes the schema does not name are ignored.
    """
    row, reason = typed_row(attrs, spec)
    return (df.withColumn(out, row).withColumn("_reason", reason)
            .withColumn("_ok", F.col("_reason").isNull()))


def typed_row(attrs: str, spec: EntitySpec) -> tuple[Column, Column]:
    """The typed struct of the attributes in column `attrs` against `spec`, and the first failing attribute's name.

    Both are written as SQL: a plan with hundreds of small expressions is parsed in one call,
    where building it column by column takes the driver many seconds.
    """
    fields = {spec.attribute(f.name): f for f in spec.columns}
    values = {name: f"get({attrs}.v, CAST(array_position({attrs}.n, '{name}') AS INT) - 1)" for name in fields}
    typed = {name: _typed(values[name], f.dataType) for name, f in fields.items()}
    row = ", ".join(f"'{f.name}', {typed[name]}" for name, f in fields.items())
    checks = " ".join(f"WHEN '{name}' THEN {_typed('x.v', f.dataType)} IS NULL" for name, f in fields.items()
                      if not isinstance(f.dataType, T.StringType))
    if not checks:
        return F.expr(f"named_struct({row})"), F.expr("CAST(NULL AS STRING)")
    # Attributes are only looked at one by one where one fails, or is written twice and may fail the second time.
    found, converted = (" + ".join(f"INT({e} IS NOT NULL)" for e in exprs.values()) for exprs in (values, typed))
    failing = f"get(filter({attrs}, x -> CASE x.n {checks} ELSE false END), 0).n"
    return F.expr(f"named_struct({row})"), F.expr(
        f"CASE WHEN {converted} = size({attrs}) THEN NULL"
        f" WHEN {converted} = {found} AND size(array_distinct({attrs}.n)) = size({attrs}) THEN NULL ELSE {failing} END")


def record_element(line: Column, tags) -> Column:
    """Record element name of a line that is one whole record (`<TAG ... />`), else null."""
    pattern = "(?s)^<(" + "|".join(tags) + r")(\s.*)?/>\z"
    return F.when(line.rlike(pattern), F.regexp_extract(line, pattern, 1))


def region_of(path: Column) -> Column:
    """Region number from the name of the folder holding the file."""
    return F.regexp_extract(path, r"([0-9]+)/[^/]*$", 1).try_cast("bigint")


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def entity_of(path: Column) -> Column:
    """Entity prefix: the file name up to the "_" before its 8-digit date."""
    return F.regexp_extract(file_name(path), r"^(.+?)_[0-9]{8}(_|\.|$)", 1)
