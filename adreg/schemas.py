"""Declared schemas of the register tables and of the published results.

Every column is nullable and lower-case. Keys and flags are bigint (flags stay
0/1), every text value is a string (postcodes and codes are never numeric), and
dates are dates. Schemas are always passed to readers; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {"bigint": T.LongType(), "string": T.StringType(), "date": T.DateType(), "boolean": T.BooleanType()}


def struct(ddl: str) -> T.StructType:
    """Build a StructType from `name type, name type, ...` with all fields nullable."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Regional tables; `region` comes from the dump's region folder.
ADDRESSOBJECTS = struct(
    "region bigint, id bigint, objectid bigint, objectguid string, changeid bigint, name string, "
    "typename string, level bigint, opertypeid bigint, previd bigint, nextid bigint, updatedate date, "
    "startdate date, enddate date, isactual bigint, isactive bigint"
)
ADDR_OBJ_PARAMS = struct(
    "region bigint, id bigint, objectid bigint, changeid bigint, changeidend bigint, typeid bigint, "
    "value string, updatedate date, startdate date, enddate date"
)
HOUSES = struct(
    "region bigint, id bigint, objectid bigint, objectguid string, changeid bigint, housenum string, "
    "addnum1 string, addnum2 string, housetype bigint, addtype1 bigint, addtype2 bigint, opertypeid bigint, "
    "previd bigint, nextid bigint, updatedate date, startdate date, enddate date, isactual bigint, isactive bigint"
)
HOUSES_PARAMS = ADDR_OBJ_PARAMS
ADM_HIERARCHY = struct(
    "region bigint, id bigint, objectid bigint, parentobjid bigint, changeid bigint, regioncode string, "
    "areacode string, citycode string, placecode string, plancode string, streetcode string, previd bigint, "
    "nextid bigint, updatedate date, startdate date, enddate date, isactive bigint, path string"
)
MUN_HIERARCHY = struct(
    "region bigint, id bigint, objectid bigint, parentobjid bigint, changeid bigint, oktmo string, "
    "previd bigint, nextid bigint, updatedate date, startdate date, enddate date, isactive bigint, path string"
)

# Dictionaries, loaded once from the dump root.
_TYPE_DICT = "id bigint, name string, shortname string, descr string, updatedate date, startdate date, enddate date, isactive bigint"
HOUSETYPES = struct(_TYPE_DICT)
ADDHOUSETYPES = struct(_TYPE_DICT)
APARTMENTTYPES = struct(_TYPE_DICT)
ROOMTYPES = struct(_TYPE_DICT)
OPERATIONTYPES = struct(_TYPE_DICT)
ADDRESSOBJECTTYPES = struct(
    "id bigint, level bigint, shortname string, name string, descr string, updatedate date, startdate date, "
    "enddate date, isactive bigint"
)
NDOCKINDS = struct("id bigint, name string")
NDOCTYPES = struct("id bigint, name string, startdate date, enddate date")
OBJECTLEVELS = struct(
    "level bigint, name string, shortname string, updatedate date, startdate date, enddate date, isactive bigint"
)
PARAMTYPES = struct(
    "id bigint, name string, code string, descr string, updatedate date, startdate date, enddate date, isactive bigint"
)

# External postcode-to-city lookup supplied by the user.
CITY_INDEXES = struct("code bigint, zip_code string, city_name string")

# Raw lines of an update dump: one row per line of each XML file.
DELTA_RECORDS = struct("path string, line bigint, line_text string")

REGIONAL = {
    "addressobjects": ADDRESSOBJECTS,
    "addr_obj_params": ADDR_OBJ_PARAMS,
    "adm_hierarchy": ADM_HIERARCHY,
    "mun_hierarchy": MUN_HIERARCHY,
    "houses": HOUSES,
    "houses_params": HOUSES_PARAMS,
}
DICTIONARIES = {
    "addhousetypes": ADDHOUSETYPES,
    "addressobjecttypes": ADDRESSOBJECTTYPES,
    "apartmenttypes": APARTMENTTYPES,
    "housetypes": HOUSETYPES,
    "ndockinds": NDOCKINDS,
    "ndoctypes": NDOCTYPES,
    "objectlevels": OBJECTLEVELS,
    "operationtypes": OPERATIONTYPES,
    "paramtypes": PARAMTYPES,
    "roomtypes": ROOMTYPES,
}
TABLES = {**REGIONAL, **DICTIONARIES, "city_indexes": CITY_INDEXES, "delta_records": DELTA_RECORDS,
          "delta_next": DELTA_RECORDS}

# Published results.
HOUSE_POSTCODES = struct("region bigint, objectid bigint, value string")
SETTLEMENT_POSTCODES = struct("region bigint, zip_code string, typename string, name string, level bigint, objectid bigint")
SETTLEMENT_REGISTER = struct(
    "region bigint, zip_code string, typename string, name string, level bigint, objectid bigint, "
    "objectguid string, okato string, kladr string, oktmo string"
)
HOUSE_DIRECTORY = struct(
    "region bigint, h_objectid bigint, addr_objectid bigint, level bigint, zip_code string, typename string, "
    "name string, housetype string, housenum string, addtype1 string, addnum1 string, addtype2 string, addnum2 string"
)
STREET_POSTCODES = struct("region bigint, level bigint, zip_code string, typename string, name string, city string")
STREETS_BY_POSTCODE = struct("region bigint, city_name string, zip_code string, name string")
HOUSES_BY_STREET = struct("region bigint, city_name string, zip_code string, typename string, name string, housenum string")
