"""A small hand-made register with known results.

All names, codes and dates here are made up for the tests. Region 1 holds a region
subject (10), a district (20) reached at two depths, settlements 30 (with an old
inactive version), 31 (no houses) and 32 (a house with no street), streets 40 and 41
sharing a name under different types, and an inactive street 42 that ends its chain.
Region 2 reuses object id 10 to show that walks stay inside a region.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adreg import schemas

D = dt.date
OPEN = D(2079, 6, 6)

OBJECTS = [  # region, objectid, typename, name, level, isactive
    (1, 10, "обл", "Северная", 1, 1),
    (1, 20, "р-н", "Лесной", 2, 1),
    (1, 30, "с", "Сосновка", 6, 1),
    (1, 30, "с", "Старое", 6, 0),
    (1, 31, "д", "Пустошь", 6, 1),
    (1, 32, "д", "Ёлкино", 6, 1),
    (1, 40, "ул", "Мира", 8, 1),
    (1, 41, "пер", "Мира", 8, 1),
    (1, 42, "ул", "Снесённая", 8, 0),
    (2, 10, "г", "Южный", 1, 1),
]
ACTIVE_EDGES = {1: [(10, 0), (20, 10), (30, 20), (31, 20), (32, 20), (40, 30), (41, 30), (42, 30), (100, 40),
                    (101, 40), (102, 41), (103, 42), (104, 32), (105, 40), (106, 40)],
                2: [(10, 0), (100, 10)]}
INACTIVE_EDGES = {1: [(101, 32)]}
HOUSE_PARAMS = [  # region, objectid, typeid, value, start, end
    (1, 100, 5, "101001", D(2020, 1, 1), OPEN),
    (1, 100, 5, "100001", D(2010, 1, 1), D(2020, 1, 1)),
    (1, 100, 6, "000000", D(2020, 1, 1), OPEN),
    (1, 101, 5, "101000", D(2020, 1, 1), D(2024, 10, 30)),
    (1, 102, 5, "101001", D(2024, 10, 30), OPEN),
    (1, 103, 5, "100000", D(2020, 1, 1), OPEN),
    (1, 104, 5, "102000", D(2020, 1, 1), OPEN),
    (1, 105, 5, "100900", D(2020, 1, 1), OPEN),
    (1, 106, 5, "101001", D(2020, 1, 1), OPEN),
    (2, 100, 5, "020000", D(2020, 1, 1), OPEN),
]
HOUSES = [  # region, objectid, housenum, housetype, addtype1, addnum1, addtype2, addnum2, isactive
    (1, 100, "2", 2, None, None, None, None, 1),
    (1, 101, "1", 2, None, None, None, None, 1),
    (1, 102, "5", 9, None, None, None, None, 1),
    (1, 103, "7", 2, None, None, None, None, 1),
    (1, 104, "3", 2, 1, "1", 2, "4", 1),
    (1, 105, "9", 2, None, None, None, None, 0),
    (1, 106, "10", 2, 1, "А", None, None, 1),
    (2, 100, "1", 2, None, None, None, None, 1),
]
OBJECT_PARAMS = [  # region, objectid, typeid, value, start, end
    (1, 30, 6, "01201", D(2020, 1, 1), OPEN),
    (1, 30, 7, "01601", D(2020, 1, 1), OPEN),
    (1, 30, 10, "0100100", D(2020, 1, 1), OPEN),
    (1, 32, 6, "01999", D(2020, 1, 1), D(2021, 1, 1)),
]
CITIES = [(101000, None, "Сосновка"), (101001, None, "Сосновка"), (20000, None, "Южный")]


def _frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = schemas.TABLES[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


class Register:
    """The fixture as DataFrames; keyword arguments replace rows to build failure cases."""

    def __init__(self, spark: SparkSession, objects=None, adm=None, mun=None, house_params=None, cities=None):
        self.spark = spark
        ids = iter(range(1, 10_000))
        self.addressobjects = _frame(spark, "addressobjects", [
            dict(region=r, id=next(ids), objectid=o, objectguid=f"{o:08x}-0000-4000-8000-{r:012x}", typename=t,
                 name=n, level=lv, isactive=a, isactual=a, startdate=D(2000, 1, 1), enddate=OPEN)
            for r, o, t, n, lv, a in (objects or OBJECTS)])
        self.adm_hierarchy = _frame(spark, "adm_hierarchy", self._edges(adm, ids))
        self.mun_hierarchy = _frame(spark, "mun_hierarchy", self._edges(mun, ids))
        self.houses_params = _frame(spark, "houses_params", [
            dict(region=r, id=next(ids), objectid=o, typeid=t, value=v, startdate=s, enddate=e, updatedate=s)
            for r, o, t, v, s, e in (house_params or HOUSE_PARAMS)])
        self.houses = _frame(spark, "houses", [
            dict(region=r, id=next(ids), objectid=o, housenum=n, housetype=ht, addtype1=a1, addnum1=n1,
                 addtype2=a2, addnum2=n2, isactive=a, isactual=a)
            for r, o, n, ht, a1, n1, a2, n2, a in HOUSES])
        self.addr_obj_params = _frame(spark, "addr_obj_params", [
            dict(region=r, id=next(ids), objectid=o, typeid=t, value=v, startdate=s, enddate=e)
            for r, o, t, v, s, e in OBJECT_PARAMS])
        self.housetypes = _frame(spark, "housetypes", [dict(id=2, name="Дом", descr="Дом")])
        self.addhousetypes = _frame(spark, "addhousetypes", [dict(id=1, descr="Корпус"), dict(id=2, descr="Строение")])
        self.city_indexes = spark.createDataFrame(cities or CITIES, schemas.CITY_INDEXES)

    @staticmethod
    def _edges(edges, ids):
        active, inactive = edges if edges else (ACTIVE_EDGES, INACTIVE_EDGES)
        rows = []
        for flag, table in ((1, active), (0, inactive)):
            for region, pairs in table.items():
                rows += [dict(region=region, id=next(ids), objectid=c, parentobjid=p, isactive=flag)
                         for c, p in pairs]
        return rows
