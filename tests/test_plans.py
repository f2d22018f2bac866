"""Plan shape: filters reach the scan, dictionaries are broadcast, no Python runs per row."""

from __future__ import annotations

import contextlib
import io

from adreg.plans import directory, settlement
from adreg.sources.register import Register
from comparison import sf_dir


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_directory_plan(spark):
    reg = Register(spark, sf_dir("sf0.001"))
    plan = _plan(directory.house_directory(reg.houses, reg.houses_params, reg.mun_hierarchy, reg.addressobjects,
                                           reg.housetypes, reg.addhousetypes))
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "EqualTo(typeid,5)" in plan and "EqualTo(isactive,1)" in plan


def test_postcode_snapshot_pushes_filters(spark):
    plan = _plan(settlement.house_postcodes(Register(spark, sf_dir("sf0.001")).houses_params))
    assert "LessThanOrEqual(startdate,2024-10-30)" in plan and "GreaterThanOrEqual(enddate,2024-10-30)" in plan
    assert "ReadSchema: struct<region:bigint,id:bigint,objectid:bigint,typeid:bigint,value:string" in plan
    assert "changeid" not in plan.split("ReadSchema:")[1].split("\n")[0]
