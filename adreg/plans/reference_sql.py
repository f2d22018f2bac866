"""Reference SQL for the queries whose result plain SQL can state.

Each statement is written for DuckDB over views named like the register tables,
with the reporting date 2024-10-30 inline. Tests run a query on Spark and its
statement on DuckDB over the same Parquet files and compare the rows; the SQL
uses plain recursion and window functions, so it checks the Spark plans
(aggregate-first tree walks, max_by picks) by an independent route.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the queries that have a reference statement."""
    folder = resources.files("adreg.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The reference statement of query `name`."""
    return resources.files("adreg.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def all_statements() -> dict[str, str]:
    return {name: statement(name) for name in names()}
