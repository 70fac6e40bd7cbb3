"""Named jobs: each takes a session and the folder holding the input tables
and returns the job's result as a DataFrame (writing tables where the job
publishes one)."""

from __future__ import annotations

from importlib import resources


def check_sql(name: str) -> str:
    """The SQL statement (DuckDB dialect) that states what job ``name`` returns.

    These statements are independent restatements of the jobs over the same
    input tables, used to test the Spark plans.
    """
    return resources.files("demandtree.plans").joinpath("sql", f"{name}.sql").read_text()


def check_sql_names() -> list[str]:
    """Names of the jobs that have a SQL restatement."""
    folder = resources.files("demandtree.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
