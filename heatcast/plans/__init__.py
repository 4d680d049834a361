"""Named jobs.  Each takes ``(spark, data_dir, ...)`` and returns a DataFrame.

``data_dir`` is a folder holding the landed tables as ``<name>.parquet``.
Parameters default to the dashboard defaults.  Jobs that must write keep
their tables in a fresh folder under the cluster's shared folder unless an
output folder is given.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over tables named as landed.

    Used by the tests as an independent statement of each result.
    """
    return resources.files("heatcast.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def sql_names() -> list[str]:
    """Jobs that have a SQL statement of their result."""
    folder = resources.files("heatcast.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
