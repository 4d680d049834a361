"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from heatcast.session import run_dir


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from every column of ``rows``."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name = f"_{name}"
    return name


def stored(rows: DataFrame) -> DataFrame:
    """``rows``, computed once, written as Parquet to a new folder on shared storage and read back.

    Later steps start from the files, so a lost executor repeats none of the earlier ones, and Spark knows their
    size: it packs small files into few tasks and joins small tables without a shuffle.
    """
    path = run_dir(rows.sparkSession, "corpus-step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
