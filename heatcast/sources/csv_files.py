"""CSV files whose columns are bound by their own headers.

A CSV scan over several files takes the header of one of them for all, so files with another column order would be
read wrongly.  Here one scan finds the first line of every file, and files with equal headers are then read together.
"""

from __future__ import annotations

import csv
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

BYTE_ORDER_MARK = "\ufeff"


def _path(uri: str) -> str:
    """A file's address as a path that Spark reads; local files are listed in two forms, with one slash or three."""
    return re.sub("^file:/+", "file:///", unquote(uri))


def csv_paths(spark: SparkSession, path: str) -> list[str]:
    """Paths of the CSV files at or under ``path``, from Spark's file listing; no file is read."""
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(path).inputFiles()
    return sorted(_path(file) for file in files)


def headers(spark: SparkSession, paths: list[str], sep: str = ",") -> dict[str, tuple[str, ...]]:
    """Column names in the first line of each file; () for an empty file.

    All files are scanned in one job, however many there are.
    """
    if not paths:
        return {}
    lines = spark.read.text(paths).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"))
    first = lines.where("start = 0").groupBy("path").agg(F.min_by("value", "line").alias("header"))
    found = {_path(r.path): tuple(next(csv.reader([r.header.removeprefix(BYTE_ORDER_MARK)], delimiter=sep), ()))
             for r in first.collect()}
    return {path: found.get(path, ()) for path in paths}


def by_header(spark: SparkSession, names: dict[str, tuple[str, ...]], sep: str = ",",
              multi_line: bool = False) -> list[DataFrame]:
    """One text-typed scan for each distinct header among ``names`` (path to header).

    Quoted fields may hold the separator and doubled quotes; with ``multi_line`` also line breaks, and then each
    file is read by one task.  Of columns with equal names the first keeps it.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in names.items():
        groups.setdefault(header, []).append(path)
    reader = (spark.read.option("header", True).option("sep", sep).option("encoding", "UTF-8").option("quote", '"')
              .option("escape", '"').option("multiLine", multi_line))
    scans = []
    for header, paths in groups.items():
        if header:
            unique = [c if c not in header[:i] else f"{c} ({i + 1})" for i, c in enumerate(header)]
            schema = T.StructType([T.StructField(c, T.StringType()) for c in unique])
            scans.append(reader.schema(schema).csv(paths))
    return scans
