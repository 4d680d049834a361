"""The yearly consumption export.

The published file is ';'-separated text with French headers.  Columns are
always chosen by header text: an explicit CSV schema would bind by position
and silently read the wrong column if the export's column order changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from heatcast.schemas import EXPORT_HEADERS
from heatcast.sources.csv_files import by_header, csv_paths, headers
from heatcast.sources.tables import read_table


def read_consumption_export(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read the published CSV export as text and rename headers to landed field names.

    ``path`` is a file or a folder of ``.csv`` files, which may differ in their
    column order.  Fields may hold quoted separators, quotes and line breaks.
    Headers not in the known list keep their text; a known field that no
    file has is null.
    """
    scans = [raw.select(*[F.col(f"`{c}`").alias(EXPORT_HEADERS.get(c, c)) for c in raw.columns])
             for raw in by_header(spark, headers(spark, csv_paths(spark, path), sep), sep, multi_line=True)]
    known = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType())
                                                    for c in EXPORT_HEADERS.values()]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans, known)


def read_landed_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed export table (every field as text)."""
    return read_table(spark, data_dir, "conso_departements")
