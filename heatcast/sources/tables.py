"""Landed tables are Parquet files named after the table inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatcast.schemas import LANDED_SCHEMAS
from heatcast.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Parquet binds columns by name, so the declared schema also checks the
    landed types.  The scan is lazy: later ``select`` and ``filter`` calls
    are pushed into the Parquet reader, so only the needed columns and row
    groups are read.
    """
    reader = spark.read
    if name in LANDED_SCHEMAS:
        reader = reader.schema(LANDED_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))

