"""Tables published at a stable place, each new state written beside the old one.

A published table is a folder with ``data/<version>``, the table's states, and ``versions``, which records every
state that was written in full.  Readers take the newest recorded one.  A run that fails while it writes therefore
leaves the table as it was, and a query that is still reading the former state is not disturbed.  Earlier states stay
until the storage's own retention removes them.
"""

from __future__ import annotations

import os
import time
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from heatcast.session import shared_dir
from heatcast.sinks.tables import replace_table, table_exists


def publish(rows: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Make ``rows`` the content of the published table at ``table`` and return them read back."""
    spark = rows.sparkSession
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    replace_table(rows, f"{table}/data/{version}", partition_by)
    (spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at"))
     .write.mode("append").parquet(f"{table}/versions"))
    return spark.read.schema(rows.schema).parquet(f"{table}/data/{version}").select(*rows.columns)


def published(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The newest state of the published table at ``table``; empty if nothing was published yet."""
    if not table_exists(spark, f"{table}/versions"):
        return spark.createDataFrame([], schema)
    newest = spark.read.parquet(f"{table}/versions").agg(F.max("version")).first()[0]
    return spark.read.schema(schema).parquet(f"{table}/data/{newest}").select(*schema.fieldNames())


def store_of(spark: SparkSession, data_dir: str) -> str:
    """Folder of the tables published from the landed tables in ``data_dir``.

    It is the same on every run and differs between data folders, so one landing never replaces another's tables.
    """
    name = os.path.basename(data_dir.rstrip("/"))
    return f"{shared_dir(spark)}/heatcast/published/{name}-{zlib.crc32(data_dir.rstrip('/').encode()):08x}"
