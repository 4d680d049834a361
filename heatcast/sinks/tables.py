"""Table writers.

``replace_table`` swaps a whole table; ``overwrite_partitions`` replaces only
the ``ym`` partitions present in the new rows (dynamic partition overwrite),
so months a load does not supply keep their rows.  Both go through Spark's
commit protocol: a task lost mid-write is retried and only one attempt's
files are committed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the whole content of the Parquet table at ``path``.

    The overwrite mode is pinned to static, so a session set to dynamic
    partition overwrite still replaces every partition.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def ensure_partitioned_table(spark: SparkSession, path: str, schema: StructType,
                             partition_by: str = "ym") -> None:
    """Create an empty table partitioned by ``partition_by`` if nothing exists at ``path``.

    The ``ignore`` save mode leaves an existing path untouched, checking only
    that the path exists, without listing or reading the table.
    """
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(partition_by).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str = "ym") -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for; leave the others.

    Rows are clustered by the partition column first, so a partition is written
    as few files; adaptive execution splits one that is too large for a task.
    """
    (df.hint("rebalance", partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(path))


def write_csv(df: DataFrame, path: str, sep: str = ",", partition_by: list[str] | None = None,
              mode: str = "overwrite") -> None:
    """UTF-8 text with a header line, ``sep``-separated, optionally one folder per partition."""
    writer = df.write.mode(mode).option("header", True).option("sep", sep).option("encoding", "UTF-8")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
