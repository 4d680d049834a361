"""An idempotent sink for update-mode streams, and its consolidated view.

Each micro-batch's updated rows are written to their own ``batch_id=N``
folder with overwrite, so a batch replayed after a failure rewrites the same
folder instead of adding rows.  The current table is, per key, the row from
the latest batch: a ``max_by`` aggregation that runs map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from heatcast.sinks import table_exists


def batch_writer(path: str):
    """``foreachBatch`` function writing each micro-batch to ``path/batch_id=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def latest_rows(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """Per key, the row of the latest batch in the change log at ``path``; with ``schema``, none before the first batch."""
    if schema and not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, batch_id bigint")
    log = reader.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = (log.groupBy(*keys)
              .agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v")))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
