"""Profiling of a landed table: distinct values, distinct counts, completeness.

Columns are unpivoted into (colonne, valeur) rows in the same pass as the
scan, then grouped: partial aggregation removes repeated values before the
shuffle, so a value held by a third of the rows costs one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _long(df: DataFrame, columns: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("colonne"), F.col(f"`{c}`").cast("string").alias("valeur"))
                      for c in columns])
    return df.select(F.inline(pairs))


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct (colonne, valeur) pairs; null is one value."""
    return _long(df, columns).distinct()


def distinct_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact number of distinct values per column, null counted as one value."""
    columns = columns or df.columns
    return (_long(df, columns).distinct()
            .groupBy("colonne").agg(F.count("*").alias("nb_distinct")))


def profile_columns(df: DataFrame) -> DataFrame:
    """Row count, column count and non-null count per column, in one pass."""
    columns = df.columns
    counts = df.agg(F.count("*").alias("__rows"),
                    *[F.count(F.col(f"`{c}`")).alias(c) for c in columns])
    return (counts.unpivot(["__rows"], columns, "colonne", "non_nuls")
            .select("colonne", F.col("__rows").alias("nb_lignes"),
                    F.lit(len(columns)).cast("int").alias("nb_colonnes"), "non_nuls"))
