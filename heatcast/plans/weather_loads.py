"""Loading landed weather answers into the stored month-partitioned table.

A year's load validates the answers, keeps rejected ones apart with their
reason, computes each station's monthly means and replaces only the ``ym``
partitions the year supplies; months it does not supply keep their rows.
Loading a year again gives the same table, so a run stopped half-way is
finished by running it again.  The backfill applies the year load to every
landed year, oldest first, and records each finished year so a restart
skips it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from heatcast.operators import responses as rs
from heatcast.operators import stations as st
from heatcast.schemas import WEATHER_COLUMNS, WEATHER_SCHEMA
from heatcast.sinks import ensure_partitioned_table, overwrite_partitions, replace_table, table_exists


@dataclass
class YearLoad:
    """What a year's load wrote and found."""
    year: int
    rejected: DataFrame
    missing_departments: DataFrame | None


def new_monthly_rows(responses: DataFrame, year: int | None = None) -> DataFrame:
    """Stored-table rows (plus ``annee``) from the counted answers, of ``year`` if given.

    Days outside an answer's year are left out, so a load never touches another year's months.
    """
    if year is not None:
        responses = responses.filter(F.col("annee") == year)
    monthly = rs.station_monthly(responses).filter(F.year("date") == F.col("annee"))
    return monthly.select("date", "departement", "code_insee", "temperature", "ensoleillement",
                          F.date_format("date", "yyyyMM").alias("ym"),
                          F.current_timestamp().alias("loaded_at"), "annee")


def load_weather_year(spark: SparkSession, responses: DataFrame, table: str, year: int,
                      communes: DataFrame | None = None, rejects: str | None = None,
                      report: str | None = None) -> YearLoad:
    """Load one year of answers into the table at ``table``.

    Creates the table if absent, writes rejected attempts under ``rejects``
    (partition ``annee`` replaced), and replaces the year's ``ym``
    partitions.  With ``communes`` the departments whose station got no
    usable answer are returned, and written under ``report`` (partition
    ``annee`` replaced) when given.
    """
    ensure_partitioned_table(spark, table, WEATHER_SCHEMA, "ym")
    answers = responses.filter(F.col("annee") == year)
    bad = rs.rejected(answers)
    if rejects:
        replace_table(bad.drop("annee"), f"{rejects}/annee={year}")
    overwrite_partitions(new_monthly_rows(answers).select(*[f.name for f in WEATHER_SCHEMA.fields]),
                         table, "ym")
    missing = None
    if communes is not None:
        missing = st.missing_departments(st.select_stations(communes), answers, year)
        if report:
            replace_table(missing, f"{report}/annee={year}")
    return YearLoad(year, bad, missing)


def read_weather_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored table with its declared schema (``ym`` stays text)."""
    return spark.read.schema(WEATHER_SCHEMA).parquet(table)


def loaded_years(spark: SparkSession, ledger: str) -> set[int]:
    """Years the ledger at ``ledger`` records as fully loaded."""
    if not table_exists(spark, ledger):
        return set()
    return {r.annee for r in spark.read.parquet(ledger).select("annee").distinct().collect()}


def backfill_weather(spark: SparkSession, responses: DataFrame, table: str, ledger: str,
                     rejects: str | None = None, stop_after: int | None = None) -> list[int]:
    """Load every landed year not yet in the ledger, as year loads oldest first would.

    The pending years are loaded in one partition overwrite; no two years
    supply the same ``ym``.  The years are
    recorded in the ledger after the write commits; a run stopped before
    that repeats them on restart, which is safe because loads are
    idempotent.  ``stop_after`` loads at most that many years per call (to
    resume later).  Returns the years loaded by this call.
    """
    years = sorted(r.annee for r in responses.select("annee").distinct().collect() if r.annee is not None)
    done = loaded_years(spark, ledger)
    pending = [y for y in years if y not in done]
    if stop_after is not None:
        pending = pending[:stop_after]
    if not pending:
        return []
    answers = responses.filter(F.col("annee").isin(pending))
    if rejects:
        (rs.rejected(answers).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("annee").parquet(rejects))
    rows = new_monthly_rows(answers)
    ensure_partitioned_table(spark, table, WEATHER_SCHEMA, "ym")
    overwrite_partitions(rows.select(*[f.name for f in WEATHER_SCHEMA.fields]), table, "ym")
    (spark.createDataFrame([(y,) for y in pending], "annee int").withColumn("loaded_at", F.current_timestamp())
     .write.mode("append").parquet(ledger))
    return pending


def stored_rows(spark: SparkSession, table: str) -> DataFrame:
    """The table's rows without the load time."""
    return read_weather_table(spark, table).select(*WEATHER_COLUMNS)
