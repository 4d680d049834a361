"""Fetching a year of weather for every station and landing the answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatcast.operators import stations as st
from heatcast.session import run_dir
from heatcast.sources.tables import read_table
from heatcast.sources.weather_service import Transport, fetch_with_retry, land


def fetch_year(spark: SparkSession, data_dir: str, year: int = 2025, transport: Transport | None = None,
               out_dir: str | None = None, **options) -> DataFrame:
    """Select stations from the commune lists, fetch the year for each, land and return every attempt."""
    out_dir = out_dir or run_dir(spark, "fetch_with_retry")
    requests = st.fetch_requests(st.select_stations(read_table(spark, data_dir, "communes")), year)
    path = f"{out_dir}/meteo_reponses"
    land(fetch_with_retry(requests, transport=transport, **options), path)
    return spark.read.parquet(path)
