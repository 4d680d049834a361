"""Streaming jobs run to completion over the answers landed so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatcast.session import run_dir
from heatcast.streaming import responses as srs


def payload_reject_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected answers per department and reason, counted as a stream."""
    out_dir = out_dir or run_dir(spark, "payload_reject_stream")
    return srs.run_reject_counts(spark, data_dir, out_dir, pattern="meteo_reponses.parquet*")


def weather_payload_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Station monthly weather kept current as answers stream in."""
    out_dir = out_dir or run_dir(spark, "weather_payload_stream")
    return srs.run_station_monthly(spark, data_dir, out_dir, pattern="meteo_reponses.parquet*")
