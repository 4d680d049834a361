"""Readers: landed Parquet tables, the semicolon export, department GeoJSON,
monthly weather files and the weather-archive service."""

from heatcast.sources.tables import read_table

__all__ = ["read_table"]
