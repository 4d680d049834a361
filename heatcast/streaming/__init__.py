"""Structured Streaming jobs over weather-archive answers as they land."""
