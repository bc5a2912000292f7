"""Parquet sources and sinks with declared schemas."""
