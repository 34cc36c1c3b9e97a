"""Parquet sinks that stay consistent when a job is interrupted and rerun."""
