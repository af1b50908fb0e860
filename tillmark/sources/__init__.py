"""Data sources and sinks: Parquet tables, CSV folders, uploaded files and job outputs."""
