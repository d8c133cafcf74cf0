"""Schemas and I/O for Parquet tables, TSV files and event logs."""
