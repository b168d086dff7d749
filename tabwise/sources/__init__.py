"""Readers for Parquet tables, CSV files and raw uploaded CSV lines."""
