"""Readers and writers: Parquet tables, raw dumps, CSV files, databases and saved models."""
