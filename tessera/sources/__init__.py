"""Readers and writers for the stored tables: Parquet, pipe-delimited CSV and XML."""
