"""Readers and writers: Parquet tables, CSV files and versioned outputs."""
