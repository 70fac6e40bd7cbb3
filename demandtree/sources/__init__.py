"""Readers and writers: parquet tables, header CSV files, published forecast tables."""
