"""Readers: typed Parquet tables and parsers for raw delimited lines."""
