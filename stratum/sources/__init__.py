"""Readers and writers: CSV extract lines, Parquet, API responses, relational sources."""
