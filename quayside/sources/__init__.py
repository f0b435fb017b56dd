"""Readers and writers: parquet tables, XML feed archives, stored pages, CSV and partitioned outputs."""
