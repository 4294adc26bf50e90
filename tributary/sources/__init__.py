"""Readers and writers: parquet tables, raw text lines, CSV/TSV, catalog tables,
external connector formats, and the sinks the jobs write to."""
