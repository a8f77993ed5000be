"""Readers and writers: parquet tables, raw text lines, CSV outputs."""
