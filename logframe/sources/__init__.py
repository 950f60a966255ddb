"""Readers and writers: declared schemas, Parquet tables, raw text files, CSV reports."""
