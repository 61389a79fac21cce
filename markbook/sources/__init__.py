"""Readers and writers: input tables, configuration, Parquet stores and CSV datasets."""
