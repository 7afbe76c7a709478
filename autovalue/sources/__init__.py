"""Readers and writers: Parquet tables, CSV files, the catalog document and model bundles."""
