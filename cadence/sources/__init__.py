"""Readers and writers: Parquet tables, the JSON event feed and CSV copies."""
