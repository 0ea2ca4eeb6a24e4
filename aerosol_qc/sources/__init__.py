"""Readers and writers: Parquet tables, hour files, station files, CSV exports and the readings database."""
