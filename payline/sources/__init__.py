"""Readers and writers: parquet tables, CSV, JSON reports and the incentives table."""
