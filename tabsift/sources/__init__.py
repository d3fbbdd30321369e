"""Readers and writers for Parquet, CSV, SQL databases and versioned tables."""
