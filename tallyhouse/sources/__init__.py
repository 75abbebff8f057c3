"""Readers and writers for Parquet tables, catalog tables, staged CSV files and exports."""
