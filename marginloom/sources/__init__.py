"""Readers and writers for Parquet tables, drop folders, spreadsheets and CSV."""
