"""Readers and writers for Parquet tables, landed text files and the versioned store."""
