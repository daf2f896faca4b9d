"""Readers and writers for Parquet tables, list files and relational databases."""
