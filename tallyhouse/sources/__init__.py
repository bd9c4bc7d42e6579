"""Readers and writers for Parquet, delimited text and relational databases."""
