"""Queries that report on source data quality."""
