"""Queries on the sources and their staged rows."""
