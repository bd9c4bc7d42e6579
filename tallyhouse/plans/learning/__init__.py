"""Queries that classify and cluster station results."""
