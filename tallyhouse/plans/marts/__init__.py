"""Queries that build, persist and publish the data marts."""
