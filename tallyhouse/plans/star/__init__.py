"""Queries that build the dimension and fact tables from the initial delivery."""
