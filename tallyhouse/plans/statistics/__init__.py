"""Queries that compute descriptive statistics and correlations for the features."""
