"""Spark warehouse, feature tables and analyses for election results and socioeconomic data."""

__version__ = "0.1.0"
