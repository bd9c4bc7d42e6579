"""Source profiling and staging queries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.config import DEFAULT_CITY, Scope
from tallyhouse.plans import inputs
from tallyhouse.sources import audit
from tallyhouse.warehouse import quality
from tallyhouse.warehouse.staging import (
    CRIME,
    JOBSEEKERS,
    TURNOUT,
    VOTES,
    extract_crime,
)

CITY_LEGISLATIVE_SCOPE = replace(
    DEFAULT_CITY, elections=("2022_legi_t1", "2022_legi_t2")
)


def inspect_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the two voting sources: size, columns, elections and sample rows."""
    delivery = inputs.first_delivery(data_dir)
    return audit.inspect_voting_sources(spark, delivery.turnout, delivery.votes)


def stage_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid turnout rows, with codes padded and NaN values removed."""
    return inputs.staging(spark, data_dir).staged(TURNOUT)


def stage_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage vote rows for stations with turnout data, adding the candidate's natural key."""
    return inputs.staging(spark, data_dir).staged(VOTES)


def stage_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage crime rows for municipalities with turnout data."""
    return inputs.staging(spark, data_dir).staged(CRIME)


def stage_jobseekers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage in-scope job-seeker rows for municipalities with turnout data, parsing numbers."""
    return inputs.staging(spark, data_dir).staged(JOBSEEKERS)


def extract_city_elections(
    spark: SparkSession, data_dir: str, scope: Scope = CITY_LEGISLATIVE_SCOPE
) -> DataFrame:
    """Extract the staged votes for the city and elections in ``scope``."""
    return inputs.staging(spark, data_dir, scope).staged(VOTES)


def extract_city_crime(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_CITY
) -> DataFrame:
    """Extract the crime history of one city's municipalities without reading the full dataset."""
    staging = inputs.staging(spark, data_dir, scope)
    return extract_crime(
        spark, staging.delivery.crime, staging.coverage.known("code_commune")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vote rows and estimate distinct stations, locations and candidates per election."""
    return quality.estimate_election_cardinalities(stage_votes(spark, data_dir))
