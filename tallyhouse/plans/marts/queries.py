"""Individual data marts, the jobs that persist them, and additional election result tables."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis import results, selection
from tallyhouse.config import DEFAULT_CITY, Scope
from tallyhouse.plans import inputs
from tallyhouse.schemas import RESULT_KEY
from tallyhouse.scratch import materialize
from tallyhouse.warehouse import load, marts


def mart_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnout joined with election and station attributes."""
    return marts.turnout(inputs.star(spark, data_dir))


def mart_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winner, runner-up and margin at each station."""
    return marts.get_station_winners(inputs.star(spark, data_dir))


def mart_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnout joined with each station's outcome."""
    return marts.features(inputs.feature_star(spark, data_dir))


def mart_crime_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the four analyzed offences into columns, per municipality and year."""
    return marts.crime_by_year(inputs.star(spark, data_dir))


def mart_features_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnout and outcomes joined with the previous year's crime figures."""
    return marts.build_features_with_crime(inputs.feature_star(spark, data_dir))


def mart_jobseekers_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-end job-seeker counts by age band, per municipality and year."""
    return marts.jobseekers_by_year(inputs.star(spark, data_dir))


def mart_features_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table: turnout, outcome, and the previous year's crime and unemployment."""
    return marts.build_final_features(inputs.feature_star(spark, data_dir))


def latest_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows for the three most recent election years."""
    return marts.build_final_features(
        selection.filter_latest_years(inputs.feature_star(spark, data_dir))
    )


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all candidates at each station by vote count."""
    return results.candidate_ranking(inputs.star(spark, data_dir))


def municipality_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading candidate in each municipality."""
    return results.municipality_winners(inputs.star(spark, data_dir))


def turnout_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up turnout to the municipality, department and national levels."""
    return results.turnout_by_area(mart_turnout(spark, data_dir))
