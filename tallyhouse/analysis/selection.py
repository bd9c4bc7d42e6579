"""Select the feature rows for the study and measure their completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull

from tallyhouse.config import ANALYSIS_COLUMNS, STUDY_YEARS
from tallyhouse.operators.columns import available
from tallyhouse.operators.constraints import null_counts
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.merging import absent_from
from tallyhouse.warehouse import marts
from tallyhouse.warehouse.model import ELECTION, FACT_TURNOUT
from tallyhouse.warehouse.star import StarSchema, StoredStarSchema
from tallyhouse.warehouse.store import Snapshot, count_rows_by_year, with_year


def get_latest_years(df: DataFrame, num_years: int = STUDY_YEARS) -> list[int]:
    """Return the most recent years in the data, which need not be consecutive."""
    years = with_year(df).select("annee").filter(isnotnull("annee")).distinct()
    return [year for (year,) in years.orderBy(desc("annee")).take(num_years)]


def latest_years(df: DataFrame, num_years: int = STUDY_YEARS) -> DataFrame:
    """Filter to the most recent years, using a predicate that is pushed down to storage."""
    return df.filter(col("annee").isin(get_latest_years(df, num_years)))


def filter_latest_years(star: StarSchema, num_years: int = STUDY_YEARS) -> StarSchema:
    """Restrict a star schema to its latest election years to avoid building older features."""
    return star.in_years(get_latest_years(star.reports(FACT_TURNOUT), num_years))


def new_election_features(before: Snapshot, after: Snapshot) -> DataFrame:
    """Build the final features for elections present in ``after`` but not in ``before``."""
    new_elections = absent_from(
        after.read(ELECTION.name), before.read(ELECTION.name), ELECTION.key
    )
    features = marts.build_final_features(
        StoredStarSchema(after).in_years(list(count_rows_by_year(new_elections)))
    )
    return lookup(
        features, new_elections.select(*ELECTION.key), ELECTION.key, "left_semi"
    )


def coverage(features: DataFrame) -> DataFrame:
    """Count nulls per year and analysis column, along with the number of complete rows."""
    return null_counts(features, available(features, ANALYSIS_COLUMNS), ["annee"])
