"""Correlations, trends and distributions. Most cover the three latest election years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tallyhouse.config import ANALYSIS_COLUMNS, CLUSTER_FEATURES, TARGET
from tallyhouse.operators import tabulation
from tallyhouse.plans import inputs
from tallyhouse.plans.marts.queries import mart_turnout

OVERVIEW_PERCENTILES = (10, 25, 50, 75, 90)


def label_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the stations' contextual features and turnout by winning political label."""
    features_df = inputs.recent_features(spark, data_dir, [TARGET, *CLUSTER_FEATURES])
    return tabulation.group_profiles(features_df, TARGET, CLUSTER_FEATURES)


def label_mix_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each political label's share of station wins per department."""
    outcomes_df = inputs.recent_outcomes(spark, data_dir)
    return tabulation.crosstab(outcomes_df, "code_departement", TARGET).drop(
        "label_rows"
    )
