"""Classification and clustering of station results from the three latest election years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis import selection, study
from tallyhouse.config import (
    CLUSTER_FEATURES,
    DEFAULT_CITY,
    MODEL_FEATURES,
    TARGET,
    Scope,
)
from tallyhouse.plans import inputs
from tallyhouse.plans.marts.queries import mart_features, mart_features_final
from tallyhouse.schemas import RESULT_KEY
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.warehouse.load import load_direct
from tallyhouse.warehouse.model import DIMENSIONS, FACT_CRIME, FACT_JOBSEEKERS


def run_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis on the materialized feature table and return its one-row summary."""
    features_df = materialize(mart_features_final(spark, data_dir))
    return study.run_study(features_df, inputs.create_temp_warehouse(spark)).read(
        study.SUMMARY_TABLE
    )


def city_analysis(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_CITY
) -> DataFrame:
    """Run the full analysis for a single city and summarize the results."""
    warehouse = inputs.create_temp_warehouse(spark)
    return study.summarize_results(
        study.run_area_study(inputs.first_delivery(data_dir), scope, warehouse)
    )
