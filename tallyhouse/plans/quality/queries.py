"""Data quality checks for completeness, uniqueness, referential integrity and consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.analysis import selection
from tallyhouse.operators.merging import union_all
from tallyhouse.plans import inputs
from tallyhouse.session import parallel_map
from tallyhouse.sources.delivery import table_name
from tallyhouse.warehouse import load, marts, quality
from tallyhouse.warehouse.staging import SOURCES, TURNOUT, Staging


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column of both deliveries."""
    return union_all(
        quality.count_required_nulls(delivery.read(spark, source.name), source).select(
            lit(table_name(delivery.path(source.name))).alias("table_name"), "*"
        )
        for delivery in inputs.both_deliveries(data_dir)
        for source in SOURCES
    )


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filtered, rejected and staged rows per source and delivery."""
    stagings = [
        Staging(spark, delivery) for delivery in inputs.both_deliveries(data_dir)
    ]
    return union_all(parallel_map(spark, quality.row_accounts, stagings))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate fact keys in staging and flag those with conflicting records."""
    return quality.find_duplicate_fact_keys(inputs.staging(spark, data_dir))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find election, station and municipality keys that are missing from the turnout source."""
    return quality.find_orphan_keys(inputs.staging(spark, data_dir))


def check_ballot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station results whose ballot counts do not reconcile."""
    return quality.find_ballot_total_mismatches(inputs.feature_star(spark, data_dir))


def station_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting geographic attributes among each station's records."""
    return quality.find_station_conflicts(
        inputs.staging(spark, data_dir).staged(TURNOUT)
    )


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per year in each analysis column of the feature table."""
    return selection.coverage(
        marts.build_final_features(inputs.feature_star(spark, data_dir))
    )
