"""Shared inputs for the predefined queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis.selection import filter_latest_years
from tallyhouse.config import COUNTRY, Scope
from tallyhouse.schemas import RESULT_KEY
from tallyhouse.scratch import scratch_path
from tallyhouse.sources.delivery import Delivery
from tallyhouse.warehouse import marts
from tallyhouse.warehouse.load import load_direct
from tallyhouse.warehouse.model import FACTS, Dimension, Fact
from tallyhouse.warehouse.staging import Staging
from tallyhouse.warehouse.star import DeliveryStarSchema, StarSchema
from tallyhouse.warehouse.store import Snapshot, Warehouse


def first_delivery(data_dir: str) -> Delivery:
    """Return the initial delivery: the four ``_raw`` tables in ``data_dir``."""
    return Delivery.in_folder(data_dir, "raw", number=1)


def follow_up_delivery(data_dir: str) -> Delivery:
    """Return the follow-up delivery: the four ``_update`` tables in ``data_dir``."""
    return Delivery.in_folder(data_dir, "update", number=2)


def corrections_delivery(data_dir: str) -> Delivery:
    """Return the small third delivery: the four ``_patch`` tables in ``data_dir``."""
    return Delivery.in_folder(data_dir, "patch", number=3)


def both_deliveries(data_dir: str) -> list[Delivery]:
    """Return the initial and follow-up deliveries."""
    return [first_delivery(data_dir), follow_up_delivery(data_dir)]


def staging(spark: SparkSession, data_dir: str, scope: Scope = COUNTRY) -> Staging:
    """Return the staging layer for the initial delivery."""
    return Staging(spark, first_delivery(data_dir), scope)


def star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Return the star schema of the initial delivery, computed on the fly."""
    return DeliveryStarSchema(staging(spark, data_dir))


def feature_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Return the star schema for turnout-driven tables, which need no filter on the other facts."""
    return DeliveryStarSchema(staging(spark, data_dir), known_only=False)


def recent_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnout and outcomes for the most recent election years."""
    return marts.features(filter_latest_years(feature_star(spark, data_dir)))


def _select_features(star_schema: StarSchema, columns: Sequence[str]) -> DataFrame:
    outcome_cols = [name for name in marts.OUTCOME_COLUMNS if name in columns]
    return marts.build_final_features(star_schema, outcome=outcome_cols).select(
        *RESULT_KEY, *columns
    )


def all_features(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Select the keys and ``columns`` from the feature table."""
    return _select_features(feature_star(spark, data_dir), columns)


def recent_features(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Select the keys and ``columns`` from the feature table for the most recent election years."""
    return _select_features(filter_latest_years(feature_star(spark, data_dir)), columns)


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create a temporary warehouse that is deleted when the application ends."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def build_initial_warehouse(
    spark: SparkSession, data_dir: str, targets: Sequence[Dimension | Fact] = FACTS
) -> Snapshot:
    """Load the initial delivery into the target tables of a new warehouse."""
    return load_direct(create_temp_warehouse(spark), first_delivery(data_dir), targets)
