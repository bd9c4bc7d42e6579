"""Incremental loads of the follow-up delivery. ``delivery`` records which load last wrote a row."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analysis import results
from tallyhouse.operators.merging import union_all
from tallyhouse.plans import inputs
from tallyhouse.warehouse import load, model
from tallyhouse.warehouse.star import StoredStarSchema
from tallyhouse.warehouse.store import Snapshot


def _load_incremental(
    spark: SparkSession, data_dir: str, target: model.Dimension | model.Fact
) -> Snapshot:
    warehouse = inputs.build_initial_warehouse(spark, data_dir, [target]).warehouse
    return load.load_direct(warehouse, inputs.follow_up_delivery(data_dir), [target])


def _upsert_dimension(
    spark: SparkSession, data_dir: str, dimension: model.Dimension
) -> DataFrame:
    return _load_incremental(spark, data_dir, dimension).read(dimension.name)


def _upsert_fact(spark: SparkSession, data_dir: str, fact: model.Fact) -> DataFrame:
    return StoredStarSchema(_load_incremental(spark, data_dir, fact)).with_natural_keys(
        fact
    )


def extend_dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new stations into the dimension, leaving existing rows unchanged."""
    return _upsert_dimension(spark, data_dir, model.STATION)


def extend_dim_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new candidates into the dimension, preserving existing IDs and spellings."""
    return _upsert_dimension(spark, data_dir, model.CANDIDATE)


def upsert_dim_offence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert offences with their latest counting unit, preserving existing IDs."""
    return _upsert_dimension(spark, data_dir, model.OFFENCE)


def upsert_fact_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recounts, late-arriving records and new elections into the turnout fact table."""
    return _upsert_fact(spark, data_dir, model.FACT_TURNOUT)


def upsert_fact_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recounts, late-arriving results and new elections into the votes fact table."""
    return _upsert_fact(spark, data_dir, model.FACT_VOTES)


def upsert_fact_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert revisions and new years into the crime fact table."""
    return _upsert_fact(spark, data_dir, model.FACT_CRIME)


def upsert_fact_jobseekers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert revisions and new quarters into the job-seeker fact table."""
    return _upsert_fact(spark, data_dir, model.FACT_JOBSEEKERS)


def changed_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station results whose winner changed after the follow-up delivery."""
    before = inputs.build_initial_warehouse(spark, data_dir, [model.FACT_VOTES])
    delivery = inputs.follow_up_delivery(data_dir)
    after = load.load_direct(before.warehouse, delivery, [model.FACT_VOTES])
    return results.changed_winners(before, after, delivery.number)
