"""The five dimension tables and four fact tables built from the initial delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import inputs
from tallyhouse.warehouse import model
from tallyhouse.warehouse.star import StoredStarSchema


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension: model.Dimension
) -> DataFrame:
    return (
        inputs.build_initial_warehouse(spark, data_dir, [dimension])
        .read(dimension.name)
        .drop(model.DELIVERY)
    )


def _load_fact(spark: SparkSession, data_dir: str, fact: model.Fact) -> DataFrame:
    star_schema = StoredStarSchema(
        inputs.build_initial_warehouse(spark, data_dir, [fact])
    )
    return star_schema.with_natural_keys(fact).drop(model.DELIVERY)


def dim_election(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per election, with the year, type and round parsed from its ID."""
    return _load_dimension(spark, data_dir, model.ELECTION)


def dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per polling station, with all geographic attributes from a single record."""
    return _load_dimension(spark, data_dir, model.STATION)


def dim_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per candidate natural key, using one of its source spellings."""
    return _load_dimension(spark, data_dir, model.CANDIDATE)


def dim_offence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per offence, with its counting unit."""
    return _load_dimension(spark, data_dir, model.OFFENCE)


def dim_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per loaded combination of job-seeker category, sex and age band."""
    return _load_dimension(spark, data_dir, model.SEGMENT)


def fact_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnout per election and station, deduplicated by taking each measure's maximum."""
    return _load_fact(spark, data_dir, model.FACT_TURNOUT)


def fact_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return votes per election, station and candidate, summing partial counts."""
    return _load_fact(spark, data_dir, model.FACT_VOTES)


def fact_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crime figures per offence, municipality and year."""
    return _load_fact(spark, data_dir, model.FACT_CRIME)


def fact_jobseekers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job-seeker counts per municipality, quarter and segment."""
    return _load_fact(spark, data_dir, model.FACT_JOBSEEKERS)
