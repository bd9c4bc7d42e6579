"""Data quality reports for a delivery: nulls, duplicates, orphan keys and inconsistencies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    map_from_arrays,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from tallyhouse.functions.text import strip_space
from tallyhouse.operators.constraints import null_counts, repeated_keys
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.merging import merge_duplicates, union_all
from tallyhouse.session import parallel_map, run_concurrently
from tallyhouse.warehouse import model
from tallyhouse.warehouse.staging import (
    CRIME,
    JOBSEEKERS,
    SOURCES,
    TURNOUT,
    VOTES,
    StagingSource,
    Staging,
)
from tallyhouse.warehouse.star import StarSchema


def count_required_nulls(raw_df: DataFrame, source: StagingSource) -> DataFrame:
    """Count the nulls in each of a source's required columns."""
    counts_df = null_counts(raw_df, source.required).drop("complete_rows")
    return counts_df.withColumn("passed", col("null_count") == 0)


def row_accounts(staging: Staging) -> DataFrame:
    """Reconcile each source's row count into filtered, rejected and staged rows."""

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    def reconcile_source(source: StagingSource) -> DataFrame:
        # Pre-aggregate by location so only a few rows need to be matched against turnout.
        counts = staging.raw(source).groupBy(
            source.place().alias("place"),
            source.wanted(staging.coverage.scope).eqNullSafe(True).alias("wanted"),
            source.fault().isNotNull().alias("faulty"),
        )
        counts = counts.count()
        passes_filters = col("wanted")
        if source.anchor:
            counts = staging.coverage.known(source.anchor).mark(
                counts, "place", "known"
            )
            passes_filters &= col("known")
        return counts.agg(
            lit(staging.delivery.number).alias("delivery"),
            lit(source.name).alias("source"),
            count_where(lit(True)).alias("rows_read"),
            count_where(~passes_filters).alias("rows_filtered"),
            count_where(passes_filters & col("faulty")).alias("rows_rejected"),
            count_where(passes_filters & ~col("faulty")).alias("rows_staged"),
        )

    return union_all(parallel_map(staging.spark, reconcile_source, SOURCES))


def find_duplicate_fact_keys(staging: Staging) -> DataFrame:
    """Find duplicate fact keys in staged data. A ``version_count`` of 1 means exact duplicates."""
    key_columns = ("place_key", "time_key", "item_key")
    key_exprs = {
        TURNOUT: (col("id_brut_miom"), col("id_election"), lit("")),
        VOTES: (col("id_brut_miom"), col("id_election"), col("candidate_nk")),
        CRIME: (col("code_commune"), col("annee").cast("string"), col("indicateur")),
        JOBSEEKERS: (col("code_commune"), strip_space("periode"), col("tranche_age")),
    }

    def find_duplicates(source: StagingSource) -> DataFrame:
        keyed_df = staging.staged(source).withColumns(
            dict(zip(key_columns, key_exprs[source]))
        )
        return repeated_keys(keyed_df, key_columns).select(
            lit(source.name).alias("source"), "*"
        )

    return union_all(parallel_map(staging.spark, find_duplicates, SOURCES))


def find_orphan_keys(staging: Staging) -> DataFrame:
    """Find election and location keys missing from turnout, whose rows a load silently drops."""

    def check_foreign_key(
        name: str, source: StagingSource, key: Column, referenced_column: str
    ) -> DataFrame:
        keys_df = staging.raw(source).select(key.alias("unknown_key")).dropna()
        counts_df = keys_df.groupBy("unknown_key").agg(count("*").alias("row_count"))
        orphans_df = staging.coverage.known(referenced_column).unknown(
            counts_df, "unknown_key"
        )
        return orphans_df.select(lit(name).alias("check_name"), "*")

    results = run_concurrently(
        staging.spark,
        lambda: check_foreign_key("vote_election", VOTES, VOTES.time(), "id_election"),
        lambda: check_foreign_key("vote_station", VOTES, VOTES.place(), VOTES.anchor),
        lambda: check_foreign_key(
            "crime_municipality", CRIME, CRIME.place(), CRIME.anchor
        ),
        lambda: check_foreign_key(
            "jobseeker_municipality", JOBSEEKERS, JOBSEEKERS.place(), JOBSEEKERS.anchor
        ),
    )
    return union_all(results)


def find_ballot_total_mismatches(star: StarSchema) -> DataFrame:
    """Find station results whose totals do not reconcile. Rules with a null term are skipped."""
    result_key = star.result_key
    votes_df = merge_duplicates(
        star.reports(model.FACT_VOTES), result_key, ["voix"], summed=["voix"]
    )
    joined_df = star.facts(model.FACT_TURNOUT).join(votes_df, result_key, "left")
    rules = {
        "registered": ("inscrits", ["votants", "abstentions"]),
        "ballots": ("votants", ["blancs", "nuls", "exprimes"]),
        "votes": ("exprimes", ["voix"]),
    }
    rule_exprs = (
        struct(
            lit(name).alias("rule_name"),
            col(total).cast("bigint").alias("stated"),
            sum(col(term).cast("bigint") for term in terms).alias("computed"),
        )
        for name, (total, terms) in rules.items()
    )
    mismatches_df = joined_df.select(*result_key, inline(array(*rule_exprs))).filter(
        "stated != computed"
    )
    for dimension in (model.ELECTION, model.STATION):
        mismatches_df = star.describe(mismatches_df, dimension, dimension.key)
    return mismatches_df.select(
        "id_election", "id_brut_miom", "rule_name", "stated", "computed"
    )


def find_station_conflicts(staged_turnout_df: DataFrame) -> DataFrame:
    """Find station attributes with conflicting values, along with the value the dimension keeps."""
    key = model.STATION.key
    attributes = list(model.STATION.attributes)
    stations_df = staged_turnout_df.select(*key, *attributes).distinct()
    values_df = (
        stations_df.unpivot(list(key), attributes, "column_name", "value")
        .dropna()
        .distinct()
    )
    conflicts_df = (
        values_df.groupBy(*key, "column_name")
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias("smallest_value"),
            F.max("value").alias("greatest_value"),
        )
        .filter(col("value_count") > 1)
    )
    dimension_value = map_from_arrays(lit(attributes), array(*attributes))[
        col("column_name")
    ]
    joined_df = lookup(conflicts_df, model.STATION.members(staged_turnout_df), key)
    return joined_df.select(*conflicts_df.columns, dimension_value.alias("kept_value"))


def estimate_election_cardinalities(
    staged_votes_df: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct counts per election in a single pass using Theta sketches.

    Estimates are exact up to ``2 ** sketch_bits`` distinct values. Above that, the relative error
    is about ``2 ** -(sketch_bits / 2)``. Row order and duplicates do not affect them.
    """
    sketch_columns = {
        "station": "id_brut_miom",
        "municipality": "code_commune",
        "candidate": "candidate_nk",
    }
    estimates = (
        theta_sketch_estimate(theta_sketch_agg(column, sketch_bits)).alias(
            f"{name}_estimate"
        )
        for name, column in sketch_columns.items()
    )
    return staged_votes_df.groupBy("id_election").agg(
        count("*").alias("row_count"), *estimates
    )
