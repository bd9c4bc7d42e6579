"""Election reports not covered by the marts: rankings, geographic rollups and recount changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    expr,
    isnotnull,
    lit,
    try_divide,
)

from tallyhouse.operators.joins import lookup, split_by_bloom_filter
from tallyhouse.operators.merging import merge_duplicates
from tallyhouse.operators.ordering import SkewAwareGroups
from tallyhouse.schemas import RESULT_KEY
from tallyhouse.scratch import materialize
from tallyhouse.session import parallel_map
from tallyhouse.warehouse import marts
from tallyhouse.warehouse.model import (
    CANDIDATE,
    DELIVERY,
    ELECTION,
    FACT_VOTES,
    STATION,
)
from tallyhouse.warehouse.star import StarSchema, StoredStarSchema
from tallyhouse.warehouse.store import Snapshot


def _join_result_key(star: StarSchema, df: DataFrame) -> DataFrame:
    return star.describe(
        star.describe(df, ELECTION, ELECTION.key), STATION, STATION.key
    )


def candidate_ranking(star: StarSchema) -> DataFrame:
    """Return every vote fact with the candidate's label and rank within the polling station."""
    ranked = star.contests().ranked([desc("voix"), star.candidate])
    df = star.describe(
        _join_result_key(star, ranked), CANDIDATE, ["candidate_nk", "nuance"]
    )
    rank = col("rank").cast("int").alias("vote_rank")
    return df.select(
        *RESULT_KEY, "candidate_nk", "nuance", "voix", "ratio_voix_exprimes", rank
    )


def municipality_winners(star: StarSchema) -> DataFrame:
    """Return each municipality's winner and margin, with votes summed across its stations."""
    area_key = [*star.link(ELECTION), "code_commune"]
    # Materialize the stations to compute them once and know their size before shuffling the votes.
    stations = materialize(star.members(STATION, ["code_commune"]))
    votes = lookup(star.reports(FACT_VOTES), stations, star.link(STATION))
    votes = votes.filter(isnotnull("code_commune"))
    vote_sums = materialize(
        merge_duplicates(votes, [*area_key, star.candidate], ["voix"], summed=["voix"])
    )
    area_totals = votes.groupBy(*area_key).agg(
        count_distinct(*star.link(STATION)).alias("nb_stations"),
        F.sum(coalesce("voix", lit(0))).alias("total_voix"),
    )
    df = marts.get_top_two_candidates(
        SkewAwareGroups.of(vote_sums, area_key), star.candidate
    ).join(area_totals, area_key)
    df = star.describe(df, CANDIDATE, ["candidate_nk", "nuance"], prefix="winner_")
    df = star.describe(df, CANDIDATE, ["candidate_nk"], prefix="runnerup_")
    return star.describe(df, ELECTION, ELECTION.key).select(
        "id_election",
        "code_commune",
        "nb_stations",
        "nb_candidates",
        "total_voix",
        "winner_candidate_nk",
        "winner_nuance",
        "winner_voix",
        "runnerup_candidate_nk",
        "margin_voix",
    )


def changed_winners(
    before: Snapshot, after: Snapshot, delivery_number: int
) -> DataFrame:
    """Return the old and new winner for each station result whose winner a delivery changed.

    Only the results that the delivery wrote to are re-ranked.
    """
    join_keys = [ELECTION.id_column, STATION.id_column]
    candidate_col = CANDIDATE.id_column
    delivery_votes = after.read(FACT_VOTES.name).filter(
        col(DELIVERY) == delivery_number
    )
    affected_keys = materialize(delivery_votes.select(*join_keys).distinct())
    snapshots = {"old": before, "new": after}

    def get_winners(side: str) -> DataFrame:
        possible_matches, _ = split_by_bloom_filter(
            snapshots[side].read(FACT_VOTES.name), affected_keys, join_keys
        )
        votes = lookup(possible_matches, affected_keys, join_keys, "left_semi")
        votes = materialize(votes.select(*join_keys, candidate_col, "voix"))
        top_two = marts.get_top_two_candidates(
            SkewAwareGroups.of(votes, join_keys), candidate_col
        )
        winner_cols = (
            col(f"winner_{name}").alias(f"{side}_{name}")
            for name in (candidate_col, "voix")
        )
        return top_two.select(*join_keys, *winner_cols)

    old_df, new_df = parallel_map(after.spark, get_winners, snapshots)
    changed_df = old_df.join(new_df, join_keys).filter(
        col(f"old_{candidate_col}") != col(f"new_{candidate_col}")
    )
    star = StoredStarSchema(after)
    for side in snapshots:
        changed_df = star.describe(
            changed_df, CANDIDATE, ["candidate_nk", "nuance"], prefix=f"{side}_"
        )
    output_cols = (
        f"{side}_{name}"
        for side in snapshots
        for name in ("candidate_nk", "nuance", "voix")
    )
    return _join_result_key(star, changed_df).select(*RESULT_KEY, *output_cols)


def turnout_by_area(turnout: DataFrame) -> DataFrame:
    """Aggregate each election's turnout at municipality, department and national level.

    The rate is computed from the summed counts; it is not a mean of station rates.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in ("nb_stations", "inscrits", "votants")
    ]
    valid_df = turnout.dropna(subset=["inscrits", "votants"]).withColumn(
        "nb_stations", lit(1)
    )
    area_levels = expr(
        "stack(3, 'municipality', code_commune, 'department', code_departement, 'country', 'all')"
        " AS (area_level, area_code)"
    )
    unpivoted_df = valid_df.select("*", area_levels).dropna(subset="area_code")
    totals = unpivoted_df.groupBy("id_election", "area_level", "area_code").agg(
        *sum_exprs
    )
    return totals.withColumn(
        "taux_participation", try_divide(100 * col("votants"), "inscrits")
    )
