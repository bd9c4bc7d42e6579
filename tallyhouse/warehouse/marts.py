"""The seven analytical data marts that build up to the feature table.

turnout ─┐
         ├─ features ─┐
winners ─┘            ├─ features with crime ─┐
crime by year ────────┘                       ├─ final features
job seekers by year ──────────────────────────┘
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from tallyhouse import config
from tallyhouse.operators.joins import join_lagged
from tallyhouse.operators.ordering import SkewAwareGroups
from tallyhouse.schemas import RESULT_KEY
from tallyhouse.session import run_concurrently
from tallyhouse.warehouse import model
from tallyhouse.warehouse.star import StarSchema

CONTEXT_KEY = ["code_commune", "annee"]
ROLES = ("winner", "runnerup")
STATION_COLUMNS = (
    "id_brut_miom",
    "code_departement",
    "code_commune",
    "libelle_commune",
    "code_bv",
    "code_circonscription",
    "libelle_circonscription",
)
BALLOT_COUNTS = ("inscrits", "votants", "abstentions", "blancs", "nuls", "exprimes")
RATES = {
    "ratio_votants_inscrits": "taux_participation",
    "ratio_abstentions_inscrits": "taux_abstention",
    "ratio_exprimes_votants": "taux_exprimes_sur_votants",
}
OUTCOME_COLUMNS = (
    "winner_nuance",
    "winner_ratio_exprimes",
    "margin_ratio_exprimes",
    "nb_candidates",
)


def _denormalize(
    star: StarSchema, fact_df: DataFrame, *extra_columns: str
) -> DataFrame:
    election_columns = model.ELECTION.key + model.ELECTION.attributes
    df = star.describe(fact_df, model.ELECTION, election_columns)
    df = star.describe(df, model.STATION, STATION_COLUMNS)
    flat_df = df.select(
        *election_columns, *STATION_COLUMNS, *BALLOT_COUNTS, *RATES, *extra_columns
    )
    return flat_df.withColumnsRenamed(RATES)


def turnout(star: StarSchema) -> DataFrame:
    """Return turnout per election and station, with the attributes of both dimensions."""
    return _denormalize(star, star.facts(model.FACT_TURNOUT))


def get_top_two_candidates(
    contests: SkewAwareGroups, candidate_column: str, *measures: str
) -> DataFrame:
    """Return each contest's winner and runner-up by ``voix``, with the margins between them.

    Ties go to the lower value of ``candidate_column``. An unopposed winner has null margins.
    """
    measures = ("voix", *measures)
    top_two_df = contests.top_two(
        [desc("voix"), candidate_column], [candidate_column, *measures], ROLES
    )
    margins = {
        f"margin_{name}": col(f"winner_{name}") - col(f"runnerup_{name}")
        for name in measures
    }
    return top_two_df.withColumnRenamed("group_size", "nb_candidates").withColumns(
        margins
    )


def _get_top_two_by_station(star: StarSchema) -> DataFrame:
    contests = star.front_runners(["ratio_voix_exprimes"]).transform(
        lambda votes_df: votes_df.withColumnRenamed(
            "ratio_voix_exprimes", "ratio_exprimes"
        )
    )
    return get_top_two_candidates(contests, star.candidate, "ratio_exprimes")


def get_station_winners(star: StarSchema) -> DataFrame:
    """Return the winner, runner-up, margins and candidate count per election and station."""
    df = _get_top_two_by_station(star)
    candidate_columns = ("candidate_nk", "nom", "prenom", "nuance")
    for role in ROLES:
        df = star.describe(df, model.CANDIDATE, candidate_columns, prefix=f"{role}_")
    station_columns = ("id_brut_miom", "libelle_commune", "code_bv")
    df = star.describe(df, model.STATION, station_columns)
    return star.describe(df, model.ELECTION, ["id_election"]).select(
        "id_election",
        *station_columns,
        "nb_candidates",
        *(
            f"{role}_{name}"
            for role in ROLES
            for name in (*candidate_columns, "voix", "ratio_exprimes")
        ),
        "margin_voix",
        "margin_ratio_exprimes",
    )


def _pivot(
    df: DataFrame, pivot_column: str, column_specs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Pivot per municipality and year; ``column_specs`` maps output names to (value, measure)."""
    return df.groupBy(*CONTEXT_KEY).agg(
        *(
            F.max(when(col(pivot_column) == value, col(measure))).alias(name)
            for name, (value, measure) in column_specs.items()
        )
    )


def crime_by_year(
    star: StarSchema, offences: Mapping[str, str] = config.OFFENCES
) -> DataFrame:
    """Return each given offence's rate and count per municipality and year, or null if missing."""
    crime_df = star.describe(
        star.reports(model.FACT_CRIME), model.OFFENCE, ["indicateur"]
    )
    column_specs = {
        f"{prefix}_{suffix}": (offence, measure)
        for prefix, offence in offences.items()
        for suffix, measure in (("taux", "taux_pour_mille"), ("nombre", "nombre"))
    }
    return _pivot(crime_df, "indicateur", column_specs)


def year_end_counts(
    counts_df: DataFrame, age_bands: Mapping[str, str] = config.AGE_BANDS
) -> DataFrame:
    """Pivot final-quarter job seeker counts by age band, with no fallback to other quarters."""
    year_end_df = counts_df.filter(
        (col("trimestre") == config.YEAR_END_QUARTER)
        & (col("categorie") == config.JOBSEEKER_CATEGORY)
        & (col("sexe") == config.BOTH_SEXES)
    )
    column_specs = {name: (band, "nb_demandeurs") for name, band in age_bands.items()}
    return _pivot(year_end_df, "tranche_age", column_specs)


def jobseekers_by_year(
    star: StarSchema, age_bands: Mapping[str, str] = config.AGE_BANDS
) -> DataFrame:
    """Return year-end job seeker counts per municipality and year, pivoted by age band."""
    counts_df = star.describe(
        star.reports(model.FACT_JOBSEEKERS), model.SEGMENT, model.SEGMENT.key
    )
    return year_end_counts(counts_df, age_bands)


def with_outcome(turnout_df: DataFrame, winners_df: DataFrame) -> DataFrame:
    """Left join station outcomes onto turnout. Stations without votes get null outcomes."""
    outcomes_df = winners_df.select(*RESULT_KEY, *OUTCOME_COLUMNS)
    joined_df = turnout_df.join(outcomes_df, list(RESULT_KEY), "left")
    return joined_df.select(*turnout_df.columns, *OUTCOME_COLUMNS)


def with_lagged_context(
    df: DataFrame, context_df: DataFrame, lag: int = config.CONTEXT_LAG
) -> DataFrame:
    """Join the municipality's metrics from ``lag`` years before the election."""
    return join_lagged(df, context_df, ["code_commune"], "annee", lag)


def features(star: StarSchema, outcome: Sequence[str] = OUTCOME_COLUMNS) -> DataFrame:
    """Return turnout and outcome features per election and station.

    Equivalent to ``with_outcome(turnout(star), get_station_winners(star))``, but joins the two
    facts while they are still narrow, before any dimension lookup. The candidate lookup is skipped
    unless ``outcome`` includes ``winner_nuance``, and votes are not read if ``outcome`` is empty.
    """
    if not outcome:
        return turnout(star)
    lookup_dimensions = [model.CANDIDATE] if "winner_nuance" in outcome else []
    df, top_two_df, _ = run_concurrently(
        star.spark,
        lambda: star.facts(model.FACT_TURNOUT),
        lambda: _get_top_two_by_station(star),
        lambda: star.prepare(lookup_dimensions),
    )
    df = star.attach(df, top_two_df)
    if lookup_dimensions:
        df = star.describe(df, model.CANDIDATE, ["nuance"], prefix="winner_")
    return _denormalize(star, df, *outcome)


def build_features_with_crime(
    star: StarSchema, lag: int = config.CONTEXT_LAG
) -> DataFrame:
    """Build turnout, outcome and lagged crime features per election and station."""
    return with_lagged_context(
        features(star), crime_by_year(star.years_before(lag)), lag
    )


def build_final_features(
    star: StarSchema,
    lag: int = config.CONTEXT_LAG,
    outcome: Sequence[str] = OUTCOME_COLUMNS,
) -> DataFrame:
    """Build the feature table from turnout, outcome, and lagged crime and unemployment."""
    lagged_star = star.years_before(lag)
    features_df, crime_df, jobseekers_df = run_concurrently(
        star.spark,
        lambda: features(star, outcome),
        lambda: crime_by_year(lagged_star),
        lambda: jobseekers_by_year(lagged_star),
    )
    # Join the two small tables first so the feature rows go through only one join.
    return with_lagged_context(
        features_df, crime_df.join(jobseekers_df, CONTEXT_KEY, "full"), lag
    )
