"""Study configuration: scope, socioeconomic indicators and column sets."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Scope:
    """The subset of the national sources to load. An empty field applies no filter.

    Attributes:
        department: Department code; ``"1"`` is treated as ``"01"``.
        name_pattern: Case-insensitive regex matched anywhere in the municipality name.
        elections: Election ids to keep.
    """

    department: str | None = None
    name_pattern: str | None = None
    elections: tuple[str, ...] = ()


COUNTRY = Scope()
DEFAULT_CITY = Scope(department="69", name_pattern="^Lyon")

# Zero-padded widths of the geographic codes; the sources often drop leading zeros.
CODE_WIDTHS = {"code_departement": 2, "code_commune": 5, "code_bv": 4}

# Columns that make up a candidate's natural key, in key order.
CANDIDATE_IDENTITY = (
    "nom",
    "prenom",
    "sexe",
    "nuance",
    "liste",
    "nom_tete_liste",
    "binome",
)

# Offences studied, mapping each feature column prefix to its label in the crime source.
OFFENCES = {
    "delinq_violences_sexuelles": "Violences sexuelles",
    "delinq_cambriolages": "Cambriolages de logement",
    "delinq_vols_vehicule": "Vols de véhicule",
    "delinq_stupefiants": "Usage de stupéfiants",
}

# Source labels of the job-seeker series studied; age bands are keyed by feature column.
JOBSEEKER_SERIES = "Brutes"
JOBSEEKER_CATEGORY = "ABC"
BOTH_SEXES = "Total"
AGE_BANDS = {
    "chomage_abc_total": "Total",
    "chomage_abc_moins25": "Moins de 25 ans",
    "chomage_abc_50plus": "50 ans et plus",
}
YEAR_END_QUARTER = 4

# Elections are joined to the previous year's indicators; analyses cover three election years.
CONTEXT_LAG = 1
STUDY_YEARS = 3
SEED = 42

# Column sets used by the analyses.
CRIME_COLUMNS = tuple(
    f"{prefix}_{measure}" for prefix in OFFENCES for measure in ("taux", "nombre")
)
SOCIO_COLUMNS = (*CRIME_COLUMNS, *AGE_BANDS)
VOTE_COLUMNS = (
    "taux_participation",
    "taux_abstention",
    "taux_exprimes_sur_votants",
    "winner_ratio_exprimes",
    "margin_ratio_exprimes",
)
ANALYSIS_COLUMNS = (*SOCIO_COLUMNS, *VOTE_COLUMNS)
CLUSTER_FEATURES = (*SOCIO_COLUMNS, "taux_participation", "taux_abstention")
MODEL_FEATURES = (
    "inscrits",
    "taux_participation",
    "taux_abstention",
    "taux_exprimes_sur_votants",
    "nb_candidates",
    "winner_ratio_exprimes",
    "margin_ratio_exprimes",
    "delinq_cambriolages_taux",
    "delinq_vols_vehicule_taux",
    "delinq_stupefiants_taux",
    "delinq_violences_sexuelles_taux",
    *AGE_BANDS,
)
TARGET = "winner_nuance"

# Display labels for the analysis columns, used in reports.
COLUMN_LABELS = {
    "inscrits": "Registered voters",
    "nb_candidates": "Candidates",
    "taux_participation": "Turnout (%)",
    "taux_abstention": "Abstention (%)",
    "taux_exprimes_sur_votants": "Valid ballots (% of voters)",
    "winner_ratio_exprimes": "Winner's share (%)",
    "margin_ratio_exprimes": "Winning margin (points)",
    "delinq_violences_sexuelles_taux": "Sexual violence per 1,000",
    "delinq_violences_sexuelles_nombre": "Sexual violence, cases",
    "delinq_cambriolages_taux": "Burglaries per 1,000",
    "delinq_cambriolages_nombre": "Burglaries, cases",
    "delinq_vols_vehicule_taux": "Vehicle thefts per 1,000",
    "delinq_vols_vehicule_nombre": "Vehicle thefts, cases",
    "delinq_stupefiants_taux": "Drug use per 1,000",
    "delinq_stupefiants_nombre": "Drug use, cases",
    "chomage_abc_total": "Job seekers",
    "chomage_abc_moins25": "Job seekers under 25",
    "chomage_abc_50plus": "Job seekers aged 50 and over",
}
