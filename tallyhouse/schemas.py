"""Schemas of the four sources and their staging tables.

Column names are in French to match the public source files; see README.md for a glossary.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()


def fields(data_type: DataType, *names: str) -> list[StructField]:
    """Return a nullable field of the given type for each name."""
    return [StructField(name, data_type) for name in names]


# Composite key identifying one polling station in one election.
RESULT_KEY = ("id_election", "id_brut_miom")

TURNOUT_COUNTS = ("inscrits", "abstentions", "votants", "blancs", "nuls", "exprimes")
TURNOUT_RATIOS = (
    "ratio_abstentions_inscrits",
    "ratio_votants_inscrits",
    "ratio_blancs_inscrits",
    "ratio_blancs_votants",
    "ratio_nuls_inscrits",
    "ratio_nuls_votants",
    "ratio_exprimes_inscrits",
    "ratio_exprimes_votants",
)
VOTE_RATIOS = ("ratio_voix_inscrits", "ratio_voix_exprimes")

TURNOUT = StructType(
    fields(TEXT, *RESULT_KEY)
    + fields(
        TEXT, "code_departement", "libelle_departement", "code_canton", "libelle_canton"
    )
    + fields(TEXT, "code_commune", "libelle_commune")
    + fields(TEXT, "code_circonscription", "libelle_circonscription", "code_bv")
    + fields(INT, *TURNOUT_COUNTS)
    + fields(DOUBLE, *TURNOUT_RATIOS)
)

VOTES = StructType(
    fields(TEXT, *RESULT_KEY, "code_departement", "code_commune", "code_bv")
    + fields(INT, "no_panneau", "voix")
    + fields(DOUBLE, *VOTE_RATIOS)
    + fields(TEXT, "nuance", "sexe", "nom", "prenom")
    + fields(
        TEXT, "liste", "libelle_abrege_liste", "libelle_etendu_liste", "nom_tete_liste"
    )
    + fields(TEXT, "binome")
)

CRIME_FIGURES = StructType(
    fields(INT, "nombre")
    + fields(DOUBLE, "taux_pour_mille")
    + fields(TEXT, "est_diffuse")
    + fields(
        INT, "insee_pop", "insee_pop_millesime", "insee_log", "insee_log_millesime"
    )
    + fields(DOUBLE, "complement_info_nombre", "complement_info_taux")
)
CRIME = StructType(
    fields(TEXT, "codgeo_2025")
    + fields(INT, "annee")
    + fields(TEXT, "indicateur", "unite_de_compte")
    + CRIME_FIGURES.fields
)

# Maps each column read from a job-seeker file to its source header.
JOBSEEKER_HEADERS = {
    "periode": "Date",
    "code_region": "Code région",
    "nom_region": "Région",
    "code_departement": "Code département",
    "nom_departement": "Département",
    "code_commune": "Code commune",
    "nom_commune": "Commune",
    "type_donnees": "Type de données",
    "categorie": "Catégorie",
    "sexe": "Sexe",
    "tranche_age": "Tranche d'âge",
    "nombre_demandeurs": "Nombre de demandeurs d'emploi",
}
JOBSEEKERS = StructType(fields(TEXT, *JOBSEEKER_HEADERS))

STAGED_VOTES = StructType(VOTES.fields + fields(TEXT, "candidate_nk"))
STAGED_CRIME = StructType(fields(TEXT, "code_commune") + CRIME.fields[1:])
STAGED_JOBSEEKERS = StructType(
    fields(TEXT, "periode")
    + fields(INT, "annee", "trimestre")
    + fields(TEXT, "code_region", "region", "code_departement", "departement")
    + fields(
        TEXT,
        "code_commune",
        "commune",
        "type_donnees",
        "categorie",
        "sexe",
        "tranche_age",
    )
    + fields(INT, "nb_demandeurs")
)
