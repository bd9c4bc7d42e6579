"""Star schema definitions: five dimensions, four facts, and their deduplication rules."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, collect_set
from pyspark.sql.types import StructType

from tallyhouse import config, schemas
from tallyhouse.functions.periods import parse_election_id
from tallyhouse.operators.merging import merge_duplicates, smallest_row
from tallyhouse.schemas import BIGINT, INT, TEXT, fields
from tallyhouse.warehouse import staging
from tallyhouse.warehouse.staging import StagingSource
from tallyhouse.warehouse.store import Table

# Audit column on every dimension and fact row: the number of the delivery that last wrote it.
DELIVERY = "delivery"

ColumnNames = Sequence[str]


@dataclass(frozen=True)
class Dimension:
    """A dimension table whose surrogate keys are stable across loads.

    Attributes:
        collapse: Deduplicates staged rows to one per key, given the key and attribute columns.
        revisable: Whether later deliveries overwrite the attributes (SCD Type 1). Otherwise the
            original values are kept.
        numeric: The integer attributes; all others are strings.
    """

    name: str
    source: StagingSource
    id_column: str
    key: tuple[str, ...]
    attributes: tuple[str, ...]
    collapse: Callable[[DataFrame, ColumnNames, ColumnNames], DataFrame]
    revisable: bool = False
    numeric: tuple[str, ...] = ()

    @property
    def table(self) -> Table:
        """The warehouse table definition for this dimension."""
        columns = fields(BIGINT, self.id_column)
        for name in self.key + self.attributes:
            columns += fields(INT if name in self.numeric else TEXT, name)
        return Table(self.name, "dwh", StructType(columns + fields(INT, DELIVERY)))

    def members(self, staged: DataFrame) -> DataFrame:
        """Return one row per natural key in the staged data, without surrogate keys."""
        return self.collapse(staged, self.key, self.attributes)


@dataclass(frozen=True)
class Fact:
    """A fact table that references its dimensions by surrogate key.

    Rows are partitioned by year and, where applicable, by election.

    Attributes:
        natural_key: The key columns in the staged data.
        summed: The measures summed across duplicate rows; the others take their maximum.
    """

    name: str
    source: StagingSource
    dimensions: tuple[Dimension, ...]
    natural_key: tuple[str, ...]
    measures: tuple[str, ...]
    summed: tuple[str, ...] = ()

    @property
    def own_key(self) -> tuple[str, ...]:
        """The natural key columns that are not part of any dimension's key."""
        dimension_keys = {
            name for dimension in self.dimensions for name in dimension.key
        }
        return tuple(name for name in self.natural_key if name not in dimension_keys)

    @property
    def key(self) -> tuple[str, ...]:
        """The stored primary key: the dimensions' surrogate keys followed by ``own_key``."""
        return (
            tuple(dimension.id_column for dimension in self.dimensions) + self.own_key
        )

    @property
    def table(self) -> Table:
        """The warehouse table definition for this fact."""
        staged_schema = self.source.staged_schema
        columns = fields(
            BIGINT, *(dimension.id_column for dimension in self.dimensions)
        )
        if "annee" not in self.own_key:
            columns += fields(INT, "annee")
        for name in self.own_key + self.measures:
            columns += fields(
                BIGINT if name in self.summed else staged_schema[name].dataType, name
            )
        election_column = ELECTION.id_column if ELECTION in self.dimensions else None
        schema = StructType(columns + fields(INT, DELIVERY))
        return Table(
            self.name,
            "dwh",
            schema,
            by_year=True,
            then_by=election_column,
            rebalanced=False,
        )

    def merge(self, staged: DataFrame) -> DataFrame:
        """Aggregate the staged data to one row per natural key."""
        return merge_duplicates(staged, self.natural_key, self.measures, self.summed)


def _select_distinct_members(
    staged: DataFrame, key: ColumnNames, attributes: ColumnNames
) -> DataFrame:
    return staged.select(*key, *attributes).distinct()


def _aggregate_max_attributes(
    staged: DataFrame, key: ColumnNames, attributes: ColumnNames
) -> DataFrame:
    # max() on strings forces a sort aggregate; collecting the few distinct values uses hashing.
    max_exprs = (array_max(collect_set(name)).alias(name) for name in attributes)
    return staged.groupBy(*key).agg(*max_exprs)


def _parse_elections(
    staged: DataFrame, key: ColumnNames, attributes: ColumnNames
) -> DataFrame:
    return (
        staged.select(*key)
        .distinct()
        .withColumns(parse_election_id())
        .select(*key, *attributes)
    )


def _select_canonical_spelling(
    staged: DataFrame, key: ColumnNames, attributes: ColumnNames
) -> DataFrame:
    # Compute the key once per distinct spelling, as there are far fewer spellings than vote rows.
    spellings_df = staged.groupBy(
        *dict.fromkeys([*attributes, *config.CANDIDATE_IDENTITY])
    ).count()
    keyed_df = spellings_df.withColumn(key[0], staging.candidate_key())
    return smallest_row(keyed_df, key, [*attributes, "count"]).drop("count")


ELECTION = Dimension(
    name="dim_election",
    source=staging.TURNOUT,
    id_column="election_id",
    key=("id_election",),
    attributes=("annee", "election_type", "tour"),
    collapse=_parse_elections,
    numeric=("annee", "tour"),
)
STATION = Dimension(
    name="dim_station",
    source=staging.TURNOUT,
    id_column="bureau_id",
    key=("id_brut_miom",),
    attributes=(
        "code_departement",
        "libelle_departement",
        "code_commune",
        "libelle_commune",
        "code_bv",
        "code_circonscription",
        "libelle_circonscription",
        "code_canton",
        "libelle_canton",
    ),
    collapse=smallest_row,
)
CANDIDATE = Dimension(
    name="dim_candidate",
    source=staging.VOTES,
    id_column="candidate_id",
    key=("candidate_nk",),
    attributes=(
        "sexe",
        "nom",
        "prenom",
        "nuance",
        "liste",
        "libelle_abrege_liste",
        "libelle_etendu_liste",
        "nom_tete_liste",
        "binome",
    ),
    collapse=_select_canonical_spelling,
)
OFFENCE = Dimension(
    name="dim_offence",
    source=staging.CRIME,
    id_column="indicateur_id",
    key=("indicateur",),
    attributes=("unite_de_compte",),
    collapse=_aggregate_max_attributes,
    revisable=True,
)
SEGMENT = Dimension(
    name="dim_segment",
    source=staging.JOBSEEKERS,
    id_column="segment_id",
    key=("categorie", "sexe", "tranche_age"),
    attributes=(),
    collapse=_select_distinct_members,
)

FACT_TURNOUT = Fact(
    name="fact_turnout",
    source=staging.TURNOUT,
    dimensions=(ELECTION, STATION),
    natural_key=schemas.RESULT_KEY,
    measures=schemas.TURNOUT_COUNTS + schemas.TURNOUT_RATIOS,
)
FACT_VOTES = Fact(
    name="fact_votes",
    source=staging.VOTES,
    dimensions=(ELECTION, STATION, CANDIDATE),
    natural_key=(*schemas.RESULT_KEY, "candidate_nk"),
    measures=("no_panneau", "voix", *schemas.VOTE_RATIOS),
    summed=("voix",),
)
FACT_CRIME = Fact(
    name="fact_crime",
    source=staging.CRIME,
    dimensions=(OFFENCE,),
    natural_key=("indicateur", "code_commune", "annee"),
    measures=tuple(schemas.CRIME_FIGURES.names),
)
FACT_JOBSEEKERS = Fact(
    name="fact_jobseekers",
    source=staging.JOBSEEKERS,
    dimensions=(SEGMENT,),
    natural_key=("code_commune", "annee", "trimestre", *SEGMENT.key),
    measures=("nb_demandeurs",),
)

DIMENSIONS = (ELECTION, STATION, CANDIDATE, OFFENCE, SEGMENT)
FACTS = (FACT_TURNOUT, FACT_VOTES, FACT_CRIME, FACT_JOBSEEKERS)
