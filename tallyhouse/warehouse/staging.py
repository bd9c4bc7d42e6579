"""Staging rules for filtering, validating and cleaning source rows.

Every row has one of three outcomes. It is *filtered out* if it is outside the scope or the
study, or if its location has no staged turnout. Remaining rows that fail validation are
*rejected* with a reason, and all others are *staged*. Staging does not deduplicate.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from contextvars import copy_context
from functools import reduce
from operator import or_
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.types import StructType

from tallyhouse import config, schemas
from tallyhouse.config import COUNTRY, Scope
from tallyhouse.functions.numbers import finite_or_null, lenient_count
from tallyhouse.functions.periods import is_election_id, is_quarter, parse_quarter
from tallyhouse.functions.text import empty_as_null, identity_key, pad_code
from tallyhouse.operators.joins import KeySet
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.parquet import read_with_schema
from tallyhouse.warehouse.store import Table


def candidate_key() -> Column:
    """Build a candidate's natural key across elections. A new political label yields a new key."""
    return identity_key(config.CANDIDATE_IDENTITY)


def _normalize_columns(df: DataFrame, code_columns: Sequence[str]) -> DataFrame:
    """Pad the given code columns and replace NaN and infinite values with null."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {name: pad_code(name, config.CODE_WIDTHS[name]) for name in code_columns}
        | {name: finite_or_null(col(name)) for name in double_columns}
    )


def _in_department(scope: Scope, code: Column) -> Column:
    if not scope.department:
        return lit(True)
    return code == scope.department.rjust(config.CODE_WIDTHS["code_departement"], "0")


def _in_voting_scope(scope: Scope) -> Column:
    """Build a filter on the raw department and election columns to allow predicate pushdown."""
    in_scope = _in_department(scope, col("code_departement"))
    return (
        in_scope & col("id_election").isin(*scope.elections)
        if scope.elections
        else in_scope
    )


class StagingSource(ABC):
    """Staging rules for a single source.

    Attributes:
        required: Columns that must be non-null, or the row is rejected.
        anchor: The staged turnout column that a row's location key must match.
        time_column: The column that identifies a row's election or period.
        control_column: The staged count summed as a control total for load reconciliation.
    """

    name: str
    staged_schema: StructType
    required: tuple[str, ...]
    anchor: str | None
    time_column: str
    control_column: str

    @property
    def table(self) -> Table:
        """The staging table definition for this source."""
        return Table(f"stage_{self.name}", "stg", self.staged_schema)

    @property
    def rejects_table(self) -> Table:
        """The quarantine table definition for rejected rows."""
        return Table(f"rejected_{self.name}", "raw")

    def wanted(self, scope: Scope) -> Column:
        """Return a predicate matching raw rows within the scope and the study."""
        return lit(True)

    def place(self) -> Column:
        """Return a raw row's location (station or municipality) as a join key."""
        return col("id_brut_miom")

    def time(self) -> Column:
        """Return a raw row's election or period as a string."""
        return col(self.time_column).cast("string")

    def fault(self) -> Column:
        """Return a raw row's rejection reason, or null if the row is valid."""
        return when(reduce(or_, map(isnull, self.required)), "missing_key")

    def stage(self, raw_df: DataFrame) -> DataFrame:
        """Drop invalid rows and convert the rest to the staging schema."""
        return self._clean(raw_df.filter(self.fault().isNull()))

    @abstractmethod
    def _clean(self, raw_df: DataFrame) -> DataFrame:
        """Clean valid raw rows and convert them to the staging schema."""


class _TurnoutSource(StagingSource):
    name = "turnout"
    staged_schema = schemas.TURNOUT
    required = schemas.RESULT_KEY
    anchor = None
    time_column = "id_election"
    control_column = "inscrits"

    def wanted(self, scope: Scope) -> Column:
        in_scope = _in_voting_scope(scope)
        if scope.name_pattern:
            return in_scope & col("libelle_commune").rlike(f"(?iu){scope.name_pattern}")
        return in_scope

    def fault(self) -> Column:
        return super().fault().when(~is_election_id("id_election"), "bad_election_id")

    def _clean(self, raw_df: DataFrame) -> DataFrame:
        return _normalize_columns(raw_df, list(config.CODE_WIDTHS))


class _VotesSource(StagingSource):
    name = "votes"
    staged_schema = schemas.STAGED_VOTES
    required = schemas.RESULT_KEY
    anchor = "id_brut_miom"
    time_column = "id_election"
    control_column = "voix"

    def wanted(self, scope: Scope) -> Column:
        return _in_voting_scope(scope)

    def _clean(self, raw_df: DataFrame) -> DataFrame:
        return _normalize_columns(raw_df, list(config.CODE_WIDTHS)).withColumn(
            "candidate_nk", candidate_key()
        )


class _CrimeSource(StagingSource):
    name = "crime"
    staged_schema = schemas.STAGED_CRIME
    required = ("codgeo_2025", "annee", "indicateur")
    anchor = "code_commune"
    time_column = "annee"
    control_column = "nombre"

    def place(self) -> Column:
        return col("codgeo_2025")

    def _clean(self, raw_df: DataFrame) -> DataFrame:
        return _normalize_columns(raw_df, []).withColumnRenamed(
            "codgeo_2025", "code_commune"
        )


class _JobseekersSource(StagingSource):
    name = "jobseekers"
    staged_schema = schemas.STAGED_JOBSEEKERS
    required = ("periode", "code_commune")
    anchor = "code_commune"
    time_column = "periode"
    control_column = "nb_demandeurs"

    def wanted(self, scope: Scope) -> Column:
        return (
            _in_department(scope, self._code("code_departement"))
            & (col("type_donnees") == config.JOBSEEKER_SERIES)
            & (col("categorie") == config.JOBSEEKER_CATEGORY)
            & (col("sexe") == config.BOTH_SEXES)
            & col("tranche_age").isin(*config.AGE_BANDS.values())
        )

    def place(self) -> Column:
        return self._code("code_commune")

    def time(self) -> Column:
        return empty_as_null("periode")

    def fault(self) -> Column:
        return when(self.time().isNull(), "missing_key").when(
            ~is_quarter("periode"), "bad_period"
        )

    def _clean(self, raw_df: DataFrame) -> DataFrame:
        cleaned_columns = {
            **parse_quarter("periode"),
            "code_region": empty_as_null("code_region"),
            "region": empty_as_null("nom_region"),
            "code_departement": self._code("code_departement"),
            "departement": empty_as_null("nom_departement"),
            "code_commune": self.place(),
            "commune": empty_as_null("nom_commune"),
            "nb_demandeurs": lenient_count("nombre_demandeurs"),
        }
        return raw_df.withColumns(cleaned_columns).select(*self.staged_schema.names)

    @staticmethod
    def _code(name: str) -> Column:
        return pad_code(empty_as_null(name), config.CODE_WIDTHS[name])


TURNOUT, VOTES, CRIME, JOBSEEKERS = SOURCES = (
    _TurnoutSource(),
    _VotesSource(),
    _CrimeSource(),
    _JobseekersSource(),
)


def extract_crime(
    spark: SparkSession, path: str, codes: Iterable[str] | KeySet
) -> DataFrame:
    """Read and stage crime rows whose raw municipality code is in ``codes`` (of any size)."""
    if not isinstance(codes, KeySet):
        codes = KeySet(create_small_dataframe(spark, zip(codes), "code string"), "code")
    return CRIME.stage(
        codes.keep(read_with_schema(spark, path, schemas.CRIME), CRIME.place())
    )


class TurnoutCoverage:
    """The elections and locations covered by a turnout table, used to filter the other sources."""

    def __init__(self, raw_turnout_df: DataFrame, scope: Scope = COUNTRY):
        self.scope = scope
        self.turnout = TURNOUT.stage(raw_turnout_df.filter(TURNOUT.wanted(scope)))
        self._known: dict[str, KeySet] = {}
        self._locks = {
            name: Lock() for name in ("id_election", "id_brut_miom", "code_commune")
        }
        # Key sets are built lazily, but must live as long as the scratch scope that is active now.
        self._context = copy_context()

    def known(self, column: str) -> KeySet:
        """Return the staged turnout's election, station or municipality keys, computed once."""
        with self._locks[column]:
            if column not in self._known:
                self._known[column] = self._context.copy().run(
                    KeySet, self.turnout, column
                )
        return self._known[column]

    def screen(self, source: StagingSource, raw_df: DataFrame) -> DataFrame:
        """Filter a source's raw rows by scope, study criteria and turnout coverage."""
        in_scope_df = raw_df.filter(source.wanted(self.scope))
        return (
            self.known(source.anchor).keep(in_scope_df, source.place())
            if source.anchor
            else in_scope_df
        )

    def of_known_elections(self, df: DataFrame) -> DataFrame:
        """Keep rows whose election has turnout at any station."""
        return self.known("id_election").keep(df, col("id_election"))


class Staging:
    """Apply the staging rules to one delivery, filtering locations by its own turnout data."""

    def __init__(self, spark: SparkSession, delivery: Delivery, scope: Scope = COUNTRY):
        self.spark = spark
        self.delivery = delivery
        self.coverage = TurnoutCoverage(self.raw(TURNOUT), scope)

    def raw(self, source: StagingSource) -> DataFrame:
        """Read all raw rows of a source."""
        return self.delivery.read(self.spark, source.name)

    def selected(self, source: StagingSource) -> DataFrame:
        """Return raw rows within the scope and the study, regardless of turnout coverage."""
        return self.raw(source).filter(source.wanted(self.coverage.scope))

    def staged(self, source: StagingSource) -> DataFrame:
        """Return the cleaned rows to load into the warehouse."""
        if source is TURNOUT:
            return self.coverage.turnout
        return source.stage(self.coverage.screen(source, self.raw(source)))

    def rejected(self, source: StagingSource) -> DataFrame:
        """Return rejected rows with lineage and reason columns followed by all raw columns."""
        reason = source.fault()
        return self.coverage.screen(
            source, self.raw(source).filter(reason.isNotNull())
        ).select(
            lit(self.delivery.number).alias("delivery"),
            lit(source.name).alias("source"),
            reason.alias("reason"),
            source.place().alias("place_key"),
            source.time().alias("time_key"),
            "*",
        )
