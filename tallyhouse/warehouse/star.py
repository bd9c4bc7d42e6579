"""Two ways to read the star schema: from a loaded warehouse, or directly from a delivery.

The marts are written once against ``StarSchema`` and return the same rows either way. An ad hoc
analysis can therefore skip both the warehouse load and surrogate key generation.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.periods import parse_election_id
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import SkewAwareGroups, prefilter_top_two
from tallyhouse.warehouse import merge
from tallyhouse.warehouse.model import (
    CANDIDATE,
    DELIVERY,
    ELECTION,
    FACT_VOTES,
    STATION,
    Dimension,
    Fact,
)
from tallyhouse.warehouse.staging import Staging, candidate_key
from tallyhouse.warehouse.store import Snapshot


@dataclass(frozen=True, kw_only=True)
class StarSchema(ABC):
    """Read interface for fact tables, optionally filtered by year, and their dimensions."""

    years: tuple[int, ...] | None = None

    def in_years(self, years: Sequence[int]) -> Self:
        """Return a copy with facts filtered to the given years. Dimensions are not filtered."""
        return replace(self, years=tuple(years))

    def years_before(self, lag: int) -> Self:
        """Return this star schema with its year filter, if any, shifted back by ``lag`` years."""
        return (
            self
            if self.years is None
            else self.in_years([year - lag for year in self.years])
        )

    @property
    def result_key(self) -> list[str]:
        """The columns that identify an election and a station in the voting facts."""
        return [*self.link(ELECTION), *self.link(STATION)]

    @property
    def candidate(self) -> str:
        """The candidate key column in the vote facts. The lower value wins ties."""
        return self.link(CANDIDATE)[0]

    def describe(
        self,
        df: DataFrame,
        dimension: Dimension,
        columns: Sequence[str],
        prefix: str = "",
    ) -> DataFrame:
        """Enrich ``df`` with the requested dimension columns that it does not already have.

        For a role-playing dimension, ``prefix`` applies to both the join keys and added columns.
        """
        missing_columns = [name for name in columns if prefix + name not in df.columns]
        if not missing_columns:
            return df
        dim_df = self.members(dimension, missing_columns)
        join_keys = [prefix + name for name in self.link(dimension)]
        return lookup(
            df, dim_df.toDF(*(prefix + name for name in dim_df.columns)), join_keys
        )

    def members(self, dimension: Dimension, columns: Sequence[str]) -> DataFrame:
        """Return one row per dimension member, with its join keys and the given columns."""
        return self._members(dimension, columns).select(*self.link(dimension), *columns)

    def front_runners(self, measures: Sequence[str]) -> SkewAwareGroups:
        """Return at least the top two candidates per contest, with ``voix`` and ``measures``."""
        return self.contests()

    def attach(self, facts_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
        """Left-join the aggregated outcome of each contest to the voting facts."""
        return facts_df.join(outcomes_df, self.result_key, "left")

    def prepare(self, dimensions: Sequence[Dimension]) -> None:
        """Eagerly run the scans that would otherwise block lookups on these dimensions."""

    @property
    @abstractmethod
    def spark(self) -> SparkSession:
        """The Spark session used to read the tables."""

    @abstractmethod
    def link(self, dimension: Dimension) -> tuple[str, ...]:
        """Return the join keys between the fact tables and a dimension."""

    @abstractmethod
    def reports(self, fact: Fact) -> DataFrame:
        """Return fact rows, possibly with duplicate keys, for callers that aggregate anyway."""

    @abstractmethod
    def facts(self, fact: Fact) -> DataFrame:
        """Return fact rows, one per key."""

    @abstractmethod
    def contests(self) -> SkewAwareGroups:
        """Return the vote facts, grouped by election and station."""

    @abstractmethod
    def _members(self, dimension: Dimension, columns: Sequence[str]) -> DataFrame:
        """Return one row per member, with its join keys and at least the given columns."""


@dataclass(frozen=True)
class StoredStarSchema(StarSchema):
    """A star schema backed by one warehouse release.

    Candidate ids increase by delivery and then by natural key, which sets the tie-break order.
    """

    release: Snapshot

    @property
    def spark(self) -> SparkSession:
        return self.release.spark

    def link(self, dimension: Dimension) -> tuple[str, ...]:
        return (dimension.id_column,)

    def reports(self, fact: Fact) -> DataFrame:
        return self.facts(fact)

    def facts(self, fact: Fact) -> DataFrame:
        return self.release.read(fact.name, self.years)

    def contests(self) -> SkewAwareGroups:
        return SkewAwareGroups.of(self.facts(FACT_VOTES), self.result_key)

    def front_runners(self, measures: Sequence[str]) -> SkewAwareGroups:
        votes_df = self.facts(FACT_VOTES).select(
            *self.result_key, self.candidate, "voix", *measures
        )
        top_df = prefilter_top_two(
            votes_df, self.result_key, "voix", self.candidate, "_rivals"
        )
        return replace(
            SkewAwareGroups.of(top_df, self.result_key, counted_in=votes_df),
            weight="_rivals",
        )

    def with_natural_keys(self, fact: Fact) -> DataFrame:
        """Return fact rows with natural keys in place of surrogate keys."""
        df = self.facts(fact)
        for dimension in fact.dimensions:
            df = self.describe(df, dimension, dimension.key)
        return df.select(*fact.natural_key, *fact.measures, DELIVERY)

    def _members(self, dimension: Dimension, columns: Sequence[str]) -> DataFrame:
        dim_df = self.release.read(dimension.name)
        # Use a shuffle hash join for large dimensions to avoid sorting the fact table.
        is_large = (
            dimension in (STATION, CANDIDATE) and dim_df.count() > merge.MANY_MEMBERS
        )
        return dim_df.hint("shuffle_hash") if is_large else dim_df


@dataclass(frozen=True)
class DeliveryStarSchema(StarSchema):
    """The star schema that loading one delivery would produce, joined on natural keys.

    Attributes:
        known_only: Drop facts for elections and locations that have no staged turnout. A query
            that starts from turnout and left-joins the other facts already excludes those rows,
            so it can disable this option to skip the filters.
    """

    staging: Staging
    known_only: bool = True

    @property
    def spark(self) -> SparkSession:
        return self.staging.spark

    def prepare(self, dimensions: Sequence[Dimension]) -> None:
        for anchor in {dimension.source.anchor for dimension in dimensions} - {None}:
            self.staging.coverage.known(anchor)

    def link(self, dimension: Dimension) -> tuple[str, ...]:
        return dimension.key

    def reports(self, fact: Fact) -> DataFrame:
        return self._staged(fact).select(*fact.natural_key, *fact.measures)

    def facts(self, fact: Fact) -> DataFrame:
        return fact.merge(self.reports(fact))

    def contests(self) -> SkewAwareGroups:
        votes_df = self._staged(FACT_VOTES).drop("candidate_nk")
        raw_votes_df = self._of_years(self.staging.selected(FACT_VOTES.source))
        # Building the keys dominates the cost, so do it after the shuffle to balance the load.
        return SkewAwareGroups.of(
            votes_df, self.result_key, counted_in=raw_votes_df
        ).transform(
            lambda df: FACT_VOTES.merge(df.withColumn("candidate_nk", candidate_key()))
        )

    def attach(self, facts_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
        # Merging has partitioned both sides, so one must be reshuffled. Reshuffling the facts
        # would make each ranking task hold the join buffers in addition to its own.
        return super().attach(facts_df, outcomes_df.repartition(*self.result_key))

    def describe(
        self,
        df: DataFrame,
        dimension: Dimension,
        columns: Sequence[str],
        prefix: str = "",
    ) -> DataFrame:
        if dimension is not ELECTION:
            return super().describe(df, dimension, columns, prefix)
        fields = parse_election_id(prefix + "id_election")
        return df.withColumns(
            {prefix + name: fields[name] for name in columns if name in fields}
        )

    def _members(self, dimension: Dimension, columns: Sequence[str]) -> DataFrame:
        # Later attributes only break ties among earlier ones, so they can be pruned.
        last_index = max(map(dimension.attributes.index, columns))
        pruned_dimension = replace(
            dimension, attributes=dimension.attributes[: last_index + 1]
        )
        return pruned_dimension.members(self.staging.staged(dimension.source))

    def _staged(self, fact: Fact) -> DataFrame:
        if fact.source.anchor and not self.known_only:
            return self._of_years(fact.source.stage(self.staging.selected(fact.source)))
        df = self._of_years(self.staging.staged(fact.source))
        return (
            self.staging.coverage.of_known_elections(df) if fact is FACT_VOTES else df
        )

    def _of_years(self, staged_df: DataFrame) -> DataFrame:
        if self.years is None:
            return staged_df
        if "annee" in staged_df.columns:
            return staged_df.filter(col("annee").isin(list(self.years)))
        # An id prefix filter is pushed down to the Parquet scan; a parsed-year filter is not.
        predicates = (
            col("id_election").startswith(f"{year:04d}") for year in self.years
        )
        return staged_df.filter(reduce(or_, predicates, lit(False)))
