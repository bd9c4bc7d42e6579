"""Deduplication by key and batch upserts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from tallyhouse.operators.joins import split_by_bloom_filter


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def merge_duplicates(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by key, aggregating each measure independently.

    Measures listed in ``summed`` are summed, treating null as 0. All others take their maximum
    non-null value.
    """
    aggregates = [
        (F.sum(coalesce(name, lit(0))) if name in summed else F.max(name)).alias(name)
        for name in measures
    ]
    return rows.groupBy(*keys).agg(*aggregates)


def merge_latest(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str], version: str
) -> DataFrame:
    """Deduplicate by key, taking each measure's maximum within the key's latest version."""
    aggregates = [F.max(struct(version, name))[name].alias(name) for name in measures]
    return rows.groupBy(*keys).agg(*aggregates, F.max(version).alias(version))


def smallest_row(
    rows: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``attributes`` ascending with nulls last.

    Uses an aggregate rather than a window, so hot keys are reduced before the shuffle.
    """
    # Comparing whole rows needs a sort, which is cheap once a hash aggregate removes duplicates.
    # The optimizer would eliminate that first aggregate if its count were unused.
    deduplicated = rows.groupBy(*keys, *attributes).agg(count("*").alias("_copies"))
    sort_keys = (expr for name in attributes for expr in (isnull(name), name))
    smallest = deduplicated.groupBy(*keys).agg(
        F.min(struct(*sort_keys, "_copies")).alias("_row")
    )
    return smallest.select(*keys, *(f"_row.{name}" for name in attributes))


def assign_ids(
    rows: DataFrame, keys: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Assign unique IDs greater than ``after``, increasing in key order. Keys must be distinct.

    Each sorted partition uses its own ID range, so IDs are not consecutive. Materialize the result
    before referencing it, because recomputation may choose different partition boundaries.
    """
    row_id = monotonically_increasing_id() + (after + 1)
    return rows.orderBy(*keys).select(row_id.alias(name), "*")


def absent_from(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``other`` (anti-join). Both sides have unique keys."""
    return rows.join(other.select(*keys), list(keys), "left_anti").select(*rows.columns)


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    bloom_keys: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``batch`` into ``target`` by key. Matched rows are fully replaced, even by nulls.

    A Bloom filter limits the join to target rows that may match the batch.

    Args:
        bloom_keys: Subset of ``keys`` whose rows tend to be updated together. Filtering on it keeps
            a large batch from saturating the Bloom filter. Does not affect the result.
    """
    candidates, unchanged = split_by_bloom_filter(target, batch, bloom_keys or keys)
    return union_all([unchanged, absent_from(candidates, batch, keys), batch])
