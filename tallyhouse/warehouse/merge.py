"""Merge staged rows into the dimension and fact tables. Rows are never deleted."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cache
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from tallyhouse.operators.joins import COMMON_KEYS, lookup, skew_aware_lookup
from tallyhouse.operators.merging import (
    absent_from,
    assign_ids,
    merge_duplicates,
    upsert,
)
from tallyhouse.operators.ordering import MOST_TASK_ROWS, range_partition, task_count
from tallyhouse.scratch import materialize
from tallyhouse.session import parallel_map, create_small_dataframe
from tallyhouse.warehouse.model import (
    CANDIDATE,
    DELIVERY,
    DIMENSIONS,
    ELECTION,
    FACTS,
    STATION,
    Dimension,
    Fact,
)
from tallyhouse.warehouse.staging import StagingSource
from tallyhouse.warehouse.store import Transaction, get_partition_values, with_year

ProgressCallback = Callable[[str], None]

# Dimensions above this row count use a shuffle hash join to avoid sorting the facts.
MANY_MEMBERS = 1_000_000


def merge_dimension(
    txn: Transaction, dimension: Dimension, staged_df: DataFrame, delivery: int
) -> None:
    """Insert new dimension members, assigning surrogate keys above the current maximum.

    Existing members keep their surrogate key. Their attributes are overwritten only if the
    dimension is ``revisable`` (SCD Type 1).
    """
    key = dimension.key
    id_column = dimension.id_column
    incoming_df = dimension.members(staged_df).withColumn(DELIVERY, lit(delivery))
    if not txn.parts(dimension.name):
        txn.replace(dimension.table, assign_ids(incoming_df, key, id_column))
        return
    incoming_df = materialize(incoming_df)
    existing_df = txn.read(dimension.name)
    max_id = existing_df.agg(F.max(id_column)).first()[0] or 0
    inserts_df = assign_ids(
        absent_from(incoming_df, existing_df, key), key, id_column, after=max_id
    )
    if dimension.revisable:
        updates_df = incoming_df.join(existing_df.select(id_column, *key), list(key))
        merged_df = upsert(existing_df, updates_df, key).unionByName(inserts_df)
        txn.replace(dimension.table, merged_df, offered=incoming_df.count())
    else:
        txn.append(dimension.table, inserts_df, offered=incoming_df.count())


def _with_surrogate_keys(
    txn: Transaction,
    df: DataFrame,
    dimensions: Sequence[Dimension],
    rereadable: bool = False,
) -> DataFrame:
    """Replace the given dimensions' natural keys with their much narrower surrogate keys."""
    row_counts = {dim.name: txn.count(dim.name) for dim in dimensions}
    small_dimensions = [
        dim for dim in dimensions if row_counts[dim.name] <= MANY_MEMBERS
    ]
    # The last dimension has the widest key, so replace it first among the joins that shuffle.
    large_dimensions = [
        dim for dim in reversed(dimensions) if dim not in small_dimensions
    ]
    for dimension in small_dimensions + large_dimensions:
        lookup_df = txn.read(dimension.name).select(dimension.id_column, *dimension.key)
        if (
            rereadable
            and dimension is CANDIDATE
            and row_counts[dimension.name] > COMMON_KEYS
        ):
            # The join key is skewed: a few regional or national candidates have most vote rows.
            df = skew_aware_lookup(df, lookup_df, dimension.key)
        else:
            lookup_df = (
                lookup_df.hint("shuffle_hash")
                if dimension in large_dimensions
                else lookup_df
            )
            df = lookup(df, lookup_df, dimension.key, "inner")
        df = df.drop(*dimension.key)
    return df


def _partition_by_contest(
    txn: Transaction, votes_df: DataFrame, rereadable: bool
) -> DataFrame | None:
    """Add surrogate keys to the votes and partition them by contest (election and station).

    Each ``_task`` partition holds complete contests from only a few elections. Station ids are
    looked up once per contest and co-partitioned with the votes, avoiding an extra vote shuffle.
    Return None if no votes match a known election or a contest exceeds ``MOST_TASK_ROWS``.
    """
    contests_df = materialize(votes_df.groupBy(*ELECTION.key, *STATION.key).count())
    totals_df = contests_df.groupBy(*ELECTION.key).agg(F.sum("count"), F.max("count"))
    election_stats = totals_df.join(
        txn.read(ELECTION.name), list(ELECTION.key), "left_semi"
    ).collect()
    if not election_stats:
        return None
    elections, row_counts, max_contest_sizes = zip(*sorted(election_stats))
    if max(max_contest_sizes) > MOST_TASK_ROWS:
        return None

    # Give the elections consecutive offset ranges, then split the total into equal partitions.
    # A hash of the station key determines each contest's offset within its election's range.
    num_partitions = task_count(txn.spark, sum(row_counts))
    ranges = zip(elections, accumulate(row_counts, initial=0), row_counts)
    ranges_df = create_small_dataframe(
        txn.spark, ranges, "id_election string, _start bigint, _size bigint"
    )
    offset = col("_start") + pmod(xxhash64(*STATION.key), col("_size"))
    partition_id = (
        (offset / math.ceil(sum(row_counts) / num_partitions))
        .cast("int")
        .alias("_task")
    )

    def repartition_with_keys(df: DataFrame, dimension: Dimension) -> DataFrame:
        assigned_df = df.join(broadcast(ranges_df), "id_election")
        assigned_df = assigned_df.select(
            *df.columns, partition_id, col(*STATION.key).alias("_station")
        )
        keyed_df = _with_surrogate_keys(
            txn, assigned_df, [ELECTION, dimension], rereadable
        )
        # Use at least two partitions, as Spark would reshuffle a single one before the join.
        return keyed_df.repartitionById(max(num_partitions, 2), "_task")

    stations_df = repartition_with_keys(contests_df.drop("count"), STATION).hint(
        "shuffle_hash"
    )
    return repartition_with_keys(votes_df, CANDIDATE).join(
        stations_df, ["_task", ELECTION.id_column, "_station"]
    )


def _deduplicate_fact_rows(
    txn: Transaction,
    fact: Fact,
    staged_df: DataFrame,
    order: Sequence[str],
    rereadable: bool,
) -> DataFrame:
    """Return one row per fact key, using a single shuffle to both deduplicate and partition."""
    df = with_year(staged_df.select(*fact.natural_key, *fact.measures))
    if (
        CANDIDATE in fact.dimensions
        and (votes_df := _partition_by_contest(txn, df, rereadable)) is not None
    ):
        return merge_duplicates(
            votes_df, ["_task", *order], fact.measures, fact.summed
        ).drop("_task")
    keyed_df = _with_surrogate_keys(txn, df, fact.dimensions)
    cheap_to_recompute = rereadable and STATION not in fact.dimensions
    partitioned_df = range_partition(
        keyed_df if cheap_to_recompute else materialize(keyed_df), order
    )
    return merge_duplicates(partitioned_df, order, fact.measures, fact.summed)


def merge_fact(
    txn: Transaction,
    fact: Fact,
    staged_df: DataFrame,
    delivery: int,
    rereadable: bool = False,
) -> None:
    """Upsert staged rows into a fact, rewriting only the affected election or year partitions.

    Rows with no matching dimension member are dropped.
    """
    order = list(dict.fromkeys([*fact.table.divided_by, *fact.key]))
    deduplicated_df = _deduplicate_fact_rows(txn, fact, staged_df, order, rereadable)
    batch_df = deduplicated_df.withColumn(DELIVERY, lit(delivery)).sortWithinPartitions(
        *order
    )
    if not txn.parts(fact.name):
        txn.replace(fact.table, batch_df)
        return
    batch_df = materialize(batch_df)
    count_rows = batch_df.groupBy(fact.table.divided_by).count().collect()
    incoming_counts = {tuple(values): count for *values, count in count_rows}
    affected_parts = [
        part
        for part in txn.parts(fact.name)
        if get_partition_values(part) in incoming_counts
    ]
    in_existing_partition = col(fact.table.divided_by[-1]).isin(
        [get_partition_values(part)[-1] for part in affected_parts]
    )
    contest_key = (
        (ELECTION.id_column, STATION.id_column) if STATION in fact.dimensions else ()
    )
    existing_df = txn.read_parts(fact.name, affected_parts)
    upserted_df = upsert(
        existing_df, batch_df.filter(in_existing_partition), fact.key, contest_key
    )
    merged_df = upserted_df.unionByName(batch_df.filter(~in_existing_partition))
    txn.replace_parts(
        fact.table, merged_df, affected_parts, offered=sum(incoming_counts.values())
    )


def merge_delivery(
    txn: Transaction,
    read_staged: Callable[[StagingSource], DataFrame],
    delivery: int,
    targets: Sequence[Dimension | Fact] = FACTS,
    on_written: ProgressCallback | None = None,
    rereadable: bool = False,
) -> None:
    """Merge one delivery into the target tables, loading the dimensions they reference first.

    Tables already written in the transaction are skipped, so an interrupted load can resume.

    Args:
        rereadable: Whether the staged rows are persisted, making a rescan cheaper than a shuffle.
    """
    facts = [fact for fact in FACTS if fact in targets]
    required_tables = [
        *targets,
        *(dimension for fact in facts for dimension in fact.dimensions),
    ]
    dimensions = [dimension for dimension in DIMENSIONS if dimension in required_tables]

    # These facts materialize their rows anyway. Doing it up front lets their dimensions reuse them.
    facts_to_materialize = {
        fact.source: fact
        for fact in facts
        if not (rereadable or STATION in fact.dimensions)
    }

    @cache
    def get_staged_rows(source: StagingSource) -> DataFrame:
        if (fact := facts_to_materialize.get(source)) is None:
            return read_staged(source)
        attributes = (
            name for dimension in fact.dimensions for name in dimension.attributes
        )
        return materialize(
            read_staged(source).select(*fact.natural_key, *fact.measures, *attributes)
        )

    def merge_table(target: Dimension | Fact) -> None:
        if target.name in txn.written:
            return
        staged_df = get_staged_rows(target.source)
        if isinstance(target, Fact):
            merge_fact(
                txn,
                target,
                staged_df,
                delivery,
                rereadable or target.source in facts_to_materialize,
            )
        else:
            merge_dimension(txn, target, staged_df, delivery)
        if on_written:
            on_written(target.name)

    parallel_map(txn.spark, merge_table, dimensions)
    parallel_map(txn.spark, merge_table, facts)
