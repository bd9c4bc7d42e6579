"""Skew-resistant row numbering, running totals and ranking.

A window function sorts each window partition in a single task. These operators instead
range-partition the rows, process the partitions in parallel, and add a cumulative offset to each.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently, create_small_dataframe

# Groups with more rows than this are treated as skewed and split across tasks.
SKEW_THRESHOLD_ROWS = 5_000

# AQE sizes tasks by compressed bytes, so millions of similar rows can end up in one task.
# Within these bounds, a task justifies its startup cost and still aggregates and sorts in memory.
MIN_TASK_ROWS = 20_000
MOST_TASK_ROWS = 400_000

Order = Sequence[Column | str]


def task_count(spark: SparkSession, size: int) -> int:
    """Return the number of tasks to use for ``size`` rows."""
    cores = spark.sparkContext.defaultParallelism
    return max(1, min(cores, size // MIN_TASK_ROWS), math.ceil(size / MOST_TASK_ROWS))


def _estimate_task_count(df: DataFrame) -> int:
    return task_count(df.sparkSession, df.count())


def range_partition(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition ``df`` with a bounded row count per partition. It must be cheap to rescan."""
    return df.repartitionByRange(_estimate_task_count(df), *order)


def rank_top_n(df: DataFrame, sort_cols: Order, n: int, name: str) -> DataFrame:
    """Return the first ``n`` rows by ``sort_cols`` ascending, with a 1-based rank column."""
    top_df = df.orderBy(*sort_cols).limit(n)
    entry = struct(struct(*sort_cols).alias("order"), struct(*df.columns).alias("row"))
    entries_df = top_df.agg(sort_array(collect_list(entry)).alias("entries"))
    rank = (col("pos") + 1).alias(name)
    return entries_df.select(posexplode("entries")).select(rank, "col.row.*")


def _materialize_sorted_partitions(df: DataFrame, order: Order) -> DataFrame:
    """Sort and materialize rows with a partition ID (``_slice``) and increasing ID (``_serial``).

    Range boundaries are sampled, so the result must be materialized before it is reused.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_cols = {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
    return materialize(sorted_df.withColumns(id_cols))


def with_position(df: DataFrame, order: Order, name: str) -> tuple[DataFrame, int]:
    """Add a global 0-based row index in the given order. Return the result and its row count."""
    sorted_df = _materialize_sorted_partitions(df, order)
    # Collects only one row per shuffle partition, regardless of data size.
    stats = sorted(
        sorted_df.groupBy("_slice").agg(F.min("_serial"), count("*")).collect()
    )
    starts = [0, *accumulate(size for _, _, size in stats)]
    offsets_df = create_small_dataframe(
        df.sparkSession,
        [
            (partition_id, start - min_id)
            for (partition_id, min_id, _), start in zip(stats, starts)
        ],
        "_slice int, _shift bigint",
    )
    index = (col("_serial") + col("_shift")).alias(name)
    return (
        sorted_df.join(broadcast(offsets_df), "_slice").select(*df.columns, index),
        starts[-1],
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: Order, weight: Column | str
) -> DataFrame:
    """Add the inclusive ``running_total`` and overall ``total`` of ``weight`` within each group."""
    sorted_df = _materialize_sorted_partitions(df, [*keys, *order])
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        sorted_df.groupBy(*keys, "_slice")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            struct(*keys, "_slice").alias("_piece"),
            coalesce(F.sum("_weight").over(preceding_window), lit(0)).alias("_before"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    window = (
        Window.partitionBy("_piece")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = (col("_before") + F.sum(weight).over(window)).alias("running_total")
    return (
        sorted_df.withColumn("_piece", struct(*keys, "_slice"))
        .join(offsets_df, "_piece")
        .select(*df.columns, running_total, "total")
    )


def prefilter_top_two(
    df: DataFrame, keys: Sequence[str], score: str, tiebreaker: str, weight: str
) -> DataFrame:
    """Keep the top two rows per group within each Arrow batch, without a shuffle.

    Rows are ordered by ``score`` descending, then ``tiebreaker`` ascending. Both must be integer
    columns, and nulls compare lowest. Each group's overall top two rows are kept regardless of
    partitioning, and few others remain if the group is colocated. The added ``weight`` column sums
    to the group's original row count.
    """

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = (
                batch[key].dictionary_encode(null_encoding="encode") for key in keys
            )
            key_codes = np.array([column.indices.to_numpy() for column in encoded])
            tiebreakers, scores = (
                batch[name].fill_null(0).to_numpy() for name in (tiebreaker, score)
            )
            has_tiebreaker = np.array(batch[tiebreaker].is_valid())
            score_is_null = np.array(batch[score].is_null())
            order = np.lexsort(
                [tiebreakers, has_tiebreaker, ~scores, score_is_null, *key_codes]
            )
            starts = np.flatnonzero(
                np.diff(key_codes[:, order], prepend=-1).any(axis=0)
            )
            sizes = np.diff(starts, append=len(order))
            weights = np.zeros(len(order), np.int64)
            weights[order[starts]] = sizes
            top_indices = np.sort(
                order[np.concatenate([starts, starts[sizes > 1] + 1])]
            )
            yield batch.take(top_indices).append_column(
                weight, pa.array(weights[top_indices])
            )

    return df.mapInArrow(
        filter_batches, StructType([*df.schema, StructField(weight, LongType())])
    )


@dataclass(frozen=True)
class SkewAwareGroups:
    """Rows grouped by key, with the few skewed groups processed separately.

    Non-skewed rows (``ordinary``) are partitioned by key so that merging, ranking and aggregation
    share one shuffle. Skewed rows (``crowded``), if any, stay distributed across the cluster.

    Attributes:
        weight: For ``prefilter_top_two`` output, the column ``top_two`` sums to get group sizes.
    """

    keys: tuple[str, ...]
    ordinary: DataFrame
    crowded: DataFrame | None = None
    weight: str | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        limit: int = SKEW_THRESHOLD_ROWS,
        counted_in: DataFrame | None = None,
    ) -> SkewAwareGroups:
        """Group rows by key, scanning the key columns to detect groups larger than ``limit``.

        Pass ``counted_in`` to count a pre-join superset of the rows instead. Hot keys are then
        partially aggregated before the count's only shuffle.
        """
        group_key = struct(*keys).alias("_group")
        source_df = df if counted_in is None else counted_in
        skew_query = (
            source_df.groupBy(*keys)
            .count()
            .filter(col("count") > limit)
            .select(group_key)
        )
        skewed_keys_df, num_tasks = run_concurrently(
            df.sparkSession,
            lambda: materialize(skew_query),
            lambda: _estimate_task_count(source_df),
        )
        if skewed_keys_df.isEmpty():
            return cls(tuple(keys), df.repartition(num_tasks, *keys))
        non_skewed_df, skewed_df = (
            lookup(df.select("*", group_key), skewed_keys_df, ["_group"], how).drop(
                "_group"
            )
            for how in ("left_anti", "left_semi")
        )
        return cls(tuple(keys), non_skewed_df.repartition(num_tasks, *keys), skewed_df)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> SkewAwareGroups:
        """Apply ``func``, which must process each group independently and must not add rows."""
        skewed_df = None if self.crowded is None else func(self.crowded)
        return replace(self, ordinary=func(self.ordinary), crowded=skewed_df)

    def with_total(self, column: str, name: str) -> SkewAwareGroups:
        """Add the per-group sum of ``column`` to each row."""
        total = F.sum(column)
        group_key = struct(*self.keys).alias("_group")
        non_skewed_df = self.ordinary.withColumn(
            name, total.over(Window.partitionBy(*self.keys))
        )
        if self.crowded is None:
            return SkewAwareGroups(self.keys, non_skewed_df)
        totals_df = self.crowded.groupBy(group_key).agg(total.alias(name))
        skewed_df = lookup(
            self.crowded.select("*", group_key), totals_df, ["_group"]
        ).drop("_group")
        return SkewAwareGroups(self.keys, non_skewed_df, skewed_df)

    def ranked(self, order: Order) -> DataFrame:
        """Add ``rank`` (the 1-based row number within the group) and ``group_size``."""
        window = Window.partitionBy(*self.keys).orderBy(*order)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked_df = self.ordinary.withColumns(
            {
                "rank": row_number().over(window),
                "group_size": count("*").over(full_window),
            }
        )
        if self.crowded is None:
            return ranked_df
        skewed_df = with_running_total(self.crowded, self.keys, order, lit(1))
        return ranked_df.unionByName(
            skewed_df.withColumnsRenamed(
                {"running_total": "rank", "total": "group_size"}
            )
        )

    def top_two(
        self, order: Order, columns: Sequence[str], prefixes: tuple[str, str]
    ) -> DataFrame:
        """Return one row per group with ``group_size`` and the ``columns`` of its top two rows.

        Output columns are named with the two ``prefixes``. The second row's columns are null for
        single-row groups. Non-skewed groups need only one sort, as ``lead`` reads the second row.
        """
        # Lead with a hash: sorting is fast when the first sort key's 8-byte prefixes differ.
        window = Window.partitionBy("_hash", *self.keys).orderBy(*order)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        size = F.sum(self.weight) if self.weight else count("*")
        paired_df = self.ordinary.withColumn("_hash", xxhash64(*self.keys)).select(
            *self.keys,
            size.over(full_window).alias("group_size"),
            *(col(name).alias(f"{prefixes[0]}_{name}") for name in columns),
            *(
                lead(name).over(window).alias(f"{prefixes[1]}_{name}")
                for name in columns
            ),
            row_number().over(window).alias("_rank"),
        )
        top_df = paired_df.filter(col("_rank") == 1).drop("_rank")
        if self.crowded is None:
            return top_df
        pivot_exprs = [
            F.max(when(col("running_total") == rank, col(name))).alias(
                f"{prefix}_{name}"
            )
            for rank, prefix in enumerate(prefixes, start=1)
            for name in columns
        ]
        skewed_df = with_running_total(self.crowded, self.keys, order, lit(1))
        return top_df.unionByName(
            skewed_df.groupBy(*self.keys).agg(size.alias("group_size"), *pivot_exprs)
        )
