"""Pearson and Spearman correlation between two sets of columns, and simple linear regression."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    lit,
    monotonically_increasing_id,
    posexplode,
    regr_intercept,
    regr_slope,
    signum,
    stddev_pop,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.operators.columns import melt
from tallyhouse.operators.joins import lookup_with_key_counts
from tallyhouse.operators.merging import union_all
from tallyhouse.operators.ordering import MOST_TASK_ROWS, task_count, with_running_total
from tallyhouse.operators.quantiles import quantile_grids
from tallyhouse.schemas import DOUBLE, fields
from tallyhouse.scratch import materialize

# A scan packs at most 32 materialized files into one task.
_FILE_ROWS = MOST_TASK_ROWS // 32


def is_non_constant(column: str) -> Column:
    """Return an aggregate that checks whether a column has at least two distinct values.

    Variance is unreliable here, because rounding leaves it slightly above zero for a constant.
    """
    return F.min(column) < F.max(column)


def _covariance_to_correlation(
    covariance: Column, x_stddev: Column, y_stddev: Column
) -> Column:
    r = try_divide(covariance, x_stddev * y_stddev)
    return when(F.abs(r) > 1, signum(r)).otherwise(r)


def _stddev_or_null(column: str) -> Column:
    return when(is_non_constant(column), stddev_pop(column))


def pearson_r(x: str, y: str) -> Column:
    """Return an aggregate for Pearson's r of two non-null columns; null if either is constant."""
    return _covariance_to_correlation(
        covar_pop(x, y), _stddev_or_null(x), _stddev_or_null(y)
    )


def pearson(
    df: DataFrame,
    left: Sequence[str],
    right: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Correlate each ``left`` column with each ``right`` column, using single-pass co-moments.

    Rows with a null in any of these columns are dropped. The result has ``left_column``,
    ``right_column``, ``n`` and ``r`` for every group that still has rows.
    """
    groups = df.dropna(subset=[*left, *right]).groupBy(*group_by)
    moments = groups.agg(
        count("*").alias("n"),
        array(*map(_stddev_or_null, left)).alias("_left"),
        array(*map(_stddev_or_null, right)).alias("_right"),
        array(*starmap(covar_pop, product(left, right))).alias("_covariances"),
    )
    pairs = moments.filter("n > 0").select(
        "*", posexplode("_covariances").alias("_at", "_xy")
    )
    i = (col("_at") / len(right)).cast("int")
    j = col("_at") % len(right)
    return pairs.select(
        *group_by,
        lit(list(left))[i].alias("left_column"),
        lit(list(right))[j].alias("right_column"),
        "n",
        _covariance_to_correlation(col("_xy"), col("_left")[i], col("_right")[j]).alias(
            "r"
        ),
    )


def average_ranks(
    df: DataFrame, columns: Sequence[str], shared: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with nulls and replace values with one-based ranks. Ties get their average rank.

    Ranks are computed per distinct value and joined back, so rows are never exploded before a
    shuffle and a frequent value costs no more than a rare one. The joins do not sort, and larger
    inputs increase the partition count rather than the partition size.

    Args:
        shared: Subset of ``columns`` whose combined values repeat across many rows. These are
            ranked once per combination, weighted by its row count. Does not affect the result.
    """
    spark = df.sparkSession
    unshared = [name for name in columns if name not in shared]
    key = "_combination"
    combination = struct(lit(0).alias("_any"), *shared).alias(key)
    complete = df.dropna(subset=list(columns)).select(*unshared, combination)
    complete = materialize(complete, file_rows=_FILE_ROWS)
    # Use a surrogate key so that each unpivoted value does not carry the whole combination.
    with_ids = (
        complete.groupBy(key)
        .count()
        .withColumn("_number", monotonically_increasing_id())
    )
    combinations = materialize(with_ids, file_rows=_FILE_ROWS)
    num_combinations, row_count = combinations.agg(count("*"), F.sum("count")).first()
    num_partitions = task_count(spark, row_count or 0)

    def unpivot(table: DataFrame, id_column: str, names: Sequence[str]) -> DataFrame:
        return melt(
            table.select("*", f"{key}.*"), [id_column], names, "_column", "_value"
        )

    sources = ((complete.withColumn("count", lit(1)), unshared), (combinations, shared))
    unpivoted = union_all(
        unpivot(table, "count", names) for table, names in sources if names
    )
    counts = materialize(
        unpivoted.groupBy("_column", "_value").agg(F.sum("count").alias("count"))
    )
    rank = (col("running_total") - (col("count") - 1) / 2).alias("_rank")
    totals = with_running_total(counts, ["_column"], ["_value"], "count")
    ranks = materialize(totals.select("_column", "_value", "count", rank))

    for name in unshared:
        table = ranks.filter(col("_column") == name).drop("_column")
        values = complete.withColumn("_value", col(name).cast("double")).drop(name)
        ranked = lookup_with_key_counts(
            values, table, ["_value"], num_partitions, reread=True
        )
        complete = ranked.withColumnRenamed("_rank", name)
    if shared:
        shared_partitions = task_count(spark, num_combinations * len(shared))
        table = ranks.filter(col("_column").isin(*shared))
        values = unpivot(combinations, "_number", shared)
        ranked = lookup_with_key_counts(
            values, table, ["_column", "_value"], shared_partitions
        )
        pivot_exprs = (
            F.max(when(col("_column") == n, col("_rank"))).alias(n) for n in shared
        )
        pivoted = (
            ranked.repartition(shared_partitions, "_number")
            .groupBy("_number")
            .agg(*pivot_exprs)
        )
        build_side = combinations.repartition(shared_partitions, "_number").hint(
            "shuffle_hash"
        )
        table = materialize(pivoted.join(build_side, "_number").drop("_number"))
        complete = lookup_with_key_counts(complete, table, [key], num_partitions)
    return complete.select(*columns)


def approximate_ranks(
    df: DataFrame, columns: Sequence[str], steps: int = 200
) -> DataFrame:
    """Drop rows with nulls and replace values with their average rank on a uniform quantile grid.

    No shuffle is needed. A value equal to a quantile ranks differently from those just above and
    below, so in a column dominated by one value the others stay distinct from it. Correlations of
    these ranks are within about ``2 / steps`` of Spearman's coefficient.
    """
    complete = materialize(df.select(*columns).dropna())
    grids = quantile_grids(complete, columns, steps)

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks = [
                (
                    np.searchsorted(grid, values, "left")
                    + np.searchsorted(grid, values, "right")
                )
                / 2
                for grid, values in zip(grids, batch.columns)
            ]
            yield pa.record_batch(ranks, names=batch.column_names)

    return complete.mapInArrow(rank_batches, StructType(fields(DOUBLE, *columns)))


def least_squares(
    df: DataFrame, x: str, y: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Regress y on x per group, skipping nulls. A fit requires at least two distinct x values."""
    groups = df.dropna(subset=[x, y]).groupBy(*group_by)
    return groups.agg(
        count("*").alias("n"),
        F.min(x).cast("double").alias("x_min"),
        F.max(x).cast("double").alias("x_max"),
        when(is_non_constant(x), regr_slope(y, x)).alias("slope"),
        when(is_non_constant(x), regr_intercept(y, x)).alias("intercept"),
        pearson_r(x, y).alias("r"),
    )
