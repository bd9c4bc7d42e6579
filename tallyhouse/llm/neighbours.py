"""Approximate nearest neighbours by inner product, with one vantage-point tree per shard.

Rows are hash-partitioned into shards by id, so shards stay balanced however the vectors cluster,
and each shard's tree is stored as a table. Queries are hash-partitioned into blocks in the same
way. A task searches one tree for one block, and Spark merges each query's top k across shards.

Rows are skipped if their id is null or their vector is null, all zero, or has a null or non-finite
component. Only vectors of the same dimension are compared. Other columns are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tallyhouse.llm.batches import run_starts
from tallyhouse.llm.vantage_tree import BatchSearch, build_tree_layout
from tallyhouse.scratch import materialize

TREE_SCHEMA = "length int, shard int, position int, radius double, vector array<double>, ids array<bigint>"


def _usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors_df = df.select(
        df[id_col].cast("long"), df[vector_col].cast("array<double>")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    return (
        vectors_df.toDF("id", "vector")
        .filter(is_valid)
        .withColumn("length", size("vector"))
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _build_tree(shard: pa.Table) -> pa.Table:
    """Build one shard's tree. Duplicate vectors become one point with their ids sorted ascending."""
    vectors, point_indices = np.unique(_to_matrix(shard), axis=0, return_inverse=True)
    point_indices, ids = np.unique([point_indices, shard["id"].to_numpy()], axis=1)
    order, radii = build_tree_layout(vectors)
    ordered_vectors = pa.FixedSizeListArray.from_arrays(
        vectors[order].ravel(), vectors.shape[1]
    )
    return pa.table(
        {
            "length": shard["length"][: len(order)],
            "shard": shard["shard"][: len(order)],
            "position": np.arange(len(order), dtype=np.int32),
            "radius": radii,
            "vector": ordered_vectors.cast(pa.list_(pa.float64())),
            "ids": pa.ListArray.from_arrays(
                [*run_starts(point_indices), len(ids)], ids
            ).take(order),
        }
    )


def _search_tree(
    tree: pa.Table, block: pa.Table, k: int, pruning_factor: float
) -> pa.Table:
    """Return the top ``k`` ids in one tree for each query in a block, with exact inner products."""
    if not (len(tree) and len(block)):
        empty_ids = np.empty(0, np.int64)
        return pa.table(
            {"query_id": empty_ids, "vec_id": empty_ids, "score": np.empty(0)}
        )
    tree = tree.sort_by("position")
    block = block.sort_by("id")
    vectors = _to_matrix(tree)
    queries = _to_matrix(block)
    query_indices, point_indices = BatchSearch(
        vectors, tree["radius"].to_numpy(), queries, k, pruning_factor
    ).candidates()
    # Sum in component order so that a pair's floating-point score is identical in every task.
    scores = sum(
        queries[query_indices, axis] * vectors[point_indices, axis]
        for axis in range(vectors.shape[1])
    )

    id_lists = pc.list_slice(tree["ids"].combine_chunks(), 0, k).take(point_indices)
    pairs = id_lists.value_parent_indices().to_numpy()
    ids = id_lists.flatten().to_numpy()
    sort_order = np.lexsort((ids, -scores[pairs], query_indices[pairs]))
    pairs, ids = pairs[sort_order], ids[sort_order]
    is_top_k = (
        np.arange(len(pairs))
        - np.searchsorted(query_indices[pairs], query_indices[pairs])
        < k
    )
    pairs, ids = pairs[is_top_k], ids[is_top_k]
    query_ids = block["id"].take(query_indices[pairs])
    return pa.table({"query_id": query_ids, "vec_id": ids, "score": scores[pairs]})


@dataclass(frozen=True)
class VantageIndex:
    """A sharded vantage-point tree index. The ``trees`` DataFrame can be saved and reloaded."""

    trees: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        shard_rows: int = 16_384,
    ) -> VantageIndex:
        """Index every valid row, in shards of about ``shard_rows`` rows."""
        num_shards = max(math.ceil(df.count() / shard_rows), 1)
        sharded_df = _usable(df, id_col, vector_col).withColumn(
            "shard", _hash_partition_id(num_shards)
        )
        trees = sharded_df.groupBy("length", "shard").applyInArrow(
            _build_tree, TREE_SCHEMA
        )
        return cls(materialize(trees), num_shards)

    def search(
        self,
        queries: DataFrame,
        k: int,
        pruning_factor: float = 1.0,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        skip_own_id: bool = True,
        block_rows: int = 8_192,
    ) -> DataFrame:
        """Return each query's top ``k`` neighbours: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

        Scores are exact inner products in double precision, and ties go to the smaller id. Repeated
        ids are deduplicated, keeping the highest score. An empty index returns no rows.

        Args:
            pruning_factor: 1 gives an exact search. Larger values prune more, and may miss
                neighbours that are less than ``pruning_factor`` times nearer, on the lifted
                sphere, than the last one found.
        """
        if k < 1 or pruning_factor < 1:
            raise ValueError("count and factor must be at least 1.")
        num_blocks = max(math.ceil(queries.count() / block_rows), 1)
        query_blocks = _usable(queries, id_col, vector_col).withColumn(
            "block", _hash_partition_id(num_blocks)
        )
        # Task cost depends on comparisons rather than data size, so partitions must not be coalesced.
        group_keys = ("length", "shard", "block")
        num_tasks = min(4 * self.shards * num_blocks, 2**20)
        grouped_trees, grouped_queries = (
            df.withColumn(name, _explode_partition_ids(num_copies))
            .repartition(num_tasks, *group_keys)
            .groupBy(*group_keys)
            for df, name, num_copies in (
                (self.trees, "block", num_blocks),
                (query_blocks, "shard", self.shards),
            )
        )
        candidates = grouped_trees.cogroup(grouped_queries).applyInArrow(
            lambda tree, block: _search_tree(
                tree, block, k + skip_own_id, pruning_factor
            ),
            "query_id bigint, vec_id bigint, score double",
        )
        if skip_own_id:
            candidates = candidates.filter(col("query_id") != col("vec_id"))
        # The top-k limit applies before the shuffle; final ranks are assigned after deduplicating ids.
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            candidates.withColumn("rank", dense_rank().over(rank_window))
            .filter(col("rank") <= k)
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
        )


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours in ``results``, or 1 if there are none to find."""
    join_keys = ["query_id", "vec_id"]
    joined_df = ground_truth.select(join_keys).join(
        results.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    return joined_df.agg(coalesce(avg(coalesce("hit", lit(0))), lit(1.0))).first()[0]
