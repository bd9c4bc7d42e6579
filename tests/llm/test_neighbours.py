"""Test vantage-point tree search against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.neighbours import VantageIndex, recall
from tallyhouse.llm.vantage_tree import BatchSearch, build_tree_layout
from tallyhouse.session import create_small_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import data_folder, collect_sorted_rows, run_sql


def table(spark, rows):
    return create_small_dataframe(spark, rows, "vec_id bigint, embedding array<double>")


def brute_force_neighbours(
    vectors: np.ndarray, query_ids: range, k: int
) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return neighbours


@pytest.mark.parametrize("kind", ["varied lengths", "ties and a common vector"])
def test_pruning_factor_one_is_exact_across_shards_and_blocks(spark, kind):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1_500, 4)) * rng.lognormal(size=(1_500, 1))
    if kind != "varied lengths":
        vectors = np.floor(2 * rng.normal(size=(1_500, 4))) + 0.5
        vectors[::3] = 9.0
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = VantageIndex.build(vectors_df, shard_rows=500)
    neighbours_df = index.search(vectors_df.filter("vec_id % 10 = 0"), 7, block_rows=80)
    assert collect_sorted_rows(neighbours_df) == brute_force_neighbours(
        vectors, range(0, 1_500, 10), 7
    )


def test_larger_pruning_factor_reduces_comparisons():
    vectors = np.random.default_rng(2).normal(size=(8_000, 5))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    order, radii = build_tree_layout(vectors)
    comparisons = []
    for factor in (1, 1.5, 4):
        search = BatchSearch(vectors[order], radii, vectors[:100], 10, factor)
        assert len(search.candidates()[0]) == 1_000
        comparisons.append(search.comparisons)
    assert 0.5 * 8_000 * 100 > comparisons[0] > comparisons[1] > comparisons[2]


def test_recall_at_configured_pruning_factor_with_varied_norms(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(4_000, 16)) * rng.lognormal(0, 0.7, (4_000, 1))
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = VantageIndex.build(vectors_df)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    exact_df = index.search(queries_df, 20)
    assert recall(index.search(queries_df, 20, queries.PRUNING_FACTOR), exact_df) >= 0.9
    assert recall(index.search(queries_df, 20, 50), exact_df) < 0.9


def test_handles_edge_case_inputs(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (3, [-1.0, 2.0]),
        (4, [1.0] * 3),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, [*valid_rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)])
    )
    index = VantageIndex.build(vectors_df)
    assert collect_sorted_rows(index.search(vectors_df, 5)) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, 0.0),
        (3, 1, 2, 0.0),
        (3, 2, 1, -1.0),
    ]
    assert index.search(vectors_df.limit(0), 5).collect() == []
    assert VantageIndex.build(vectors_df.limit(0)).search(vectors_df, 5).collect() == []


def test_recall_on_supplied_embeddings(spark):
    folder = data_folder("sf0.1")
    embedding_rows = run_sql(
        folder, "SELECT embedding FROM embeddings ORDER BY vec_id"
    ).fetchall()
    expected = brute_force_neighbours(
        np.array(embedding_rows)[:, 0], range(0, len(embedding_rows), 20), 20
    )
    actual = collect_sorted_rows(
        queries.nearest_neighbours(spark, folder), "query_id", "vec_id", "score"
    )
    assert len(actual) == len(expected)
    assert len(
        {(query_id, vec_id, score) for query_id, _, vec_id, score in expected}
        & set(actual)
    ) >= 0.9 * len(expected)
