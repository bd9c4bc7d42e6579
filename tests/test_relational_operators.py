"""Tests for joins, merges, ranking and constraints, using brute-force checks and skewed keys."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc
from pyspark.sql.types import StructType

from tallyhouse.operators import columns, joins, merging, ordering
from tallyhouse.session import create_small_dataframe
from tests.support import collect_sorted_rows


@pytest.fixture
def table(spark):
    return lambda schema, *rows: create_small_dataframe(spark, rows, schema)


def test_conform_to_schema_matches_by_name_fills_missing_and_rejects_extra_columns(
    spark, table
):
    schema = StructType.fromDDL("a bigint, b string, c double")
    conformed_df = columns.conform_to_schema(table("b string, a int", ("x", 1)), schema)
    assert conformed_df.dtypes == [("a", "bigint"), ("b", "string"), ("c", "double")]
    assert collect_sorted_rows(conformed_df) == [(1, "x", None)]
    with pytest.raises(columns.SchemaMismatch, match="d"):
        columns.conform_to_schema(table("a int, d int", (1, 2)), schema)


def test_lookup_allows_aqe_skew_join_between_aggregations(spark, at_scale, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 60_000, 1, 6).selectExpr("if(id % 10 > 0, 0, id) AS key", "id")
    counts_df = df.groupBy("key").agg(count("*").alias("size"))
    result_df = (
        joins.lookup(df, counts_df, ["key"])
        .groupBy("key")
        .agg(F.max("size"), F.sum("id"))
    )
    assert max(row[1] for row in result_df.collect()) == 54_001
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_lookup_rejects_mismatched_join_key_types(table):
    with pytest.raises(TypeError):
        joins.lookup(table("key int", (1,)), table("key bigint", (1,)), ["key"])


@pytest.mark.parametrize("few", [0, 100], ids=["large set", "small set"])
@pytest.mark.parametrize(
    "strangers", ["x", "uvwxyz"], ids=["few strangers", "many strangers"]
)
def test_key_set_returns_same_rows_for_every_filter_strategy(table, few, strangers):
    key_set = joins.KeySet(table("code string", *zip("abcc"), (None,)), "code", few)
    df = table("place string", *zip("aab" + strangers), (None,))
    assert collect_sorted_rows(key_set.keep(df, col("place"))) == [
        ("a",),
        ("a",),
        ("b",),
    ]


def test_join_lagged_matches_exact_year_offset(table):
    df = table("place string, year int", ("a", 2022), ("a", 2021), (None, 2021))
    context_rows = [("a", 2020, 1), ("a", 2022, 2), (None, 2020, 3)]
    context_df = table("place string, year int, x int", *context_rows)
    joined_df = joins.join_lagged(df, context_df, ["place"], "year", 1)
    assert collect_sorted_rows(joined_df) == [
        ("a", 2021, 1),
        ("a", 2022, None),
        (None, 2021, None),
    ]


def test_merge_duplicates_aggregates_each_column_independently(table):
    df = table(
        "k int, a int, b int, n int",
        (1, 100, 60, 3),
        (1, 90, 70, 4),
        (2, None, 1, None),
    )
    merged_df = merging.merge_duplicates(df, ["k"], ["a", "b", "n"], summed=["n"])
    assert collect_sorted_rows(merged_df) == [(1, 100, 70, 7), (2, None, 1, 0)]


def test_merge_latest_overrides_earlier_values_even_with_null(table):
    df = table(
        "k int, a int, b int, v int", (1, 9, 9, 1), (1, 2, None, 2), (1, None, None, 2)
    )
    assert collect_sorted_rows(merging.merge_latest(df, ["k"], ["a", "b"], "v")) == [
        (1, 2, None, 2)
    ]


def test_smallest_row_selects_entire_row_with_nulls_last(table):
    df = table(
        "k int, a string, b string", (1, None, "a"), (1, "z", None), (1, "z", "y")
    )
    assert collect_sorted_rows(merging.smallest_row(df, ["k"], ["a", "b"])) == [
        (1, "z", "y")
    ]


def test_assigned_ids_are_unique_and_ordered_by_key_across_partitions(spark, at_scale):
    keys_df = spark.range(500).selectExpr("md5(string(id)) AS key")
    ids = [
        row_id
        for _, row_id in collect_sorted_rows(
            merging.assign_ids(keys_df, ["key"], "id", 7), "key", "id"
        )
    ]
    assert ids[0] == 8 and ids == sorted(set(ids)) and len(ids) == 500


def test_upsert_overwrites_with_nulls_and_preserves_unmatched_rows(table):
    target_df = table("k string, x int", ("a", 5), ("b", 6))
    batch_df = table("k string, x int", ("a", None), ("c", 7))
    assert collect_sorted_rows(merging.upsert(target_df, batch_df, ["k"])) == [
        ("a", None),
        ("b", 6),
        ("c", 7),
    ]


@pytest.fixture(scope="module")
def lopsided() -> list[tuple]:
    """Return skewed (group, name, score) rows, half in one group, with many tied scores."""
    rng = random.Random(1)
    groups = ["hot"] * 200 + [None] * 40 + [f"g{rng.randrange(50)}" for _ in range(160)]
    return [
        (group, f"n{index:03}", rng.randrange(6)) for index, group in enumerate(groups)
    ]


def sort_and_group_rows(rows, sort_key):
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), sort_key(row)))
    return [
        list(group_rows)
        for _, group_rows in groupby(sorted_rows, key=lambda row: row[0])
    ]


def test_positions_follow_sort_order_across_partitions(table, lopsided, at_scale):
    df = table("g string, name string, score int", *lopsided)
    indexed_df, row_count = ordering.with_position(df, [desc("score"), "name"], "at")
    expected = [
        name for _, name, _ in sorted(lopsided, key=lambda row: (-row[2], row[1]))
    ]
    assert row_count == len(lopsided)
    assert collect_sorted_rows(indexed_df, "at", "name") == list(enumerate(expected))


def test_running_totals_restart_in_each_group(table, lopsided, at_scale):
    df = table("g string, name string, score int", *lopsided)
    result_df = ordering.with_running_total(df, ["g"], ["name"], "score")
    expected = [
        (row[1], running_total, sum(score for _, _, score in group_rows))
        for group_rows in sort_and_group_rows(lopsided, lambda row: row[1])
        for row, running_total in zip(
            group_rows, accumulate(score for _, _, score in group_rows)
        )
    ]
    assert collect_sorted_rows(result_df, "name", "running_total", "total") == sorted(
        expected
    )


@pytest.mark.parametrize("limit", [10, 1_000], ids=["crowded", "ordinary"])
def test_ranks_are_independent_of_skew_threshold(table, lopsided, at_scale, limit):
    groups = ordering.SkewAwareGroups.of(
        table("g string, name string, score int", *lopsided), ["g"], limit
    )
    assert (groups.crowded is not None) == (limit == 10)
    order_by = [desc("score"), "name"]
    sorted_groups = sort_and_group_rows(lopsided, lambda r: (-r[2], r[1]))
    expected_ranks = [
        (row[1], n, len(rows))
        for rows in sorted_groups
        for n, row in enumerate(rows, start=1)
    ]
    assert collect_sorted_rows(
        groups.ranked(order_by), "name", "rank", "group_size"
    ) == sorted(expected_ranks)
    expected_top_two = [
        (rows[0][1], rows[1][1] if rows[1:] else None, len(rows))
        for rows in sorted_groups
    ]
    top_two_df = groups.top_two(order_by, ["name"], ("first", "second"))
    assert collect_sorted_rows(
        top_two_df, "first_name", "second_name", "group_size"
    ) == sorted(expected_top_two)


def test_rank_top_n_returns_top_rows_with_ranks(table):
    df = table("name string, score int", ("c", 2), ("a", 1), ("b", 2))
    top_df = ordering.rank_top_n(df, [-col("score"), "name"], 2, "rank")
    assert collect_sorted_rows(top_df) == [(1, "b", 2), (2, "c", 2)]
