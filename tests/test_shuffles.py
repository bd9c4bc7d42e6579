"""Tests for shuffles, writes and partition sizes in warehouse jobs."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tallyhouse.operators import correlation, joins, merging, ordering
from tallyhouse.plans.marts import queries as marts
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources import files
from tallyhouse.streaming import jobs
from tallyhouse.warehouse import load, merge
from tallyhouse.warehouse.model import FACT_VOTES
from tallyhouse.warehouse.star import StoredStarSchema
from tests.support import (
    crime,
    collect_sorted_rows,
    turnout,
    make_vote,
    write_delivery,
    write_source,
)

VOTES = [make_vote("a", 5), make_vote("b", 9), make_vote("a", 6)]


def get_query_plan(df) -> str:
    explain_string = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain_string(df._jdf.queryExecution(), "formatted")


def count_column_shuffles(column: str, *plans: str) -> int:
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "\n".join(plans))
    return sum(bool(re.search(rf"\b{column}#", columns)) for columns in shuffle_inputs)


@pytest.fixture
def delivery(tmp_path):
    return write_delivery(tmp_path, turnout=[turnout()], votes=VOTES, crime=[crime()])


@pytest.fixture
def written(monkeypatch) -> dict[str, str]:
    """Capture the query plan of each Parquet write in the test, keyed by output path."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans[path] = get_query_plan(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_ranking_partition_count_scales_with_row_count(spark):
    df = spark.range(10_000_000).selectExpr("id DIV 100 AS station")
    assert re.search(
        r"station#\d+L, 25\)",
        get_query_plan(ordering.SkewAwareGroups.of(df, ["station"]).ordinary),
    )


def test_range_partition_bounds_rows_per_partition(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MOST_TASK_ROWS", 500)
    partitioned_df = ordering.range_partition(spark.range(10_000), ["id"])
    partition_sizes = [
        size
        for _, size in partitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 1_000


def test_load_shuffles_votes_once_using_surrogate_keys(warehouse, delivery, written):
    release = load.load_direct(warehouse, delivery, [FACT_VOTES])
    plans = [plan for plan in written.values() if "no_panneau#" in plan]
    assert (
        count_column_shuffles("candidate_id", *plans),
        count_column_shuffles("candidate_nk", *plans),
    ) == (1, 0)
    assert collect_sorted_rows(release.read(FACT_VOTES.name), "voix") == [(9,), (11,)]


def test_large_dimensions_use_shuffled_hash_join(
    warehouse, delivery, written, monkeypatch
):
    monkeypatch.setattr(merge, "MANY_MEMBERS", 0)
    star = StoredStarSchema(load.load_direct(warehouse, delivery, [FACT_VOTES]))
    assert any("ShuffledHashJoin" in plan for plan in written.values())
    actual = collect_sorted_rows(
        star.with_natural_keys(FACT_VOTES), "candidate_nk", "voix"
    )
    assert actual == [("a||||||", 11), ("b||||||", 9)]


@pytest.mark.parametrize("words, most", [(1, 5_000), (2**10, 60)])
def test_upsert_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    target_df = spark.range(5_000).selectExpr("nullif(id, 0) AS k", "'old' AS v")
    batch_df = spark.range(0, 6_000, 100).selectExpr(
        "int(nullif(id, 0)) AS k", "'new' AS v"
    )
    assert joins.split_by_bloom_filter(target_df, batch_df, ["k"])[0].count() <= most
    counts_df = merging.upsert(target_df, batch_df, ["k"]).groupBy("v").count()
    assert dict(counts_df.collect()) == {"old": 4_951, "new": 60}


def test_micro_batch_shuffles_stored_votes_once(
    spark, warehouse, delivery, tmp_path, written
):
    write_source(tmp_path / "inbox" / "first", "votes", VOTES)
    turnout_df = delivery.read(spark, "turnout")
    jobs.stream_station_winners(
        warehouse, str(tmp_path / "inbox"), turnout_df
    ).awaitTermination()
    plans = [plan for plan in written.values() if "/live_votes/" in plan]
    assert count_column_shuffles("candidate_nk", *plans) == 1
    assert collect_sorted_rows(
        warehouse.read("live_winners"), "winner_voix", "total_voix"
    ) == [(11, 20)]


def test_with_total_sums_skewed_and_non_skewed_groups(spark):
    df = create_small_dataframe(
        spark, [("a", 1), ("a", 2), ("a", 3), ("b", 4)], "g string, n int"
    )
    groups = ordering.SkewAwareGroups.of(df, ["g"], limit=2).with_total("n", "all")
    assert collect_sorted_rows(groups.ranked(["n"]), "n", "all") == [
        (1, 6),
        (2, 6),
        (3, 6),
        (4, 4),
    ]


def test_rejected_delivery_is_not_staged(warehouse, tmp_path):
    invalid_delivery = write_delivery(
        tmp_path, turnout=[turnout(), turnout("soon")], votes=VOTES
    )
    with pytest.raises(load.DeliveryRefused, match="1 in rejected_turnout"):
        load.load(warehouse, invalid_delivery, strict=True)
    assert not files.exists(warehouse.spark, warehouse.path("stg"))


def test_municipality_totals_use_materialized_station_lookup(spark, delivery, tmp_path):
    winners_df = marts.municipality_winners(spark, str(tmp_path))
    assert "turnout_raw" not in get_query_plan(winners_df)
    assert collect_sorted_rows(winners_df, "winner_voix", "total_voix") == [(11, 20)]


@pytest.mark.parametrize("batch, limit, most", [(10_000, 1_000, 8), (7, 60, 200)])
def test_prefilter_preserves_top_two_and_group_sizes(
    spark, configure, batch, limit, most
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch})
    df = spark.range(0, 200, 1, 1).selectExpr(
        "if(id = 9, 9, nullif(least(id % 4, 2), 1)) AS station",
        "if(id % 4 = 0 AND id > 0, NULL, nullif(id * 7 % 11, 5) - 4) AS votes",
        "nullif(id, 14) AS candidate",
    )
    prefiltered_df = ordering.prefilter_top_two(
        df, ["station"], "votes", "candidate", "rivals"
    )
    groups = ordering.SkewAwareGroups.of(
        prefiltered_df, ["station"], limit, counted_in=df
    )
    weighted_groups = ordering.SkewAwareGroups(
        groups.keys, groups.ordinary, groups.crowded, weight="rivals"
    )
    top_two_args = (
        [desc("votes"), "candidate"],
        ["candidate", "votes"],
        ("first", "second"),
    )
    expected_df = ordering.SkewAwareGroups(("station",), df).top_two(*top_two_args)
    assert sorted(weighted_groups.top_two(*top_two_args).collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )
    assert prefiltered_df.count() <= most


def test_recount_of_many_candidates_does_not_saturate_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 1)
    input_counts = []
    original_absent_from = merging.absent_from
    monkeypatch.setattr(
        merging,
        "absent_from",
        lambda *args: input_counts.append(args[0].count())
        or original_absent_from(*args),
    )
    target_df = spark.range(5_000).selectExpr(
        "id DIV 500 AS station", "id AS k", "'old' AS v"
    )
    batch_df = target_df.filter("k < 499").withColumn("v", lit("new"))
    counts_df = (
        merging.upsert(target_df, batch_df, ["station", "k"], ["station"])
        .groupBy("v")
        .count()
    )
    assert dict(counts_df.collect()) == {"old": 4_501, "new": 499}
    assert input_counts == [500]


def test_votes_are_written_once_and_not_shuffled_by_station(
    warehouse, delivery, written, at_scale
):
    release = load.load_direct(warehouse, delivery, [FACT_VOTES])
    (plan,) = [plan for plan in written.values() if "no_panneau#" in plan]
    assert not re.search(
        r"Input .*no_panneau#.*\nArguments: hashpartitioning\(id_brut_miom", plan
    )
    assert collect_sorted_rows(release.read(FACT_VOTES.name), "voix") == [(9,), (11,)]


def test_election_exceeding_task_row_limit_is_range_partitioned(
    warehouse, delivery, written, monkeypatch
):
    monkeypatch.setattr(merge, "MOST_TASK_ROWS", 2)
    monkeypatch.setattr(ordering, "MOST_TASK_ROWS", 2)
    release = load.load_direct(warehouse, delivery, [FACT_VOTES])
    assert any("rangepartitioning(annee" in plan for plan in written.values())
    assert collect_sorted_rows(release.read(FACT_VOTES.name), "voix") == [(9,), (11,)]


def test_tables_use_zstd_compression(warehouse, delivery):
    votes_df = load.load_direct(warehouse, delivery, [FACT_VOTES]).read(FACT_VOTES.name)
    assert {path.split(".")[-2] for path in votes_df.inputFiles()} == {"zstd"}


def test_with_natural_keys_uses_shuffled_hash_joins(warehouse, delivery, monkeypatch):
    star = StoredStarSchema(load.load_direct(warehouse, delivery, [FACT_VOTES]))
    monkeypatch.setattr(merge, "MANY_MEMBERS", 0)
    votes_df = star.with_natural_keys(FACT_VOTES)
    assert len(re.findall(r"\) ShuffledHashJoin", get_query_plan(votes_df))) == 2
    assert collect_sorted_rows(votes_df, "candidate_nk", "voix") == [
        ("a||||||", 11),
        ("b||||||", 9),
    ]


@pytest.mark.parametrize("limit, shuffled", [(0, 100), (1, 10), (5, 10), (50, 2)])
def test_skew_aware_lookup_shuffles_only_rows_with_rare_keys(
    spark, monkeypatch, limit, shuffled
):
    input_counts, original_lookup = [], joins.lookup
    monkeypatch.setattr(joins, "COMMON_KEYS", limit)
    monkeypatch.setattr(
        joins,
        "lookup",
        lambda *args: input_counts.append(args[0].count()) or original_lookup(*args),
    )
    df = spark.range(100).selectExpr("id", "nullif(least(id, 10), 3) AS k")
    lookup_df = spark.range(1, 20).selectExpr("id AS k", "-id AS v")
    joined_df = joins.skew_aware_lookup(df, lookup_df, ["k"])
    assert collect_sorted_rows(joined_df, "id", "k", "v") == collect_sorted_rows(
        df.join(lookup_df, "k"), "id", "k", "v"
    )
    assert input_counts == [shuffled]


def test_load_skips_shuffle_join_for_hot_candidate_keys(
    warehouse, delivery, monkeypatch
):
    input_counts, original_lookup = [], joins.lookup
    monkeypatch.setattr(joins, "COMMON_KEYS", 1)
    monkeypatch.setattr(merge, "COMMON_KEYS", 1)
    monkeypatch.setattr(
        joins,
        "lookup",
        lambda *args: input_counts.append(args[0].count()) or original_lookup(*args),
    )
    votes_df = StoredStarSchema(load.load(warehouse, delivery)).with_natural_keys(
        FACT_VOTES
    )
    assert collect_sorted_rows(votes_df, "candidate_nk", "voix") == [
        ("a||||||", 11),
        ("b||||||", 9),
    ]
    assert input_counts == [1]


def test_direct_load_scans_crime_once_and_aggregates_units_without_sorting(
    warehouse, tmp_path, written
):
    crime_rows = [
        crime(unite_de_compte=unit, nombre=n) for n, unit in enumerate(["a", "b", None])
    ]
    crime_delivery = write_delivery(
        tmp_path, turnout=[turnout()], crime=[*crime_rows, crime(offence="Vols")]
    )
    release = load.load_direct(warehouse, crime_delivery)
    assert (
        sum("crime_raw" in plan or "codgeo_2025#" in plan for plan in written.values())
        == 1
    )
    assert not any(
        "SortAggregate" in plan
        for path, plan in written.items()
        if "/dim_offence/" in path
    )
    actual = collect_sorted_rows(
        release.read("dim_offence"), "indicateur", "unite_de_compte"
    )
    assert actual == [("Cambriolages de logement", "b"), ("Vols", None)]
    assert {row.nombre for row in release.read("fact_crime").collect()} == {2, None}


def test_top_two_of_non_skewed_groups_uses_one_sort_and_no_aggregate(spark):
    df = create_small_dataframe(
        spark, [("a", 1), ("a", 3), ("a", 2), (None, 4)], "g string, n int"
    )
    top_two_df = ordering.SkewAwareGroups.of(df, ["g"]).top_two(
        [desc("n")], ["n"], ("first", "second")
    )
    assert re.findall(r"\d\) (Sort\w*|\w+Aggregate)", get_query_plan(top_two_df)) == [
        "Sort"
    ]
    assert set(map(tuple, top_two_df.collect())) == {("a", 3, 3, 2), (None, 1, 4, None)}


def test_ranking_and_turnout_join_run_in_separate_stages(
    spark, delivery, tmp_path, at_scale, monkeypatch
):
    monkeypatch.setattr(ordering, "task_count", lambda *_: 20)
    features_df = marts.mart_features(spark, str(tmp_path))
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(features_df)
    )
    assert any(
        "nb_candidates#" in columns and "inscrits#" not in columns
        for columns in shuffle_inputs
    )
    assert collect_sorted_rows(features_df, "nb_candidates") == [(2,)]


def test_rank_lookups_avoid_sort_merge_join_and_bound_partition_size(
    spark, at_scale, written, monkeypatch
):
    monkeypatch.setattr(joins, "COMMON_KEYS", 10)
    monkeypatch.setattr(ordering, "MOST_TASK_ROWS", 100)
    df = spark.range(2_600).selectExpr(
        "id / 7 AS own", "id DIV 4 AS a", "-(id DIV 4) / 3 AS b"
    )
    ranks_df = correlation.average_ranks(df, df.columns, shared=["a", "b"])
    lookup_plans = "\n".join(
        plan
        for plan in [*written.values(), get_query_plan(ranks_df)]
        if "_their_" in plan
    )
    assert "SortMergeJoin" not in lookup_plans
    # At 100 rows per task, 2,600 rows need 26 partitions and 1,300 values (650 pairs) need 13.
    assert set(re.findall(r"hashpartitioning\(.*, (\d+)\), [A-Z]", lookup_plans)) == {
        "26",
        "13",
    }
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", lookup_plans)
    assert not any(
        "_combination#" in columns and "_column#" in columns
        for columns in shuffle_inputs
    )
    tied_ranks = [n // 4 * 4 + 2.5 for n in range(2_600)]
    assert collect_sorted_rows(ranks_df) == [
        (n + 1, rank, 2_601 - rank) for n, rank in enumerate(tied_ranks)
    ]


def test_lookup_with_key_counts_avoids_partition_skew_on_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "COMMON_KEYS", 10)
    df = spark.range(0, 2_000, 1, 20).selectExpr("id", "least(id, 500) AS k")
    lookup_df = df.groupBy("k").count().withColumn("v", -col("k"))
    joined_df = joins.lookup_with_key_counts(df, lookup_df, ["k"], tasks=10)
    assert collect_sorted_rows(joined_df) == [
        (n, min(n, 500), -min(n, 500)) for n in range(2_000)
    ]
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 100
    )


@pytest.mark.parametrize("limit", [0, 2, 50])
def test_lookup_with_key_counts_handles_hash_collisions(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "COMMON_KEYS", limit)
    monkeypatch.setattr(F, "xxhash64", lambda key: col(key) % 2)
    df = spark.range(100).selectExpr("id", "nullif(least(id, 10), 3) AS k")
    lookup_df = df.filter("id > 0").groupBy("k").count().withColumn("v", -col("k"))
    joined_df = joins.lookup_with_key_counts(df, lookup_df, ["k"], tasks=3)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "k"), "id", "k", "v"
    )
