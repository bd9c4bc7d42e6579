"""Test the shard lookup table and the assignment of rows to shards."""

from collections import Counter

import pytest

from tallyhouse.llm.sharding import ShardTable, next_prime, slot_preferences
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    uses_python_udf,
    create_documents_with_ids,
)
from tests.support import collect_sorted_rows


def test_shards_claim_preferred_free_slots_round_robin():
    shards, num_slots, owners = [2, 5, 11], 31, {}
    for turn in range(num_slots):
        preferences = list(slot_preferences(shard := shards[turn % 3], num_slots))
        assert sorted(preferences) == list(range(num_slots))
        owners[min(set(preferences) - set(owners), key=preferences.index)] = shard
    assert ShardTable.fill([11, 2, 5], num_slots).owners == tuple(
        map(owners.get, range(num_slots))
    )


def test_slot_counts_per_shard_differ_by_at_most_one():
    shard_table = ShardTable.fill(range(37))
    assert len(shard_table.owners) == next_prime(3_700) == 3_701
    assert set(Counter(shard_table.owners).values()) == {100, 101}


def test_removing_a_shard_reassigns_few_other_slots():
    before = ShardTable.fill(range(50), 10_007).owners
    after = ShardTable.fill(set(range(50)) - {7}, 10_007).owners
    assert 7 not in after
    assert sum(old not in (7, new) for old, new in zip(before, after)) < 0.02 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, slots", [([], 7), (range(3), 9), (range(9), 7), ([1], 2**31 - 1)]
)
def test_rejects_invalid_shard_table_parameters(shards, slots):
    with pytest.raises(ValueError):
        ShardTable.fill(shards, slots)


def test_assigns_rows_evenly_without_a_shuffle(spark, at_scale, capsys):
    shard_table = ShardTable.fill(range(8))
    assigned_df = shard_table.assign(spark.range(16_000), "id")
    rows = collect_sorted_rows(assigned_df)
    assert [row[0] for row in rows] == list(range(16_000))
    assert all(shard_table.owners[slot] == shard for _, slot, shard in rows)
    assert all(
        1_800 < size < 2_200 for size in Counter(row[2] for row in rows).values()
    )
    assert not uses_python_udf(assigned_df, capsys)
    assigned_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_handles_edge_case_inputs(spark):
    shard_table = ShardTable.fill(range(4))
    docs_df = with_conflicting_columns(
        create_documents_with_ids(
            spark, [(None, None), (None, ""), *[(1, "x" * 10**6)] * 2]
        )
    )
    assigned_df = shard_table.assign(
        shard_table.assign(docs_df).withColumn("shard", docs_df["text"])
    )
    assert sorted(assigned_df.columns) == sorted([*docs_df.columns, "slot", "shard"])
    row, duplicate_row, null_id_row, other_null_id_row = collect_sorted_rows(
        assigned_df, "doc_id", "shard", "key"
    )
    assert (row, null_id_row) == (duplicate_row, other_null_id_row) and null_id_row[
        1
    ] in range(4)
    assert shard_table.assign(documents(spark, [])).collect() == []


def test_written_shards_contain_assigned_rows(spark, tmp_path):
    shard_table = ShardTable.fill(range(3))
    docs_df = documents(spark, "abcdefghijkl")
    shard_table.write(docs_df, path := str(tmp_path / "shards"))
    assert collect_sorted_rows(spark.read.parquet(path)) == collect_sorted_rows(
        shard_table.assign(docs_df).drop("slot")
    )
