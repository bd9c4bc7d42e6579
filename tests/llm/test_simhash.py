"""Test SimHash grouping against all-pairs comparison, and each stage of the search."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from tallyhouse.llm import queries, simhash
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.golay import nearby_codewords
from tallyhouse.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    generate_text,
    create_documents_with_ids,
)
from tests.support import collect_sorted_rows, run_sql


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(fingerprints: list[int]) -> list[int]:
    return np.array(fingerprints, np.uint64).view(np.int64).tolist()


def components(fingerprints: list[int], max_distance: int) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        (new_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def flip_random_bits(
    value: int, num_bits: int, rng: random.Random, width: int = 64
) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(width), num_bits))


def test_fingerprints_are_bitwise_majority_of_shingle_hashes(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a tie of four",
        generate_text(200, 1),
        generate_text(150_000, 2),
    ]
    expected = list(enumerate(to_signed_int64(list(map(fingerprint, texts)))))
    assert (
        collect_sorted_rows(simhash.compute_fingerprints(documents(spark, texts)))
        == expected
    )


def test_words_within_hamming_distance_two_share_a_golay_index(spark):
    rng = random.Random(1)
    words = [rng.getrandbits(23) for _ in range(3_000)]
    pairs = [
        (word, flip_random_bits(word, rng.randrange(3), rng, 23)) for word in words
    ]
    pairs_df = create_small_dataframe(spark, pairs, "a bigint, b bigint")
    for left_indices, right_indices in pairs_df.select(
        *(nearby_codewords(col(name)) for name in "ab")
    ).collect():
        assert len(set(left_indices)) in (1, 6) and max(left_indices) < 4_096
        assert set(left_indices) & set(right_indices)


@pytest.mark.parametrize(
    "distance, crowded_key", [(0, 8), (2, 1), (2, 8), (2, 10**6), (3, 8), (4, 40)]
)
def test_groups_match_all_pairs_comparison(spark, distance, crowded_key):
    rng = random.Random(distance)
    fingerprints = [0, 2**63, 2**64 - 1]
    for _ in range(300):
        fingerprints += [
            base := rng.getrandbits(64),
            flip_random_bits(base, rng.randrange(6), rng),
        ]
    for _ in range(40):
        fingerprints.append(flip_random_bits(fingerprints[-1], distance, rng))
    cluster_centre = rng.getrandbits(64)
    fingerprints += [
        flip_random_bits(cluster_centre, rng.randrange(1, 5), rng) for _ in range(300)
    ]
    rng.shuffle(fingerprints)
    fingerprints_df = create_small_dataframe(
        spark,
        enumerate(to_signed_int64(fingerprints)),
        "doc_id bigint, fingerprint bigint",
    )
    groups_df = simhash.group_fingerprints(fingerprints_df, distance, crowded_key)
    expected = list(enumerate(components(fingerprints, distance)))
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == expected


def test_corpus_sized_tables_are_never_broadcast(spark, monkeypatch, capsys):
    original_materialize = simhash.materialize

    def explain_and_materialize(df):
        df.explain()
        return original_materialize(df)

    monkeypatch.setattr(simhash, "materialize", explain_and_materialize)
    fingerprints_df = spark.range(200).selectExpr(
        "id AS doc_id", "xxhash64(id DIV 2) AS fingerprint"
    )
    groups_df = simhash.group_fingerprints(fingerprints_df)
    assert "Broadcast" not in capsys.readouterr().out
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (n, n - n % 2) for n in range(200)
    ]


def test_chain_and_star_graphs_each_form_one_component(spark, at_scale):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 900)),
        (400, 400),
        (None, 3),
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges * 2, "a bigint, b bigint")
    )
    star_rows = [(node, 500) for node in [*range(501, 900), 999]]
    assert (
        collect_sorted_rows(components_df)
        == [(node, 0) for node in range(1, 300)] + star_rows
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(3_000, 3)
    other_text = generate_text(50, 4)
    duplicates = [
        (5, text),
        (2, f"{text.upper()} end"),
        (9, other_text),
        (9, other_text),
    ]
    rows = [*duplicates, (7, None), (8, ""), (None, "x")]
    docs_df = with_conflicting_columns(create_documents_with_ids(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "row") == [
        (2, "extra"),
        (7, "extra"),
        (9, "extra"),
    ]
    assert simhash.drop_near_duplicates(docs_df.limit(0)).collect() == []


def test_groups_match_reference_on_supplied_documents(spark, supplied):
    doc_ids, texts = zip(
        *run_sql(supplied, "SELECT doc_id, text FROM documents ORDER BY 1").fetchall()
    )
    fingerprints = list(map(fingerprint, texts))
    component_ids = (doc_ids[n] for n in components(fingerprints, 2))
    expected = zip(doc_ids, (f"{value:016x}" for value in fingerprints), component_ids)
    assert collect_sorted_rows(queries.simhash_groups(spark, supplied)) == list(
        expected
    )


def test_edges_are_never_broadcast(spark, monkeypatch, capsys):
    original_materialize = simhash.materialize

    def explain_and_materialize(df):
        df.explain()
        return original_materialize(df)

    monkeypatch.setattr(
        "tallyhouse.llm.components.materialize", explain_and_materialize
    )
    components_df = connected_components(
        spark.range(3).selectExpr("id", "id + 1 AS next")
    )
    assert "Broadcast" not in capsys.readouterr().out
    assert collect_sorted_rows(components_df) == [(1, 0), (2, 0), (3, 0)]
