"""Test the trigram model against a count-based reference, and its Elias-Fano encoding."""

import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import batches, language_model, queries, trigram_shards
from tallyhouse.llm.elias_fano import EliasFano, Trie
from tallyhouse.llm.language_model import LanguageModel
from tallyhouse.llm.trigram_shards import QUANTISATION_STEP, Smoothing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    generate_text,
    create_documents_with_ids,
)
from tests.support import collect_sorted_rows, run_sql

END = b""
TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    "hot pair " * 4_000,
    *(generate_text(n % 70, n, 300) for n in range(300)),
]
HELD_OUT_TEXTS = [
    "unseen a END e a",
    generate_text(120_000, 1),
    *(generate_text(40, n) for n in range(300, 330)),
]
EVALUATION_TEXTS = TRAINING_TEXTS[:30] + HELD_OUT_TEXTS


class ReferenceLanguageModel:
    """Trigram model computed directly from counts, without sharding or quantisation."""

    def __init__(self, texts):
        trigrams = (ngram for text in texts for ngram in self.grams(text))
        self.counts = Counter(ngram[start:] for ngram in trigrams for start in range(3))
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.total = sum(unigram_counts)
        self.distinct = len(unigram_counts)

    @staticmethod
    def grams(text):
        tokens = [END, END, *(text or "").encode().lower().split(), END]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def alone(self, w) -> float:
        return (self.counts[w,] + 0.1) / (self.total + 0.1 * (self.distinct + 1))

    def after(self, u, v, w) -> float:
        prob, counts = self.alone(w), self.counts
        if prior_weight := Smoothing.bigram * math.sqrt(counts[v,]):
            prob = (counts[v, w] + prior_weight * prob) / (counts[v,] + prior_weight)
        if v == END:
            return prob
        return (counts[u, v, w] + Smoothing.trigram * prob) / (
            counts[u, v] + Smoothing.trigram
        )

    def figures(self, text) -> tuple:
        trigrams = self.grams(text)
        n_known = sum((w,) in self.counts for _, _, w in trigrams)
        base_score = sum(math.log10(self.alone(w)) for _, _, w in trigrams)
        score = sum(math.log10(self.after(*ngram)) for ngram in trigrams)
        tolerance = len(trigrams) * QUANTISATION_STEP / 2
        return (
            len(trigrams),
            n_known,
            pytest.approx(base_score),
            pytest.approx(score, abs=tolerance),
        )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**40), min_size=1, max_size=300))
def test_elias_fano_supports_indexing_and_successor_queries(gaps):
    values = np.cumsum(gaps)
    sequence = EliasFano(EliasFano.encode(values))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    targets = np.concatenate([[0, 2**60], values, values + 1, values // 2])
    indices, is_match = sequence.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_encoding_is_compact():
    values = np.cumsum(np.random.default_rng(1).integers(0, 32, 100_000))
    assert 8 * sum(part.nbytes for part in EliasFano.encode(values)) < 6.1 * len(values)


def test_trie_does_not_match_words_from_adjacent_contexts():
    levels = [
        ([0, 0, 0], [1, 4, 9], [10, 40, 90]),
        ([0, 0, 2], [0, 2, 0], [-1, -2, -3]),
    ]
    trie = Trie(Trie.encode([tuple(map(np.array, level)) for level in levels]))
    paths = np.array(
        [(1, 0), (1, 2), (1, 3), (4, 0), (9, 0), (9, 1), (5, 0), (10, 0)]
    ).T
    assert trie.longest_match(paths, np.zeros(8, int)).tolist() == [
        -1,
        -2,
        10,
        40,
        -3,
        90,
        0,
        0,
    ]


def test_smoothed_probabilities_sum_to_one():
    reference = ReferenceLanguageModel(TRAINING_TEXTS)
    words = [ngram[0] for ngram in reference.counts if len(ngram) == 1] + [b"unseen"]
    for context in (
        (END, END),
        (END, b"e"),
        (b"e", b"e"),
        (b"hot", b"pair"),
        (b"e", b"unseen"),
    ):
        assert sum(reference.after(*context, word) for word in words) == pytest.approx(
            1
        )


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(with_conflicting_columns(documents(spark, TRAINING_TEXTS)))


@pytest.fixture(scope="module")
def scores(spark, model):
    return collect_sorted_rows(model.score(documents(spark, EVALUATION_TEXTS)))


def test_scores_match_reference_model(model, scores):
    reference = ReferenceLanguageModel(TRAINING_TEXTS)
    assert scores == [
        (doc_id, *reference.figures(text))
        for doc_id, text in enumerate(EVALUATION_TEXTS)
    ]
    assert all(
        Path(path).is_file() for (path,) in collect_sorted_rows(model.tries, "path")
    )


def test_scores_are_independent_of_partitioning_and_sharding(
    spark, scores, at_scale, monkeypatch
):
    monkeypatch.setattr(language_model, "_mounted_folder", lambda spark: None)
    monkeypatch.setattr(batches, "BLOCK_BYTES", 4_000)
    monkeypatch.setattr(language_model, "FAN_OUT", 5)
    monkeypatch.setattr(trigram_shards, "CHUNK", 20)
    docs_df = documents(spark, TRAINING_TEXTS).repartition(3)
    resharded_model = LanguageModel.fit(docs_df, shard_tokens=250, broadcast_words=3)
    assert resharded_model.shards > language_model.MIN_SHARDS
    assert (
        collect_sorted_rows(resharded_model.score(documents(spark, EVALUATION_TEXTS)))
        == scores
    )


def test_save_and_load_preserves_scores(spark, model, scores, tmp_path):
    model.save(str(tmp_path))
    loaded_model = LanguageModel.load(spark, str(tmp_path))
    assert (
        collect_sorted_rows(loaded_model.score(documents(spark, EVALUATION_TEXTS)))
        == scores
    )


def test_handles_edge_case_inputs(spark, model):
    rows = [
        (-(2**40), "e a"),
        (0, "e"),
        (5, "a e"),
        (5, "a e"),
        (5, "e e e"),
        (None, "e"),
    ]
    reference = ReferenceLanguageModel(TRAINING_TEXTS)
    expected = [
        (doc_id, *reference.figures(text)) for doc_id, text in dict.fromkeys(rows)
    ]
    assert (
        collect_sorted_rows(
            model.score(
                with_conflicting_columns(create_documents_with_ids(spark, rows))
            )
        )
        == expected
    )
    assert model.score(documents(spark, [])).collect() == []
    empty_model = LanguageModel.fit(documents(spark, []))
    assert collect_sorted_rows(empty_model.score(documents(spark, ["a b"]))) == [
        (0, 3, 0, 0.0, 0.0)
    ]


def test_scores_match_reference_on_supplied_documents(spark, supplied):
    rows = run_sql(supplied, "SELECT doc_id, text FROM documents ORDER BY 1").fetchall()
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceLanguageModel(
        text for doc_id, text in rows if doc_id not in held_out_ids
    )
    columns = (
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    actual = collect_sorted_rows(
        queries.language_model_scores(spark, supplied), *columns
    )
    assert actual == [
        (doc_id, doc_id in held_out_ids, reference.total, *reference.figures(text))
        for doc_id, text in rows
    ]
    assert (
        np.mean(
            [
                score > base_score
                for _, is_held_out, *_, base_score, score in actual
                if is_held_out
            ]
        )
        > 0.9
    )
