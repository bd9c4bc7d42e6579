"""Test positive-unlabelled learning using held-out accuracy. The insults are made-up words."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import count_if

from tallyhouse.llm import queries, toxicity
from tallyhouse.llm.toxicity import (
    SparseMatrix,
    ToxicityModel,
    fit_toxicity,
    fit_weights,
)
from tallyhouse.session import create_small_dataframe
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    generate_text,
    create_documents_with_ids,
)
from tests.support import data_folder, collect_sorted_rows

INSULTS = ["Grubz", "skwabby", "zhbück,"]


def text_of(number: int) -> str:
    """Generate a text that contains insults if ``number`` is a multiple of five."""
    insults = random.Random(number).choices(INSULTS, k=3) if number % 5 == 0 else []
    return " ".join([generate_text(30 + number % 90, number), *insults])


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, toxic int")


def scores(model: ToxicityModel, docs_df) -> list[float]:
    return [
        score
        for _, score in collect_sorted_rows(
            docs_df.select("doc_id", model.score("text"))
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Fit with edge-case rows, a quarter of the toxic texts labelled, and no negative labels."""
    rows = [(doc_id, text_of(doc_id)) for doc_id in range(800)]
    spam_rows = [
        (1_000 + n, f"{generate_text(80, 9_999)} {INSULTS[0]}") for n in range(400)
    ]
    edge_case_rows = [*rows[:9], (None, "x"), (900, None), (901, "")]
    docs_df = with_conflicting_columns(
        create_documents_with_ids(spark, rows + spam_rows + edge_case_rows)
    )
    positive_labels = [
        (doc_id, 1)
        for doc_id in [*range(0, 800, 20), *range(1_000, 1_400), 5_000, None]
    ]
    return fit_toxicity(
        docs_df, labels(spark, [*positive_labels, (0, 1), (1, None)]), prior=0.2
    )


def test_learns_from_positive_and_unlabelled_texts_only(spark, model):
    held_out_ids = range(2_000, 2_300)
    predictions = [
        score >= 0.7
        for score in scores(model, documents(spark, map(text_of, held_out_ids)))
    ]
    assert predictions == [doc_id % 5 == 0 for doc_id in held_out_ids]
    assert ToxicityModel.from_json(model.to_json()) == model


def test_scores_full_text_without_flagging_on_length_alone(spark, model):
    long_text = generate_text(100_000, 1)
    texts = [
        None,
        "",
        long_text,
        f"{long_text} {' '.join(INSULTS * 1_500)}",
        generate_text(80, 9_999),
    ]
    actual = scores(model, documents(spark, texts))
    null_score, empty_score, clean_score, toxic_suffix_score, clean_spam_score = actual
    assert 0 <= null_score == empty_score <= max(clean_score, clean_spam_score) < 0.5
    assert 0.7 < toxic_suffix_score <= 1


def test_class_prior_corrects_for_unlabelled_positives():
    # All 100 positives have the feature, as do 200 of 1,000 unlabelled rows.
    rows_with_feature = np.arange(300)
    features = SparseMatrix(rows_with_feature, np.zeros(300, int), np.ones(300))
    is_positive = np.arange(1_100) < 100
    for prior in (0.05, 0.1, 0.15):
        (weight,), bias = fit_weights(
            features, is_positive, ~is_positive, prior, np.zeros(1)
        )
        assert 1 / (1 + np.exp(-weight - bias)) == pytest.approx(prior / 0.2, abs=0.01)


def test_risk_on_clean_text_stays_non_negative():
    # Each positive has a unique feature, which could let the model overfit it without bound.
    indices = np.arange(50)
    is_positive = np.arange(550) < 50
    features = SparseMatrix(indices, indices, np.ones(50))
    weights, bias = fit_weights(features, is_positive, ~is_positive, 0.3, np.zeros(50))
    assert np.logaddexp(0, bias) - 0.3 * np.logaddexp(0, weights + bias).mean() > -0.01


def test_sample_sizes_respect_limit(spark):
    docs_df = documents(spark, map(text_of, range(500)))
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(500)])
    sample_df = toxicity._sample_examples(docs_df, labels_df, limit=40, seed=1)
    sizes = sample_df.agg(*map(count_if, ("confirmed", "unlabelled", "rated"))).first()
    assert tuple(sizes) == (40, 40, 40)


def test_predicts_no_toxicity_without_positive_labels(spark):
    docs_df = documents(spark, ["a", "b", "c"])
    assert (
        scores(fit_toxicity(docs_df.limit(0), labels(spark, [])), docs_df) == [0.5] * 3
    )
    negative_only_model = fit_toxicity(docs_df, labels(spark, [(0, 0), (1, 0), (2, 0)]))
    assert scores(negative_only_model, docs_df) == pytest.approx([0.125] * 3)


def test_held_out_precision_and_recall_on_supplied_documents(spark):
    folder = data_folder("sf0.1")
    scores_pdf = queries.toxicity_scores(spark, folder).toPandas()
    assert scores_pdf.doc_id.is_unique and scores_pdf.score.between(0, 1).all()
    labels_pdf = spark.read.parquet(f"{folder}/labels.parquet").toPandas()
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(labels_pdf)
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() > 0.9
    assert held_out_pdf[held_out_pdf.predicted == 1].toxic.mean() > 0.95
