"""Toxicity scoring with non-negative positive-unlabelled (nnPU) learning (Kiryo et al. 2017).

Moderation confirms toxic documents but rarely labels clean ones, so the classifier is trained on
confirmed positives and unlabelled texts. The negative-class risk is estimated as the loss on the
unlabelled texts minus the contribution of their toxic fraction, the class prior. That estimate
goes negative when the model overfits, in which case training takes a gradient ascent step on it.

The model is a logistic regression over the words and word prefixes overrepresented in toxic
examples. Spark draws a bounded sample, selects those terms and counts them; NumPy fits the weights;
and the fitted model scores full texts as a column expression, without a Python UDF or a shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_min,
    array_position,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    exp,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    lit,
    log,
    lower,
    regexp_extract_all,
    rpad,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.llm.expressions import (
    bind,
    collection_literal,
    null_as_empty,
    shingle_hashes,
    uniform_draw,
)
from tallyhouse.scratch import materialize

# Prefix lengths used as stems, so that a word's inflections and compounds share features.
STEM_LENGTHS = (3, 5, 7)

# Term counts are divided by 1 + word count / this, so length alone does not make a text toxic.
LENGTH_NORM_WORDS = 200

# Minimum G statistic (p = 0.001) for a term to be selected as a feature.
MIN_G_STATISTIC = 10.83
MAX_TERMS = 2_000

# Each weight's ridge penalty is PENALTY / min(its term's G statistic, STRONG_G_STATISTIC).
PENALTY = 1e-4
STRONG_G_STATISTIC = 60.0

TRAINING_STEPS = 400
LEARNING_RATE = 0.3


def _extract_words(text: Column | str) -> Column:
    return regexp_extract_all(lower(null_as_empty(text)), lit(r"[\p{L}\p{M}]+"), 0)


def _extract_terms(words: Column) -> Column:
    """Return each word with a ``.`` end marker, plus its padded prefix for each stem length."""

    def extract_stems(length: int) -> Column:
        return transform(words, lambda word: rpad(word, length, "-"))

    full_words = transform(words, lambda word: concat(word, lit(".")))
    return concat(full_words, *map(extract_stems, STEM_LENGTHS))


def _match_terms(words: Column, terms: Collection[str]) -> Column:
    """Return every occurrence of the given terms."""
    return F.filter(_extract_terms(words), lambda term: term.isin(list(terms)))


def _length_norm(words: Column | str) -> Column:
    return 1 + size(words) / LENGTH_NORM_WORDS


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression term weights and bias (the log odds when no term matches)."""

    weights: Mapping[str, float]
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts score lowest."""
        weights = collection_literal(dict(self.weights), "map<string,double>")

        def compute_logit(words: Column) -> Column:
            matches = _match_terms(words, self.weights)
            total = aggregate(matches, lit(0.0), lambda acc, term: acc + weights[term])
            return self.bias + total / _length_norm(words)

        return 1 / (1 + exp(-bind(_extract_words(text), compute_logit)))

    def to_json(self) -> str:
        """Serialize the model to JSON for storage or inspection."""
        return json.dumps(asdict(self), ensure_ascii=False)

    @classmethod
    def from_json(cls, text: str) -> ToxicityModel:
        """Deserialize a model written by ``to_json``."""
        return cls(**json.loads(text))


def _sample_ids(df: DataFrame, role: str, limit: int, seed: int) -> DataFrame:
    """Sample at most ``limit`` ids by hash. Prefiltering keeps the final sort small."""
    sample_key = uniform_draw("doc_id", seed)
    candidates = df.filter(sample_key < 2 * limit / max(df.count(), 1))
    return (
        candidates.orderBy(sample_key)
        .limit(limit)
        .select("doc_id", lit(role).alias("role"))
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int
) -> DataFrame:
    """Sample training texts, flagged as ``confirmed`` (toxic), ``unlabelled`` and ``rated``.

    Unlabelled examples are sampled from all documents, labelled or not, and rated examples from
    those with any label. Near-duplicates count once, so a repeated text cannot bias the model.
    """
    ids = docs.select("doc_id").dropna()
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int") == 1).alias("toxic")
    )
    doc_labels = materialize(doc_labels.dropna().join(ids, "doc_id", "left_semi"))
    pools = {
        "confirmed": doc_labels.filter("toxic"),
        "unlabelled": ids,
        "rated": doc_labels,
    }
    confirmed, unlabelled, rated = (
        _sample_ids(pools[role], role, limit, seed) for role in pools
    )
    role_flags = (bool_or(col("role") == role).alias(role) for role in pools)
    sampled_ids = (
        confirmed.union(unlabelled).union(rated).groupBy("doc_id").agg(*role_flags)
    )
    sampled_ids = materialize(
        sampled_ids.join(doc_labels, "doc_id", "left").fillna({"toxic": False})
    )

    sampled_docs = docs.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id")
    minhash = array_min(shingle_hashes(_extract_words("text"), 5)).alias("sketch")
    merged_flags = (bool_or(role).alias(role) for role in pools)
    return materialize(
        sampled_docs.groupBy(minhash, "toxic").agg(
            F.min("text").alias("text"), *merged_flags
        )
    )


def _select_toxic_terms(examples: DataFrame, prior: float) -> dict[str, float]:
    """Return the terms strongly overrepresented in toxic texts, mapped to their G statistic."""
    train_df = examples.filter(col("confirmed") | col("unlabelled"))
    class_counts = [
        count_if("confirmed").alias("toxic"),
        count_if(~col("confirmed")).alias("other"),
    ]
    num_toxic, num_other = train_df.agg(*class_counts).first()
    if not (num_toxic and num_other):
        return {}
    term = explode(array_distinct(bind(_extract_words("text"), _extract_terms))).alias(
        "term"
    )
    doc_freqs = train_df.select("confirmed", term).groupBy("term").agg(*class_counts)

    def log_likelihood_ratio(count_col: str, class_size: int) -> Column:
        expected = (col("toxic") + col("other")) * (
            class_size / (num_toxic + num_other)
        )
        return col(count_col) * log(greatest(count_col, lit(1)) / expected)

    g_statistic = 2 * (
        log_likelihood_ratio("toxic", num_toxic)
        + log_likelihood_ratio("other", num_other)
    )
    # Even a term exclusive to toxic texts is only 1 / prior times as frequent there as overall.
    is_enriched = (
        col("toxic") / num_toxic * math.sqrt(prior) >= col("other") / num_other
    )
    candidates = doc_freqs.filter(
        (col("toxic") > 1) & is_enriched & (g_statistic >= MIN_G_STATISTIC)
    )
    ranked_terms = candidates.select("term", g_statistic.alias("g")).orderBy(
        desc("g"), "term"
    )
    return dict(ranked_terms.limit(MAX_TERMS).collect())


@dataclass(frozen=True)
class SparseMatrix:
    """Sparse examples-by-features matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray


def fit_weights(
    features: SparseMatrix,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    penalties: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk under the logistic loss with Adam; return weights and bias.

    Weights are clipped at zero, so that adding a benign word cannot cancel out a toxic one.
    """
    pos_weight = prior * positive / positive.sum()
    unlabelled_weight = unlabelled / unlabelled.sum()
    neg_weight = unlabelled_weight - pos_weight
    params = np.append(np.zeros(len(penalties)), math.log(prior / (1 - prior)))
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(1, TRAINING_STEPS + 1):
        weighted = features.value * params[features.column]
        logits = np.bincount(features.row, weighted, len(positive)) + params[-1]
        probs = 0.5 + 0.5 * np.tanh(logits / 2)
        if neg_weight @ np.logaddexp(0, logits) >= 0:
            logit_grad = pos_weight * (probs - 1) + neg_weight * probs
        else:
            logit_grad = -neg_weight * probs
        weight_grad = np.bincount(
            features.column, features.value * logit_grad[features.row], len(penalties)
        )
        gradient = np.append(weight_grad + penalties * params[:-1], logit_grad.sum())
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        params -= LEARNING_RATE * (1 - step / TRAINING_STEPS) * direction
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_examples: int = 20_000,
    seed: int = 42,
) -> ToxicityModel:
    """Fit a model on document ``text``, using ``labels`` rows with ``toxic`` = 1 as positives.

    No document is treated as a known negative. Null labels, rows with a null ``doc_id`` and other
    columns are ignored, and an id is positive if any of its labels is toxic. If no terms are
    selected, as with empty inputs, every text scores the prior, capped at 0.5.

    Args:
        prior: Fraction of the corpus that is toxic. By default it is estimated from the labelled
            documents, which must then be representative; set it if only toxic ones are labelled.
        max_examples: Maximum sample size, applied separately to the confirmed and unlabelled
            training documents and to the labelled documents used to estimate the prior.
    """
    examples = _sample_examples(docs, labels, max_examples, seed)
    if prior is None:
        num_toxic, num_rated = (
            examples.filter("rated").agg(count_if("toxic"), count("*")).first()
        )
        prior = (num_toxic + 0.5) / (num_rated + 1)
    elif not 0 < prior < 1:
        raise ValueError("The prior must lie strictly between 0 and 1.")
    term_scores = _select_toxic_terms(examples, prior)
    if not term_scores:
        return ToxicityModel({}, min(math.log(prior / (1 - prior)), 0.0))

    train_df = examples.filter(col("confirmed") | col("unlabelled"))
    example_cols = ["sketch", "toxic", "confirmed", "unlabelled"]
    matched_term = explode_outer(_match_terms(col("words"), term_scores)).alias("term")
    term_index = (
        array_position(
            collection_literal(list(term_scores), "array<string>"), col("term")
        )
        - 1
    )
    entry = when(
        isnotnull("term"), struct(term_index.cast("int").alias("column"), "value")
    )
    table = (
        train_df.withColumn("words", _extract_words("text"))
        .withColumn("dilution", _length_norm("words"))
        .select(*example_cols, "dilution", matched_term)
        .groupBy(*example_cols, "term")
        .agg((count("*") / F.max("dilution")).cast("float").alias("value"))
        .groupBy(*example_cols)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .toArrow()
        .sort_by([("sketch", "ascending"), ("toxic", "ascending")])
    )
    columns, values = (
        field.to_numpy() for field in pc.list_flatten(table["entries"]).flatten()
    )
    weights, bias = fit_weights(
        SparseMatrix(
            pc.list_parent_indices(table["entries"]).to_numpy(), columns, values
        ),
        table["confirmed"].to_numpy(),
        table["unlabelled"].to_numpy(),
        prior,
        PENALTY / np.minimum(list(term_scores.values()), STRONG_G_STATISTIC),
    )
    return ToxicityModel(
        {term: w for term, w in zip(term_scores, weights.tolist()) if w > 0}, bias
    )
