"""Pipeline that filters, deduplicates, samples and tokenizes raw documents for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
directory ``sf_dir`` contains ``documents.parquet`` and the toxicity labels in ``labels.parquet``.

Every stage processes texts without truncation and returns empty output for empty input. All but
the last pass every column through unchanged, regardless of its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import recipe, simhash
from tallyhouse.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold, including null and empty texts.

    Documents scoring exactly the threshold are dropped. The score depends only on the text, so
    duplicate rows are kept or dropped together, and nulls in other columns have no effect.
    """
    labels = recipe.read_table(spark, sf_dir, "labels")
    return docs.filter(recipe.toxicity_score(docs, labels) < recipe.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates.

    Null, empty and blank texts form one group. Ties on id are broken deterministically. Rows with
    a null id are dropped.
    """
    return simhash.drop_near_duplicates(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to match the target mixture weights.

    A null source or language is its own category, and a null or empty text counts as one token.
    Rows with equal ids, or null ids, share the same random draw.
    """
    return recipe.fit_mixture(docs).sample(docs, marked=False)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, and decode them as a round-trip check.

    Each input row yields one output row with its ``doc_id``, including duplicates and null ids. A
    null or empty text has no token ids. Other input columns are dropped.
    """
    return recipe.tokenize_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
