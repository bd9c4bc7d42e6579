"""Predefined corpus queries, each applying one operator to a full table with standard settings.

Each takes ``(spark, data_dir)``, where ``data_dir`` contains the tables as ``NAME.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, lower, lpad

from tallyhouse.llm import extraction, licenses, recipe, simhash
from tallyhouse.llm.language_model import LanguageModel
from tallyhouse.llm.neighbours import VantageIndex
from tallyhouse.llm.recipe import read_table
from tallyhouse.llm.sharding import ShardTable

SHARDS = 256
SHARD_SLOTS = 65_537

NEIGHBOURS = 20
QUERY_EVERY = 20
PRUNING_FACTOR = 1.2


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, without site boilerplate, and add its length."""
    texts = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, their strictest terms and the evidence."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    return recipe.tokenize_documents(read_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents balanced by source, language and topic, and include their sampling rate."""
    docs = read_table(spark, data_dir, "documents")
    return recipe.fit_mixture(docs).sample(docs)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_EVERY == 0)
    return VantageIndex.build(embeddings).search(queries, NEIGHBOURS, PRUNING_FACTOR)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a lookup table slot and the corresponding shard."""
    table = ShardTable.fill(range(SHARDS), SHARD_SLOTS)
    return table.assign(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicates(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = recipe.is_toxicity_holdout().alias("held_out")
    scored = docs.select(
        "doc_id", held_out, recipe.toxicity_score(docs, labels).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = recipe.in_fold(10, 0)
    model = LanguageModel.fit(docs.filter(~held_out))
    train_tokens = lit(model.vocabulary.numberer.unigrams.total).cast("long")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens.alias("train_tokens"),
        "base_score",
        "score",
    )
