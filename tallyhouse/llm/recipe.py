"""Settings and steps shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from tallyhouse.llm import pieces
from tallyhouse.llm.mixing import Margin, Mixture, keyword_topic, token_count
from tallyhouse.llm.piece_model import PieceModel
from tallyhouse.llm.toxicity import fit_toxicity
from tallyhouse.sources import files

TOXICITY_THRESHOLD = 0.7

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

PIECE_MODEL = "piece_bpe_32k.model"

# Fraction of the corpus's tokens to sample into the mixture.
MIXTURE_BUDGET = 0.5

# Documents have no topic column, so each is assigned the first topic with a keyword match.
TOPIC_KEYWORDS = {
    "legal": ("license", "copyright", "rights reserved"),
    "technical": ("http", "password", "token", "api_key"),
    "correspondence": ("@",),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether a row's ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def is_toxicity_holdout() -> Column:
    """Check whether a document is in the one-third holdout used to evaluate the toxicity model."""
    return in_fold(3, 1)


def toxicity_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit a toxicity model on the training split and return a column that scores ``text``."""
    is_train = ~is_toxicity_holdout()
    return fit_toxicity(docs.filter(is_train), labels.filter(is_train)).score("text")


def fit_mixture(docs: DataFrame) -> Mixture:
    """Fit a 50% English mixture that downweights large sources, languages and topics.

    No document is sampled more than once.
    """
    margins = {
        "source": Margin("source", exponent=0.5),
        "language": Margin("lang", {"en": 0.5}, exponent=0.5),
        "topic": Margin(keyword_topic("text", TOPIC_KEYWORDS, "general"), exponent=0.9),
    }
    return Mixture.fit(docs, margins, token_count("text"), MIXTURE_BUDGET)


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ``ids``, token count and digests of the ids and decoded text.

    The model is read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment
    variable.
    """
    model = PieceModel.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
    return pieces.round_trip(docs, model).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )
