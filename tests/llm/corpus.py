"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.session import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS",
    " É é İ ß 😀 \0 x\n",
    "a " * 500,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row n h key node fingerprint component_id score draw tokens factor by_source sentences rules "
    "variant rare word words hash host salt shares toxic role sketch id vector length block ids"
).split()


def generate_text(num_words: int, seed: int, vocabulary: int = 2_000) -> str:
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    ranks = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(map(str, ranks)).translate(
        str.maketrans("0123456789", "aeioulmnrt")
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_documents_with_ids(spark, enumerate(texts))


def create_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return create_small_dataframe(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def uses_python_udf(df: DataFrame, capsys) -> bool:
    """Return whether the physical plan contains a Python, pandas or Arrow UDF."""
    df.explain()
    return bool(re.search("Python|Pandas|InArrow", capsys.readouterr().out))
