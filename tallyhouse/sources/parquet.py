"""Read Parquet sources with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.operators.columns import conform_to_schema


def read_with_schema(
    spark: SparkSession, path: str, schema: StructType, convert_types: bool = False
) -> DataFrame:
    """Read the schema's columns by name, filling missing columns with nulls.

    The read fails if a column is stored with an incompatible type. Set ``convert_types`` to cast
    columns that other tools wrote differently, such as counts as doubles or codes as integers.
    """
    if not convert_types:
        return spark.read.schema(schema).parquet(path)
    raw_df = spark.read.parquet(path)
    selected_cols = [
        (
            finite_or_null(col(name)) if dtype in ("float", "double") else col(name)
        ).alias(name.lower())
        for name, dtype in raw_df.dtypes
        if name.lower() in schema.names
    ]
    return conform_to_schema(raw_df.select(*selected_cols), schema)
