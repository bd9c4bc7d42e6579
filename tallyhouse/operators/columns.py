"""Helpers for selecting, validating and reshaping columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """Raised when a required column is missing or a column is not in the target schema."""


def literal_name(name: str) -> Column:
    """Return an escaped reference to a column whose name may contain dots, spaces or quotes."""
    return col("`" + name.replace("`", "``") + "`")


def available(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the requested columns that exist in ``df``, in the requested order."""
    existing = set(df.columns)
    return [name for name in columns if name in existing]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast to a schema by column name. Fill missing columns with null and reject unknown ones."""
    source_types = {field.name: field.dataType for field in df.schema}
    if unknown := [name for name in source_types if name not in schema.names]:
        raise SchemaMismatch(f"Unknown columns: {', '.join(unknown)}")

    def conform_column(field):
        if source_types.get(field.name) == field.dataType:
            return field.name
        value = col(field.name) if field.name in source_types else lit(None)
        return value.cast(field.dataType).alias(field.name)

    return df.select(*map(conform_column, schema))


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    name: str,
    value_name: str,
) -> DataFrame:
    """Unpivot numeric columns into rows of column name and value, with values cast to double."""
    structs = (
        struct(lit(column).alias(name), col(column).cast("double").alias(value_name))
        for column in columns
    )
    return df.select(*id_columns, inline(array(*structs)))
