"""Read well-formed semicolon-delimited files with Spark's CSV source.

For directories where the column layout varies by file, see ``tallyhouse.sources.archive``.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.operators.columns import SchemaMismatch, literal_name
from tallyhouse.scratch import scratch_path
from tallyhouse.sources import files

SEPARATOR = ";"

# Quotes inside a quoted field are escaped by doubling. Leading and trailing whitespace is kept.
CSV_OPTIONS = {
    "header": True,
    "sep": SEPARATOR,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark ignores files starting with ``_`` or ``.``, so they are read from copies with this prefix.
HIDDEN_FILE_COPY_PREFIX = "tallyhouse-copy-of-"


def ensure_visible_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return glob-escaped paths that Spark can read, copying hidden files to scratch storage."""
    paths = list(paths)
    for index, path in enumerate(paths):
        if (name := posixpath.basename(path)).startswith(("_", ".")):
            paths[index] = scratch_path(spark, HIDDEN_FILE_COPY_PREFIX + name)
            files.copy(spark, path, paths[index])
    return list(map(files.literal, paths))


def _include_hidden_files(spark: SparkSession, path: str) -> list[str]:
    return [
        path,
        *ensure_visible_paths(spark, files.list_hidden_files(spark, path, "*.csv")),
    ]


def _csv_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return spark.read.options(
        **CSV_OPTIONS,
        multiLine=multiline,
        # Fail on files with a different column order instead of matching columns by position.
        enforceSchema=False,
        # A non-empty null marker distinguishes a quoted empty string from a missing value.
        nullValue="\0",
    )


def read_by_header(
    spark: SparkSession, path: str, headers: Mapping[str, str], multiline: bool = False
) -> DataFrame:
    """Read string columns by header name, regardless of their position in the file.

    Args:
        headers: Mapping from output column name to source header.
        multiline: Allow line breaks in quoted fields. Such files are not splittable, so a
            large source must be supplied as multiple files.
    """
    df = _csv_reader(spark, multiline).csv(_include_hidden_files(spark, path))
    if missing := [header for header in headers.values() if header not in df.columns]:
        raise SchemaMismatch(f"{path} lacks the headers: {', '.join(missing)}")
    return df.select(
        *(literal_name(header).alias(name) for name, header in headers.items())
    )


def read_with_inferred_schema(
    spark: SparkSession,
    path: str,
    string_columns: Sequence[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Read all columns under their header names, inferring types from the full dataset.

    ``string_columns`` are kept as strings to preserve codes such as ``01004`` or ``2E001``.
    """
    paths = _include_hidden_files(spark, path)
    inferred_schema = _csv_reader(spark, multiline).csv(paths, inferSchema=True).schema
    schema = StructType(
        [
            (
                StructField(field.name, StringType())
                if field.name in string_columns
                else field
            )
            for field in inferred_schema
        ]
    )
    return _csv_reader(spark, multiline).csv(paths, schema=schema)
