"""Read directories of semicolon-delimited files whose column layout varies by file.

Spark's CSV source applies one file's header to every file. This module instead collects the
headers into a separate DataFrame, reads the data rows by position, and joins on file path to map
positions to columns. Files remain splittable, so large files are still read in parallel.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_position,
    col,
    concat,
    count,
    count_if,
    get,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substring,
    substring_index,
    transform,
    trim,
    url_decode,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import JOBSEEKER_HEADERS, TEXT, fields
from tallyhouse.scratch import materialize, write_report
from tallyhouse.sources import files
from tallyhouse.sources.delimited import (
    CSV_OPTIONS,
    SEPARATOR,
    HIDDEN_FILE_COPY_PREFIX,
    ensure_visible_paths,
)

log = logging.getLogger(__name__)

MISSING_MARKERS = ("", "NA")
INFERRED_TYPES = ("empty", "integer", "decimal", "text")
SKIPPED_FILES = StructType(
    fields(TEXT, "file_name") + fields(ArrayType(TEXT), "missing_headers")
)

# Spark's CSV source treats a line as blank if no character matches this pattern.
NON_BLANK_PATTERN = r"[^\x00-\x20]"

_PATH = "_metadata.file_path"
_FIELD_PATTERN = rf'("(?:[^"]++|"")*+"|[^{SEPARATOR}]*){SEPARATOR}'


def split_fields(line: Column | str) -> Column:
    """Split a line into an array of fields. Quoted fields may contain delimiters and quotes."""
    tokens = regexp_extract_all(concat(line, lit(SEPARATOR)), lit(_FIELD_PATTERN))

    def unquote(token: Column) -> Column:
        unescaped = replace(substring(token, 2, length(token) - 2), lit('""'), lit('"'))
        return when(token.like('"%"'), unescaped).otherwise(token)

    return transform(tokens, unquote)


def file_name(path: Column | str) -> Column:
    """Extract the original file name from the percent-encoded path reported by Spark."""
    name = url_decode(replace(substring_index(path, "/", -1), lit("+"), lit("%2B")))
    return regexp_replace(name, f"^{HIDDEN_FILE_COPY_PREFIX}", "")


def _extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return the ``path`` and parsed header (first non-blank line) of each file in a text scan."""
    indexed_df = lines_df.filter(col("value").rlike(NON_BLANK_PATTERN)).select(
        col(_PATH).alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        "value",
    )
    # Spark also applies this rank limit before the shuffle, so only one line per block is shuffled.
    row_number = F.row_number().over(
        Window.partitionBy("path").orderBy("block", "serial")
    )
    first_lines_df = indexed_df.withColumn("number", row_number).filter(
        col("number") == 1
    )
    return first_lines_df.select("path", split_fields("value").alias("header"))


class CsvArchive:
    """Reader for CSV files with inconsistent layouts that resolves columns by header per file.

    Byte-order marks, blank lines and extra fields are ignored. CRLF line endings are supported.

    Args:
        source: A directory or a list of file paths.
        headers: Mapping from output column name to source header.
        report_path: Output path for the skipped-files report. Defaults to a scratch directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | Sequence[str],
        headers: Mapping[str, str] = JOBSEEKER_HEADERS,
        report_path: str | None = None,
    ):
        self._spark, self._columns = spark, list(headers)
        if isinstance(source, str):
            self._paths = [
                source,
                *ensure_visible_paths(spark, files.list_hidden_files(spark, source)),
            ]
        else:
            self._paths = ensure_visible_paths(spark, source)
        required_headers = lit(list(headers.values()))
        self._layouts = materialize(
            _extract_headers(spark.read.text(self._paths)).select(
                "path",
                file_name("path").alias("file_name"),
                transform(
                    required_headers, lambda name: array_position("header", name)
                ).alias("places"),
                array_except(required_headers, "header").alias("missing_headers"),
            )
        )
        self._usable = size("missing_headers") == 0
        max_position, self.skipped_count = self._layouts.agg(
            F.max(array_max("places")), count_if(~self._usable)
        ).first()
        self._width = max_position or 1
        if self.skipped_count:
            path = write_report(self.skipped_files(), "skipped_files", report_path)
            log.warning(
                "%d files lack headers; all are listed in %s", self.skipped_count, path
            )

    def skipped_files(self) -> DataFrame:
        """Return the skipped files and their ``missing_headers``."""
        return self._layouts.filter(~self._usable).select(*SKIPPED_FILES.names)

    def rows(self) -> DataFrame:
        """Return ``file_name`` and the requested columns as untrimmed strings for each data line.

        Empty fields, ``NA`` and fields missing from a short line are null.
        """
        positional_schema = StructType(
            fields(TEXT, *(f"_{i}" for i in range(self._width)))
        )
        lines_df = self._spark.read.options(**CSV_OPTIONS).csv(
            self._paths, positional_schema
        )
        cleaned_cols = (
            when(~col(c).isin(*MISSING_MARKERS), col(c))
            for c in positional_schema.names
        )
        lines_df = lines_df.select(
            col(_PATH).alias("path"), array(*cleaned_cols).alias("fields")
        )
        select_exprs = (
            f"element_at(fields, int(places[{index}])) AS `{name}`"
            for index, name in enumerate(self._columns)
        )
        joined_df = lookup(
            lines_df, self._layouts.filter(self._usable), ["path"], "inner"
        )
        return joined_df.selectExpr("file_name", *select_exprs)


def infer_types(df: DataFrame, group_col: str = "file_name") -> DataFrame:
    """Report the type that schema inference would assign to each string column, per file.

    This shows where codes would lose their leading zeros and where counts would remain strings.
    """
    columns = [name for name in df.columns if name != group_col]
    value = trim("value")
    type_rank = (
        when(value.isNull(), INFERRED_TYPES.index("empty"))
        .when(value.rlike(INTEGER_PATTERN), INFERRED_TYPES.index("integer"))
        .when(value.rlike(DECIMAL_PATTERN), INFERRED_TYPES.index("decimal"))
        .otherwise(INFERRED_TYPES.index("text"))
    )
    unpivoted_df = df.unpivot(group_col, columns, "column_name", "value")
    return unpivoted_df.groupBy(group_col, "column_name").agg(
        get(lit(list(INFERRED_TYPES)), F.max(type_rank)).alias("inferred_type"),
        count("*").alias("row_count"),
        count_if(isnull("value")).alias("null_count"),
    )
