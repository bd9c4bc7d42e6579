"""Profile and audit source files before loading them."""

from __future__ import annotations

import io
import json
import posixpath
import re
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, struct, to_json
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.operators.columns import available, literal_name
from tallyhouse.operators.merging import union_all
from tallyhouse.session import run_concurrently, create_small_dataframe
from tallyhouse.sources import files
from tallyhouse.sources.archive import NON_BLANK_PATTERN, split_fields
from tallyhouse.sources.delivery import table_name

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Columns to include in the sample rows of each voting source.
TURNOUT_SAMPLE_COLUMNS = (
    "id_election",
    "id_brut_miom",
    "code_departement",
    "code_commune",
    "code_bv",
    "inscrits",
    "votants",
    "abstentions",
)
VOTES_SAMPLE_COLUMNS = (
    "id_election",
    "id_brut_miom",
    "code_departement",
    "code_bv",
    "nom",
    "prenom",
    "nuance",
    "voix",
)

_AUDIT_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "status": pa.string(),
        "columns": pa.list_(pa.string()),
        "header": pa.string(),
        "first_row": pa.string(),
    }
)


def _as_json(columns: Sequence[str]) -> Column:
    return to_json(struct(*map(literal_name, columns)), {"ignoreNullFields": "false"})


def preview(df: DataFrame, columns: Sequence[str], limit: int = 5) -> list[str]:
    """Return up to ``limit`` rows as JSON strings, using whichever requested columns exist."""
    return [
        row_json
        for (row_json,) in df.select(_as_json(available(df, columns))).take(limit)
    ]


def first_elections(df: DataFrame, limit: int = 30) -> list[str]:
    """Return the first ``limit`` distinct election IDs in ascending order."""
    if "id_election" not in df.columns:
        return []
    ids_df = df.select("id_election").dropna().distinct()
    return [election_id for (election_id,) in ids_df.orderBy("id_election").take(limit)]


def profile_source(
    spark: SparkSession, path: str, sample_columns: Sequence[str]
) -> DataFrame:
    """Return a one-row profile of a Parquet source: row count, columns, elections and a sample."""
    df = spark.read.parquet(path)
    row_count, election_ids, sample_rows = run_concurrently(
        spark,
        df.count,
        lambda: first_elections(df),
        lambda: preview(df, sample_columns),
    )
    return create_small_dataframe(
        spark,
        [(table_name(path), row_count, df.columns, election_ids, sample_rows)],
        "source string, row_count bigint, column_names array<string>, "
        "first_elections array<string>, sample_rows array<string>",
    )


def inspect_voting_sources(
    spark: SparkSession, turnout_path: str, votes_path: str
) -> DataFrame:
    """Profile the turnout source and the vote source."""
    profiles = run_concurrently(
        spark,
        lambda: profile_source(spark, turnout_path, TURNOUT_SAMPLE_COLUMNS),
        lambda: profile_source(spark, votes_path, VOTES_SAMPLE_COLUMNS),
    )
    return union_all(profiles)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI (not percent-encoded) to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([^:]+):(?://([^/]*))?(.*)", uri
    ).groups("")
    if scheme == "file":
        return LocalFileSystem(), path
    system, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return system, root.rstrip("/") + path


def _iter_data_files(system: FileSystem, path: str) -> Iterator[str]:
    """Yield ``path`` if it is a file, otherwise the files Spark would read under it, sorted."""
    if system.get_file_info(path).is_file:
        yield path
        return
    for entry in sorted(
        system.get_file_info(FileSelector(path)), key=lambda entry: entry.path
    ):
        if not entry.base_name.startswith(("_", ".")):
            yield from _iter_data_files(system, entry.path)


def _preview_parquet(system: FileSystem, path: str) -> dict | None:
    with pq.ParquetFile(
        path, filesystem=system, buffer_size=2**20, pre_buffer=False
    ) as reader:
        for batch in reader.iter_batches(batch_size=1):
            row_json = json.dumps(
                batch.to_pylist()[0], separators=",:", ensure_ascii=False, default=str
            )
            return {"columns": batch.column_names, "first_row": row_json}
    return None


def _preview_text(system: FileSystem, path: str) -> dict | None:
    with io.TextIOWrapper(
        system.open_input_stream(path), "utf-8-sig", "replace"
    ) as lines:
        non_blank_lines = (
            line.removesuffix("\n")
            for line in lines
            if re.search(NON_BLANK_PATTERN, line)
        )
        file_preview = dict(zip(("header", "first_row"), non_blank_lines))
    return file_preview if "first_row" in file_preview else None


def _probe_path(uri: str) -> dict:
    read_preview = (
        _preview_parquet if uri.lower().endswith(".parquet") else _preview_text
    )
    system, path = _resolve_filesystem(uri)
    try:
        if system.get_file_info(path).type == FileType.NotFound:
            return {"status": "missing"}
        for file_path in _iter_data_files(system, path):
            if file_preview := read_preview(system, file_path):
                return {"status": "readable", **file_preview}
    except (OSError, ValueError, OverflowError, pa.ArrowException):
        pass
    return {"status": "unreadable"}


def _probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        uris = (uri.rstrip("/") for uri in batch[0].to_pylist())
        results = [
            {"file_name": posixpath.basename(uri), **_probe_path(uri)} for uri in uris
        ]
        yield pa.RecordBatch.from_pylist(results, _AUDIT_SCHEMA)


def audit_files(spark: SparkSession, paths: Sequence[str] | DataFrame) -> DataFrame:
    """Classify each file or directory as ``missing``, ``unreadable`` or ``readable``.

    ``paths`` is a list or a single-column DataFrame. Parquet is detected by extension; anything
    else is read as semicolon-delimited text. Sources that are corrupt or have no data rows are
    marked unreadable without failing the audit. Readable sources report their columns and first row.

    Executors open the files through Arrow file systems and read only the start of each file.
    """
    if not isinstance(paths, DataFrame):
        paths = create_small_dataframe(spark, zip(paths), "path string")
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    uris_df = (
        paths.toDF("path")
        .dropna()
        .select(files.qualify_path(spark, col("path")).alias("uri"))
    )
    audit_df = uris_df.repartition(num_partitions, "uri").mapInArrow(
        _probe_batches, from_arrow_schema(_AUDIT_SCHEMA)
    )
    column_names = coalesce("columns", split_fields("header"))
    column_count = array_size(column_names).alias("column_count")
    return audit_df.select(
        "file_name",
        "status",
        column_count,
        column_names.alias("column_names"),
        "first_row",
    )
