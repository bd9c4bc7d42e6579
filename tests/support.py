"""Helpers for building small inputs and for comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.plans import catalog
from tallyhouse.session import build_session
from tallyhouse.sources.delivery import SOURCE_SCHEMAS, Delivery

TOLERANCE = 1e-9


def start_session() -> SparkSession:
    """Start a local Spark session tuned for many small jobs."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_folder(scale_factor: str) -> str:
    """Return the test data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def turnout(election="2022_legi_t1", station="69001_0001", **values) -> dict:
    """Build a raw turnout row. The municipality code defaults to the station ID prefix."""
    location = {"code_departement": "69", "code_commune": station and station[:5]}
    return {"id_election": election, "id_brut_miom": station, **location, **values}


def make_vote(
    name, votes, election="2022_legi_t1", station="69001_0001", **values
) -> dict:
    """Build a raw vote row."""
    keys = {"id_election": election, "id_brut_miom": station, "code_departement": "69"}
    return {**keys, "nom": name, "voix": votes, **values}


def crime(
    year=2021, place="69001", offence="Cambriolages de logement", **values
) -> dict:
    """Build a raw crime row."""
    return {"codgeo_2025": place, "annee": year, "indicateur": offence, **values}


def jobseekers(count, period="2021-T4", place="69001", **values) -> dict:
    """Build a raw job-seeker row for the series used in the analysis."""
    series = {
        "type_donnees": "Brutes",
        "categorie": "ABC",
        "sexe": "Total",
        "tranche_age": "Total",
    }
    keys = {"periode": period, "code_commune": place, "code_departement": "69"}
    return {**keys, **series, "nombre_demandeurs": count, **values}


def write_source(path: Path | str, source: str, rows: Iterable[Mapping]) -> None:
    """Write raw rows to a single Parquet file, filling missing columns with nulls."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SOURCE_SCHEMAS[source])), path
    )


def write_delivery(
    folder: Path, number: int = 1, **sources: Iterable[Mapping]
) -> Delivery:
    """Write the initial delivery or an update. Omitted sources are written as empty tables."""
    delivery = Delivery.in_folder(
        str(folder), "raw" if number == 1 else "update", number
    )
    for name in SOURCE_SCHEMAS:
        write_source(delivery.path(name), name, sources.get(name, []))
    return delivery


def _sort_key(row: Sequence) -> tuple:
    return (
        [repr(value) for value in row if not isinstance(value, float)],
        [round(value, 6) for value in row if isinstance(value, float)],
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted ascending with nulls last, optionally selecting columns."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            is_match = (
                math.isclose(a, b, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
                if both_floats
                else a == b
            )
            assert is_match, f"{a!r} instead of {b!r} in {tuple(actual_row)}"


def run_sql(folder: str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB, with each Parquet file in ``folder`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(statement)


def assert_matches_sql(
    result: DataFrame | pa.Table, folder: str, statement: str
) -> None:
    """Assert that a result matches a DuckDB query's column names, column order and rows."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(folder, statement)
    assert actual.column_names == expected.columns
    assert_same_rows(zip(*actual.to_pydict().values()), expected.fetchall())


@contextmanager
def running(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> Iterator[dict[str, Future]]:
    """Run catalog queries in a thread pool and yield futures of Arrow tables, keyed by name."""

    def run_query(name: str) -> pa.Table:
        return catalog.queries()[name](spark, folder).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in names}
        pool.shutdown(cancel_futures=True)
