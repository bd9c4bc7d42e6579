"""Tests for readers and writers. All test data is synthetic, and some is deliberately malformed."""

import math
import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse import schemas
from tallyhouse.operators.columns import SchemaMismatch
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources import archive, audit, delimited, files, parquet
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    turnout,
    make_vote,
    write_delivery,
)

HEADERS = {"code": "Code commune", "age": "Tranche d'âge"}
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"


def write_text_files(folder: Path, contents: dict[str, str]) -> list[str]:
    for name, text in contents.items():
        (folder / name).write_bytes(text.encode())
    return [str(folder / name) for name in contents]


def test_read_with_schema_matches_column_names_case_insensitively(spark, tmp_path):
    path = str(tmp_path / "crime.parquet")
    pq.write_table(
        pa.table({"extra": [1], "indicateur": ["x"], "CODGEO_2025": ["01004"]}), path
    )
    df = parquet.read_with_schema(spark, path, schemas.CRIME)
    assert df.schema == schemas.CRIME
    assert collect_sorted_rows(df, "codgeo_2025", "indicateur", "nombre") == [
        ("01004", "x", None)
    ]


def test_read_with_schema_casts_mismatched_types_when_requested(spark, tmp_path):
    path = str(tmp_path / "crime.parquet")
    pq.write_table(
        pa.table({"CODGEO_2025": [69001, 69002], "nombre": [3.0, math.nan]}), path
    )
    df = parquet.read_with_schema(spark, path, schemas.CRIME, convert_types=True)
    assert collect_sorted_rows(df, "codgeo_2025", "nombre") == [
        ("69001", 3),
        ("69002", None),
    ]


def test_delimited_reader_selects_columns_by_header(spark, tmp_path):
    text = "Tranche d'âge;x.y;Code commune\n" + '"a;""b""";1; 01\n;2;NA\n"";3;03\n'
    (path,) = write_text_files(tmp_path, {"a.csv": text})
    df = delimited.read_by_header(spark, path, HEADERS)
    assert collect_sorted_rows(df) == [(" 01", 'a;"b"'), ("03", ""), ("NA", None)]
    with pytest.raises(SchemaMismatch, match="Date"):
        delimited.read_by_header(spark, path, {"period": "Date"})


def test_delimited_readers_include_hidden_files(spark, tmp_path):
    write_text_files(
        tmp_path, {"2011.csv": "n\n1", "_2012.csv": "n\n2", "_notes": "no table"}
    )
    assert collect_sorted_rows(
        delimited.read_by_header(spark, str(tmp_path), {"n": "n"})
    ) == [("1",), ("2",)]
    assert collect_sorted_rows(
        delimited.read_with_inferred_schema(spark, str(tmp_path))
    ) == [(1,), (2,)]


def test_schema_inference_skips_declared_string_columns(spark, tmp_path):
    (path,) = write_text_files(tmp_path, {"a.csv": "code;n;share\n01004;007;1.5\n"})
    assert collect_sorted_rows(
        delimited.read_with_inferred_schema(spark, path, ["code"])
    ) == [("01004", 7, 1.5)]


def test_archive_reads_each_file_by_its_own_header(spark, tmp_path):
    header = "Code commune;Tranche d'âge"
    write_text_files(
        tmp_path,
        {
            "plain.csv": f"{header}\n01;a\n01;a\n{header}\n;\n",
            "é +1.csv": f'{BOM}\r\nN;"Tranche d\'âge";Code commune\r\n\r\nx;"b;""c"""; 2 ;y\r\n',
            "short.csv": f'{BOM}{header}\n03\nNA;""',
            "commas.csv": "Code commune,Tranche d'âge\n04,d\n",
            "lacking.csv": "Code commune\n05\n",
            "bare.csv": header,
            "empty.csv": "",
        },
    )
    csv_archive = archive.CsvArchive(spark, str(tmp_path), HEADERS)
    assert collect_sorted_rows(csv_archive.rows()) == [
        ("plain.csv", "01", "a"),
        ("plain.csv", "01", "a"),
        ("plain.csv", "Code commune", "Tranche d'âge"),
        ("plain.csv", None, None),
        ("short.csv", "03", None),
        ("short.csv", None, None),
        ("é +1.csv", " 2 ", 'b;"c"'),
    ]
    assert collect_sorted_rows(csv_archive.skipped_files()) == [
        ("commas.csv", list(HEADERS.values())),
        ("lacking.csv", ["Tranche d'âge"]),
    ]


def test_archive_reads_hidden_files_and_reports_every_skipped_file(
    spark, tmp_path, caplog
):
    (folder := tmp_path / "files").mkdir()
    missing_column_files = {f"{index:02}.csv": "Code commune\n1" for index in range(21)}
    hidden_files = dict.fromkeys(
        [".2011.csv", "_2012.csv"], "Code commune;Tranche d'âge\n01;a"
    )
    write_text_files(folder, {**missing_column_files, **hidden_files, "_SUCCESS": ""})
    csv_archive = archive.CsvArchive(
        spark, str(folder), HEADERS, report_path := str(tmp_path / "report")
    )
    assert collect_sorted_rows(csv_archive.rows()) == [
        (name, "01", "a") for name in hidden_files
    ]
    assert collect_sorted_rows(spark.read.parquet(report_path)) == [
        (name, ["Tranche d'âge"]) for name in missing_column_files
    ]
    assert report_path in caplog.text


def test_archive_round_trips_fields_with_any_column_order_and_quoting(spark, tmp_path):
    rng = random.Random(2)
    headers = {"a": "A", "b": "B;1", "c": 'C "x"'}
    expected = []

    def format_csv_field(value: str) -> str:
        should_quote = {";", '"'} & set(value) or rng.random() < 0.2
        return '"' + value.replace('"', '""') + '"' if should_quote else value

    def random_value() -> str:
        tokens = [";", '"', " ", "\t", "\\", "#", "é", "0", "NA"]
        return "".join(rng.choices(tokens, k=rng.randrange(4)))

    for name in (f"{index}.csv" for index in range(20)):
        column_order = rng.sample([*headers.values(), "Extra"], 4)
        rows = [{header: random_value() for header in column_order} for _ in range(200)]
        lines = [
            ";".join(map(format_csv_field, values))
            for values in [column_order, *map(dict.values, rows)]
        ]
        write_text_files(tmp_path, {name: rng.choice(["\n", "\r\n"]).join(lines)})
        for row in rows:
            values = (row[header] for header in headers.values())
            expected.append(
                (name, *(None if value in ("", "NA") else value for value in values))
            )
    assert_same_rows(
        archive.CsvArchive(spark, str(tmp_path), headers).rows().collect(), expected
    )


def test_archive_splits_large_file_across_partitions_without_losing_rows(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    rows = [(f"{n:05}", f"band {n}") for n in range(1_000)]
    text = "\n".join(
        ["Tranche d'âge;Code commune", *(f"{age};{code}" for code, age in rows)]
    )
    write_text_files(tmp_path, {"large.csv": text})
    df = archive.CsvArchive(spark, str(tmp_path), HEADERS).rows()
    assert df.selectExpr("spark_partition_id()").distinct().count() > 10
    assert collect_sorted_rows(df, "code", "age") == rows


def test_types_are_inferred_from_every_value(spark):
    data = [
        ("f", " 007", "1", "12", None),
        ("f", "-3", "1e-2", "12,5", None),
        ("f", *[None] * 4),
    ]
    df = create_small_dataframe(
        spark, data, "file_name string, a string, b string, c string, d string"
    )
    assert collect_sorted_rows(archive.infer_types(df)) == [
        ("f", "a", "integer", 3, 1),
        ("f", "b", "decimal", 3, 1),
        ("f", "c", "text", 3, 1),
        ("f", "d", "empty", 3, 3),
    ]


def test_audit_reports_missing_and_corrupt_files_without_failing(spark, tmp_path):
    contents = {
        "good[1].csv": f"{BOM}a;b;\n\n1;2;3\n",
        "commas.txt": "a,b\n1,2",
        "bare.csv": "a;b\r\n\r\n",
        "empty.csv": "",
        "broken.csv.gz": "not compressed",
        "broken.parquet": "not Parquet",
    }
    paths = write_text_files(tmp_path, contents)
    pq.write_table(pa.table({"x": [1]}), tmp_path / "good.parquet")
    pq.write_table(pa.table({"x": [1]}).slice(0, 0), tmp_path / "rowless.parquet")
    other_files = [
        "good.parquet",
        "rowless.parquet",
        "lost.parquet",
        "lost.csv",
        "nowhere/gone.csv",
    ]
    report_df = audit.audit_files(
        spark, paths + [str(tmp_path / name) for name in other_files]
    )
    unreadable_files = [
        "bare.csv",
        "empty.csv",
        "broken.csv.gz",
        "broken.parquet",
        "rowless.parquet",
    ]
    assert {name: tuple(result) for name, *result in report_df.collect()} == {
        "good[1].csv": ("readable", 3, ["a", "b", ""], "1;2;3"),
        "commas.txt": ("readable", 1, ["a,b"], "1,2"),
        "good.parquet": ("readable", 1, ["x"], '{"x":1}'),
        **dict.fromkeys(unreadable_files, ("unreadable", None, None, None)),
        **dict.fromkeys(
            ["lost.parquet", "lost.csv", "gone.csv"], ("missing", None, None, None)
        ),
    }


@pytest.mark.parametrize("count", [32, 33, 500])
def test_audit_reads_folders_and_hidden_files_for_any_path_count(
    spark, tmp_path, count
):
    spark.range(9).write.csv(str(tmp_path / "parts.csv"), header=True)
    spark.range(3, numPartitions=6).write.parquet(str(tmp_path / "parts.parquet"))
    names = ["_2012.csv", *(f"{index} %20.csv" for index in range(count - 3))]
    paths = write_text_files(tmp_path, dict.fromkeys(names, "id\n1"))
    paths += [
        f"file://{tmp_path}/parts.csv/",
        os.path.relpath(tmp_path / "parts.parquet"),
    ]
    all_names = sorted([*names, "parts.csv", "parts.parquet"])
    expected = [(name, "readable", ["id"]) for name in all_names]
    for input_paths in (
        paths,
        create_small_dataframe(spark, zip(paths), "location string"),
    ):
        report_df = audit.audit_files(spark, input_paths)
        assert (
            collect_sorted_rows(report_df, "file_name", "status", "column_names")
            == expected
        )


def test_inspection_lists_first_elections_and_skips_missing_sample_columns(
    spark, tmp_path
):
    elections = [f"{year}_legi_t1" for year in range(1980, 2020)]
    delivery = write_delivery(
        tmp_path,
        turnout=map(turnout, [None, *reversed(elections)]),
        votes=[make_vote("A", 1)],
    )
    turnout_profile, votes_profile = collect_sorted_rows(
        audit.inspect_voting_sources(spark, delivery.turnout, delivery.votes)
    )
    assert turnout_profile[:4] == (
        "turnout_raw",
        41,
        schemas.TURNOUT.names,
        elections[:30],
    )
    assert (len(turnout_profile[4]), len(votes_profile[4])) == (5, 1)
    profile = audit.profile_source(
        spark, delivery.votes, ["absent", "nom", "nuance"]
    ).first()
    assert profile.sample_rows == ['{"nom":"A","nuance":null}']


def test_write_new_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "notes" / "a.json")
    files.write_new_text(spark, path, "é")
    with pytest.raises(FileExistsError):
        files.write_new_text(spark, path, "other")
    assert files.read_text(spark, path) == "é"


@pytest.fixture
def published(spark):
    data = [
        (1, " 01 ", 0.1, 2**40),
        (2, "", None, None),
        (3, None, -1e300, 0),
        (4, "Île", 1.0, 1),
    ]
    return create_small_dataframe(
        spark, data, "key int, name string, share double, total bigint"
    )
