"""Tests for loading, reloading, rejecting and resuming, using two hand-crafted deliveries."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from tallyhouse import scratch
from tallyhouse.operators.columns import SchemaMismatch
from tallyhouse.session import create_small_dataframe
from tallyhouse.warehouse import (
    direct_import,
    load,
    model,
)
from tallyhouse.warehouse.staging import CRIME
from tests.support import (
    crime,
    jobseekers,
    collect_sorted_rows,
    turnout,
    make_vote,
    write_delivery,
)

OLD = "2017_pres_t1"
NEW = "2025_legi_t1"
OTHER_STATION = "69001_0002"


@pytest.fixture(scope="module")
def first(tmp_path_factory):
    return write_delivery(
        tmp_path_factory.mktemp("first"),
        turnout=[
            turnout(libelle_commune="Lyon", inscrits=100, votants=60),
            turnout(libelle_commune="Lyon", inscrits=90, votants=70),
            turnout(OLD, libelle_commune="Lyon", inscrits=80),
        ],
        votes=[
            make_vote("Roux", 30, nuance="AZU", ratio_voix_exprimes=30.0),
            make_vote("ROUX ", 25, nuance="AZU", ratio_voix_exprimes=25.0),
            make_vote("Vidal", 45, nuance="BRU", ratio_voix_exprimes=45.0),
            make_vote("Vidal", 9, "1999_unknown", nuance="BRU"),
        ],
        crime=[crime(nombre=5, unite_de_compte="Plainte"), crime(2016, nombre=2)],
        jobseekers=[jobseekers("40"), jobseekers("7", sexe="Femmes")],
    )


@pytest.fixture(scope="module")
def second(tmp_path_factory):
    return write_delivery(
        tmp_path_factory.mktemp("second"),
        number=2,
        turnout=[
            turnout(libelle_commune="Renamed", inscrits=95),
            turnout(NEW, OTHER_STATION, inscrits=10),
            turnout("legi_2025"),
        ],
        votes=[
            make_vote("Roux", 20, nuance="AZU"),
            make_vote("Abel", 45, nuance="CEL"),
        ],
        crime=[
            crime(nombre=None, unite_de_compte="Logement"),
            crime(offence="Autre", nombre=1),
        ],
        jobseekers=[jobseekers("junk")],
    )


def collect_by_table(report_df) -> dict:
    return {name: tuple(metrics) for name, *metrics in report_df.collect()}


def test_recount_does_not_rewrite_files_of_other_elections(warehouse, tmp_path):
    def load_rounds(number: int, *rounds: str) -> set[str]:
        votes = [make_vote("Roux", number, election) for election in rounds]
        delivery = write_delivery(
            tmp_path, number, turnout=map(turnout, rounds), votes=votes
        )
        release = load.load_direct(warehouse, delivery, [model.FACT_VOTES])
        return set(release.read("fact_votes").inputFiles())

    before = load_rounds(1, "2022_legi_t1", "2022_legi_t2")
    after = load_rounds(2, "2022_legi_t2")
    assert len(before & after) == len(after - before) == 1
    assert collect_sorted_rows(warehouse.read("fact_votes"), "voix") == [(1,), (2,)]
    assert [folder in min(before - after) for folder in warehouse.unused_folders()] == [
        True
    ]


def test_load_cleans_up_scratch_folders(
    warehouse, first, second, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        scratch, "_shared_folder", lambda spark: str(tmp_path / "shared")
    )
    for delivery in (first, second):
        load.load_direct(warehouse, delivery, [model.FACT_VOTES])
    assert list((tmp_path / "shared").iterdir()) == []


def test_append_staging_matches_columns_by_name(spark, warehouse):
    batch_df = create_small_dataframe(
        spark, [(2021, "69001")], "annee int, code_commune string"
    )
    for input_df in (batch_df, None, batch_df.limit(0), batch_df):
        load.append_staging(warehouse, CRIME, input_df)
    with pytest.raises(SchemaMismatch):
        load.append_staging(warehouse, CRIME, batch_df.withColumn("extra", lit(1)))
    assert warehouse.latest().number == 2
    assert (
        collect_sorted_rows(warehouse.read("stage_crime"))
        == [("69001", 2021, *[None] * 11)] * 2
    )


def test_direct_import_filters_by_area_and_preserves_source_headers(
    warehouse, first, tmp_path
):
    path = tmp_path / "jobseekers.csv"
    lines = ["69001;Brutes;ABC;1", "69001;Brutes;A;2", "1004;Brutes;ABC;3"]
    path.write_text(
        "\n".join(["Code commune;Type de données;Catégorie;Nombre", *lines]), "utf-8"
    )
    direct_import.import_area(warehouse, first)
    assert collect_sorted_rows(direct_import.import_counts(warehouse.latest())) == [
        ("stg_candidats_results", 4, 18, 1),
        ("stg_chomage", 2, 13, 1),
        ("stg_delinquance", 2, 14, 1),
        ("stg_general_results", 3, 25, 1),
    ]
    release = direct_import.import_area(warehouse, replace(first, jobseekers=str(path)))
    assert collect_sorted_rows(release.read("stg_chomage")) == [
        ("69001", "Brutes", "ABC", 1, "69001")
    ]
