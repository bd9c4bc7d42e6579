"""Tests for row filtering, validation and rejection during staging."""

from tallyhouse.config import Scope
from tallyhouse.warehouse import quality
from tallyhouse.warehouse.staging import CRIME, JOBSEEKERS, TURNOUT, VOTES, Staging
from tests.support import (
    crime,
    jobseekers,
    collect_sorted_rows,
    turnout,
    make_vote,
    write_delivery,
)


def test_scope_zero_pads_department_filter_but_not_source_code(spark, tmp_path):
    rows = [turnout(station=code, code_departement=code) for code in ("1", "01")]
    staging = Staging(
        spark, write_delivery(tmp_path, turnout=rows), Scope(department="1")
    )
    assert collect_sorted_rows(staging.staged(TURNOUT), "id_brut_miom") == [("01",)]


def test_name_pattern_matches_case_insensitively_without_trimming(spark, tmp_path):
    names = ["Évry", "ÉVRY 3e", "évry", " Évry", "Bois-d'Évry", None]
    delivery = write_delivery(
        tmp_path, turnout=[turnout(libelle_commune=name) for name in names]
    )
    staged_df = Staging(spark, delivery, Scope(name_pattern="^Évry")).staged(TURNOUT)
    assert {
        name for (name,) in collect_sorted_rows(staged_df, "libelle_commune")
    } == set(names[:3])


def test_only_rows_that_pass_the_filters_can_be_rejected(spark, tmp_path):
    delivery = write_delivery(
        tmp_path,
        turnout=[
            turnout(),
            turnout("bad", "69002_0001"),
            turnout("bad", code_departement="01"),
        ],
        votes=[
            make_vote("A", 1, "other"),
            make_vote("A", 1, None),
            make_vote("A", 1, None, "69002_0001"),
        ],
        crime=[crime(), crime(None, nombre=4), crime(None, "69002")],
        jobseekers=[
            jobseekers("1"),
            jobseekers("1", "2021-Q4"),
            jobseekers("1", "", sexe="Femmes"),
        ],
    )
    staging = Staging(spark, delivery, Scope(department="69"))
    assert {row[2:] for row in collect_sorted_rows(quality.row_accounts(staging))} == {
        (3, 1, 1, 1)
    }
    columns = ("reason", "place_key", "time_key")
    assert collect_sorted_rows(staging.rejected(TURNOUT), *columns) == [
        ("bad_election_id", "69002_0001", "bad")
    ]
    assert collect_sorted_rows(staging.rejected(VOTES), *columns) == [
        ("missing_key", "69001_0001", None)
    ]
    assert collect_sorted_rows(staging.rejected(CRIME), *columns, "nombre") == [
        ("missing_key", "69001", None, 4)
    ]
    assert collect_sorted_rows(staging.rejected(JOBSEEKERS), *columns) == [
        ("bad_period", "69001", "2021-Q4")
    ]


def test_municipality_code_is_zero_padded_for_jobseekers_but_not_crime(spark, tmp_path):
    delivery = write_delivery(
        tmp_path,
        turnout=[turnout(code_commune="1004")],
        crime=[crime(place="1004", nombre=1), crime(place="01004", nombre=2)],
        jobseekers=[jobseekers("3", place="1004")],
    )
    staging = Staging(spark, delivery)
    assert collect_sorted_rows(staging.staged(CRIME), "code_commune", "nombre") == [
        ("01004", 2)
    ]
    assert collect_sorted_rows(
        staging.staged(JOBSEEKERS), "code_commune", "nb_demandeurs"
    ) == [("01004", 3)]


def test_cardinality_estimates_stay_within_tolerance_beyond_sketch_capacity(spark):
    votes_df = spark.range(0, 200_000, 1, 4).selectExpr(
        "'e' AS id_election",
        "string(id DIV 2) AS id_brut_miom",
        "string(NULL) AS code_commune",
        "string(id % 70) AS candidate_nk",
    )
    _, row_count, station_count, municipality_count, candidate_count = (
        quality.estimate_election_cardinalities(votes_df).first()
    )
    assert (row_count, municipality_count, candidate_count) == (200_000, 0, 70)
    assert abs(station_count - 100_000) < 3_000
