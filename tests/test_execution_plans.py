"""Test physical plan properties that affect performance at scale."""

import re

from tallyhouse.config import DEFAULT_CITY
from tallyhouse.operators.ordering import SKEW_THRESHOLD_ROWS
from tallyhouse.plans import inputs
from tallyhouse.plans.definitions import load_definition
from tallyhouse.plans.marts import queries as marts
from tallyhouse.plans.staging import queries as staging
from tallyhouse.warehouse import direct_import
from tallyhouse.warehouse.staging import CRIME, extract_crime
from tests.support import (
    assert_matches_sql,
    crime,
    collect_sorted_rows,
    turnout,
    make_vote,
    write_delivery,
)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_city_filters_are_pushed_down_to_parquet_scan(spark, supplied, capsys):
    plan = get_query_plan(staging.extract_city_elections(spark, supplied), capsys)
    assert "EqualTo(code_departement,69)" in plan
    assert "In(id_election, [2022_legi_t1,2022_legi_t2])" in plan


def get_pushed_filters(df, capsys) -> str:
    return " ".join(re.findall("PushedFilters: (.*)", get_query_plan(df, capsys)))


def test_city_location_filters_are_pushed_down_to_national_scans(
    spark, supplied, capsys
):
    city_staging = inputs.staging(spark, supplied, DEFAULT_CITY)
    area_tables = direct_import.extract_area_tables(
        city_staging.coverage.turnout, city_staging.delivery
    )
    crime_df = staging.extract_city_crime(spark, supplied)
    for df in (city_staging.staged(CRIME), crime_df, area_tables[direct_import.CRIME]):
        assert re.search(r"(In|EqualTo)\(codgeo_2025", get_pushed_filters(df, capsys))
    assert "In(id_brut_miom" in get_pushed_filters(
        area_tables[direct_import.VOTES], capsys
    )


def test_municipality_list_of_any_length_is_pushed_down_to_crime_scan(
    spark, tmp_path, capsys
):
    municipality_codes = ["1004", "01004", "01004", "01005", "69001"]
    path = write_delivery(
        tmp_path, crime=[crime(place=code) for code in municipality_codes]
    ).crime
    crime_df = extract_crime(spark, path, [f"{n:05}" for n in range(0, 9_000, 2)] * 2)
    assert "LessThanOrEqual(codgeo_2025,08998)" in get_pushed_filters(crime_df, capsys)
    assert collect_sorted_rows(crime_df, "code_commune") == [("01004",)] * 2
    assert extract_crime(spark, path, []).collect() == []


def test_vote_staging_does_not_shuffle(spark, supplied, capsys):
    assert "partitioning(" not in get_query_plan(
        staging.stage_votes(spark, supplied), capsys
    )


def test_features_shuffle_votes_once_prune_long_labels_and_avoid_udfs(
    spark, supplied, capsys
):
    plan = get_query_plan(marts.mart_features_final(spark, supplied), capsys)
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert sum(" voix#" in columns for columns in exchange_inputs) == 1
    assert not re.search("libelle_etendu_liste|Python|Arrow|Cartesian|NestedLoop", plan)


def test_latest_year_filter_is_pushed_down_to_scan(spark, supplied, capsys):
    plan = get_query_plan(marts.latest_years(spark, supplied), capsys)
    assert plan.count("StringStartsWith(id_election,2024)") == 2


def test_skewed_station_is_ranked_in_slices(spark, tmp_path, at_scale, capsys):
    skewed_votes = [
        make_vote(f"n{n % 4_000}", n % 7) for n in range(SKEW_THRESHOLD_ROWS + 1)
    ]
    other_votes = [make_vote(name, 3, station="69001_0002") for name in "ab"]
    turnout_rows = [turnout(), turnout(station="69001_0002")]
    write_delivery(tmp_path, turnout=turnout_rows, votes=skewed_votes + other_votes)
    for name in ("rank_candidates", "mart_winner"):
        result_df = getattr(marts, name)(spark, str(tmp_path))
        assert "_slice" in get_query_plan(result_df, capsys)
        assert_matches_sql(result_df, str(tmp_path), load_definition(name))
