"""Tests for warehouse releases and drafts."""

import pytest

from tallyhouse.session import create_small_dataframe
from tallyhouse.warehouse.store import Table
from tests.support import collect_sorted_rows

UNPARTITIONED_TABLE = Table("flat", "mart")
YEAR_PARTITIONED_TABLE = Table("yearly", "mart", by_year=True)


@pytest.fixture
def figures(spark):
    return lambda *rows: create_small_dataframe(spark, rows, "annee int, x string")


def test_draft_is_invisible_until_published_and_old_releases_remain_readable(
    warehouse, figures
):
    draft = warehouse.draft()
    draft.replace(UNPARTITIONED_TABLE, figures((2020, "old")))
    with pytest.raises(LookupError):
        warehouse.read("flat")
    first_release = draft.publish()
    draft = warehouse.draft()
    draft.replace(UNPARTITIONED_TABLE, figures((2020, "new")).drop("annee"))
    assert collect_sorted_rows(warehouse.read("flat")) == [(2020, "old")]
    draft.publish()
    assert collect_sorted_rows(warehouse.read("flat")) == [("new",)]
    assert collect_sorted_rows(
        warehouse.release(first_release.number).read("flat")
    ) == [(2020, "old")]


def test_replace_years_does_not_rewrite_other_partitions(warehouse, figures):
    draft = warehouse.draft()
    draft.replace(
        YEAR_PARTITIONED_TABLE, figures((2019, "a"), (2020, "b"), (2021, "c"))
    )
    original_files = draft.read("yearly", [2019]).inputFiles()
    draft.replace_years(
        YEAR_PARTITIONED_TABLE, figures((2021, "d"), (2022, "e")), [2020, 2021, 2022]
    )
    assert collect_sorted_rows(draft.read("yearly")) == [
        (2019, "a"),
        (2021, "d"),
        (2022, "e"),
    ]
    assert draft.read("yearly", [2019]).inputFiles() == original_files


def test_table_without_year_column_is_partitioned_by_election_year(spark, warehouse):
    draft = warehouse.draft()
    draft.replace(
        YEAR_PARTITIONED_TABLE,
        create_small_dataframe(spark, zip(["2021_a", "2022_b"]), "id_election string"),
    )
    assert collect_sorted_rows(draft.read("yearly", [2022])) == [("2022_b",)]


def test_output_file_count_depends_on_data_size_not_input_partitions(
    spark, warehouse, configure
):
    range_df = spark.range(60_000, numPartitions=12)
    df = range_df.selectExpr("int(id % 3) AS annee", "md5(string(id))")
    draft = warehouse.draft()
    draft.replace(YEAR_PARTITIONED_TABLE, df)
    assert len(draft.read("yearly").inputFiles()) == 3
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "300k"})
    draft.replace(YEAR_PARTITIONED_TABLE, df)
    assert 1 < len(draft.read("yearly", [0]).inputFiles()) < 12


def test_second_concurrent_writer_fails_to_publish(warehouse, figures):
    first_draft = warehouse.draft()
    second_draft = warehouse.draft()
    first_draft.replace(UNPARTITIONED_TABLE, figures((2020, "first")))
    second_draft.replace(UNPARTITIONED_TABLE, figures((2020, "second")))
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()
    assert collect_sorted_rows(warehouse.read("flat")) == [(2020, "first")]


def test_unfinished_draft_is_recoverable_until_published(warehouse, figures):
    assert warehouse.unfinished_draft() is None
    warehouse.draft().replace(UNPARTITIONED_TABLE, figures((2020, "kept")))
    warehouse.unfinished_draft().publish()
    assert collect_sorted_rows(warehouse.read("flat")) == [(2020, "kept")]
    assert warehouse.unfinished_draft() is None


def test_unused_folders_lists_folders_unreferenced_by_retained_releases(
    warehouse, figures
):
    draft = warehouse.draft()
    draft.replace(YEAR_PARTITIONED_TABLE, figures((2019, "a"), (2020, "b")))
    draft.replace(UNPARTITIONED_TABLE, figures((2019, "a")))
    first_release = draft.publish()
    draft = warehouse.draft()
    draft.replace_years(YEAR_PARTITIONED_TABLE, figures((2020, "c")), [2020])
    draft.replace(UNPARTITIONED_TABLE, figures((2020, "c")))
    assert warehouse.unused_folders() == []
    draft.publish()
    assert warehouse.unused_folders(releases_kept=2) == []
    assert warehouse.unused_folders() == [
        warehouse.path(UNPARTITIONED_TABLE.folder, first_release.parts("flat")[0]),
        warehouse.path(YEAR_PARTITIONED_TABLE.folder, first_release.parts("yearly")[1]),
    ]
