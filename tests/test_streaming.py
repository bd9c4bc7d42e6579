"""Test that streaming results match batch results regardless of batching, restarts and replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans import inputs
from tallyhouse.plans.definitions import load_definition, inline_dependencies
from tallyhouse.schemas import JOBSEEKER_HEADERS
from tallyhouse.streaming import jobs, sink
from tallyhouse.streaming.sink import Pace
from tallyhouse.warehouse.store import Transaction
from tests.support import (
    assert_matches_sql,
    jobseekers,
    collect_sorted_rows,
    turnout,
    make_vote,
    write_delivery,
    write_source,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def write_source_chunk(source: str, inbox: Path, chunk: int, num_chunks: int) -> None:
    """Write every ``num_chunks``-th source row, starting at ``chunk``, to one file in the inbox."""
    inbox.mkdir(parents=True, exist_ok=True)
    table = pq.read_table(source)
    pq.write_table(
        table.take(list(range(chunk, len(table), num_chunks))),
        inbox / f"{chunk}.parquet",
    )


def test_turnout_stream_matches_batch_fact_table(warehouse, awkward, tmp_path):
    inbox = tmp_path / "inbox"
    for chunks in ([2], [0, 1], []):
        for chunk in chunks:
            write_source_chunk(inputs.first_delivery(awkward).turnout, inbox, chunk, 3)
        jobs.stream_turnout(
            warehouse, str(inbox), ONE_FILE_PER_BATCH
        ).awaitTermination()
    assert_matches_sql(
        warehouse.read("live_turnout"), awkward, load_definition("fact_turnout")
    )


def test_single_row_batch_writes_only_one_row(spark, warehouse, tmp_path):
    def ingest_and_list_files(name: str, rows: list[dict]) -> set[str]:
        write_source(tmp_path / "inbox" / name, "turnout", rows)
        jobs.stream_turnout(warehouse, str(tmp_path / "inbox")).awaitTermination()
        return set(warehouse.read("live_turnout").inputFiles())

    before = ingest_and_list_files(
        "all", [turnout(station=f"{n:05}", votants=1) for n in range(500)]
    )
    after = ingest_and_list_files("one", [turnout(station="00000", votants=7)])
    assert before < after and spark.read.parquet(*after - before).count() == 1
    assert collect_sorted_rows(warehouse.read("live_turnout"), "votants") == [
        (1,)
    ] * 499 + [(7,)]


def test_compaction_limits_part_count_and_preserves_winner(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(sink, "COMPACTION", 2)
    turnout_df = write_delivery(tmp_path, turnout=[turnout()]).read(spark, "turnout")
    inbox = tmp_path / "inbox"
    states = []
    for index, vote_increment in enumerate(
        [("a", 5), ("b", 9), ("a", None), ("a", 6), ("b", 1)]
    ):
        write_source(inbox / str(index), "votes", [make_vote(*vote_increment)])
        jobs.stream_station_winners(
            warehouse, str(inbox), turnout_df
        ).awaitTermination()
        (winner,) = collect_sorted_rows(
            warehouse.read("live_winners"), "winner_voix", "margin_voix"
        )
        states.append((*winner, len(warehouse.latest().parts("live_votes"))))
    assert states == [(5, None, 1), (9, 4, 1), (9, 4, 2), (11, 2, 1), (11, 1, 2)]


def test_replaying_published_batch_does_not_double_count_votes(
    spark, warehouse, awkward, tmp_path, monkeypatch
):
    delivery = inputs.first_delivery(awkward)
    inbox = tmp_path / "inbox"
    publish = Transaction.publish

    def run_stream() -> None:
        turnout_df = delivery.read(spark, "turnout")
        jobs.stream_station_winners(
            warehouse, str(inbox), turnout_df, ONE_FILE_PER_BATCH
        ).awaitTermination()

    def publish_and_crash(transaction: Transaction) -> None:
        if publish(transaction).parts("live_votes"):
            raise ConnectionError("crashed before Spark recorded the batch")

    write_source_chunk(delivery.votes, inbox, 0, 2)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="crashed before"
    ):
        patch.setattr(Transaction, "publish", publish_and_crash)
        run_stream()
    write_source_chunk(delivery.votes, inbox, 1, 2)
    run_stream()
    expected_sql = inline_dependencies(
        """-- needs: mart_winner, fact_votes
        SELECT id_election, id_brut_miom, nb_candidates, sum(voix) AS total_voix,
            winner_candidate_nk, winner_voix, runnerup_candidate_nk, margin_voix
        FROM mart_winner JOIN fact_votes USING (id_election, id_brut_miom) GROUP BY ALL"""
    )
    assert_matches_sql(warehouse.read("live_winners"), awkward, expected_sql)


def test_crime_upsert_keeps_latest_delivery_when_files_arrive_out_of_order(
    spark, warehouse, awkward, tmp_path
):
    deliveries = {
        delivery.number: delivery for delivery in inputs.both_deliveries(awkward)
    }
    inbox = tmp_path / "inbox"
    for arrivals in ([(1, 0), (2, 0)], [(2, 1)], [(1, 1)]):
        for number, chunk in arrivals:
            write_source_chunk(
                deliveries[number].crime, inbox / f"delivery-{number}", chunk, 2
            )
        jobs.stream_crime_deliveries(
            warehouse,
            str(inbox),
            lambda number: deliveries[number].read(spark, "turnout"),
        ).awaitTermination()
    assert_matches_sql(
        warehouse.read("live_crime"), awkward, load_definition("upsert_fact_crime")
    )


def test_jobseeker_stream_keeps_max_year_end_count(spark, warehouse, tmp_path):
    turnout_df = write_delivery(tmp_path, turnout=[turnout()]).read(spark, "turnout")
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def write_csv(name: str, columns: list[str], *rows: dict) -> None:
        lines = [JOBSEEKER_HEADERS, *rows]
        text = "\n".join(
            ";".join(line.get(column, "") for column in columns) for line in lines
        )
        (inbox / name).write_text(text, "utf-8")

    def ingest_and_collect_counts() -> list[tuple]:
        jobs.stream_jobseeker_files(
            warehouse, str(inbox), turnout_df
        ).awaitTermination()
        return collect_sorted_rows(warehouse.read("live_jobseekers_year"))

    columns = list(JOBSEEKER_HEADERS)
    assert ingest_and_collect_counts() == []
    write_csv("a [1].csv", columns, jobseekers("40"), jobseekers("99", "2021-T3"))
    write_csv("lacking.csv", columns[1:], jobseekers("99"))
    assert ingest_and_collect_counts() == [("69001", 2021, 40, None, None)]
    under_25_row = jobseekers("NA", tranche_age="Moins de 25 ans")
    write_csv(
        "b.csv",
        columns[::-1],
        jobseekers("30"),
        under_25_row,
        jobseekers("99", "2021-Q4"),
    )
    assert ingest_and_collect_counts() == [("69001", 2021, 40, 0, None)]
    assert collect_sorted_rows(warehouse.read("skipped_jobseeker_files")) == [
        ("lacking.csv", ["Date"])
    ]
