"""The four streaming jobs. Results are independent of batch boundaries, arrival order and restarts.

Files whose names start with ``_`` or ``.`` are treated as in progress and ignored until renamed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import cache
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse import config, schemas
from tallyhouse.operators.joins import split_by_bloom_filter
from tallyhouse.operators.merging import merge_latest, union_all
from tallyhouse.operators.ordering import SkewAwareGroups, range_partition
from tallyhouse.schemas import BIGINT, DOUBLE, INT, RESULT_KEY, TEXT, fields
from tallyhouse.scratch import materialize
from tallyhouse.sources import archive, files
from tallyhouse.streaming.sink import BATCH, Pace, append_micro_batch, start
from tallyhouse.warehouse import marts, staging
from tallyhouse.warehouse.model import DELIVERY, FACT_CRIME, FACT_TURNOUT, FACT_VOTES
from tallyhouse.warehouse.staging import TurnoutCoverage
from tallyhouse.warehouse.store import (
    Transaction,
    Table,
    Warehouse,
    aggregate_by_key,
    count_rows_by_year,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _live_table(
    name: str, agg_template: str, key_fields: list, value_fields: list
) -> Table:
    """Define a merge-on-read table. ``agg_template`` is a SQL aggregate over the column ``{0}``."""
    merge_spec = {
        "keys": [field.name for field in key_fields],
        "values": [
            f"{agg_template} AS {{0}}".format(field.name) for field in value_fields
        ],
    }
    schema = StructType(key_fields + value_fields + fields(BIGINT, BATCH))
    return Table(name, "live", schema, by_year=True, fold=merge_spec)


LIVE_TURNOUT = _live_table(
    "live_turnout",
    "max({0})",
    fields(TEXT, *RESULT_KEY),
    fields(INT, *schemas.TURNOUT_COUNTS) + fields(DOUBLE, *schemas.TURNOUT_RATIOS),
)
LIVE_VOTES = replace(
    _live_table(
        "live_votes",
        "sum({0})",
        fields(TEXT, *FACT_VOTES.natural_key),
        fields(BIGINT, "voix"),
    ),
    rebalanced=False,
)
LIVE_WINNERS = _live_table(
    "live_winners",
    f"max_by({{0}}, {BATCH})",
    fields(TEXT, *RESULT_KEY),
    fields(BIGINT, "nb_candidates", "total_voix")
    + fields(TEXT, "winner_candidate_nk")
    + fields(BIGINT, "winner_voix")
    + fields(TEXT, "runnerup_candidate_nk")
    + fields(BIGINT, "margin_voix"),
)
LIVE_CRIME = _live_table(
    "live_crime",
    f"max(struct({DELIVERY}, {{0}} AS value)).value",
    fields(TEXT, "indicateur", "code_commune") + fields(INT, "annee"),
    schemas.CRIME_FIGURES.fields + fields(INT, DELIVERY),
)
LIVE_JOBSEEKERS = _live_table(
    "live_jobseekers_year",
    "max({0})",
    fields(TEXT, "code_commune") + fields(INT, "annee"),
    fields(INT, *config.AGE_BANDS),
)
SKIPPED_FILES = Table("skipped_jobseeker_files", "live", archive.SKIPPED_FILES)


def stream_turnout(
    warehouse: Warehouse, input_dir: str, trigger: Pace = Pace()
) -> StreamingQuery:
    """Maintain the running maximum of each measure per key in ``live_turnout``."""

    def process_batch(txn: Transaction, raw_df: DataFrame, batch_id: int) -> None:
        append_micro_batch(
            txn,
            LIVE_TURNOUT,
            FACT_TURNOUT.merge(staging.TURNOUT.stage(raw_df)),
            batch_id,
        )

    stream_df = (
        trigger.reader(warehouse.spark).schema(schemas.TURNOUT).parquet(input_dir)
    )
    return start(stream_df, warehouse, [LIVE_TURNOUT], process_batch, trigger)


def stream_station_winners(
    warehouse: Warehouse,
    input_dir: str,
    raw_turnout_df: DataFrame,
    trigger: Pace = Pace(),
) -> StreamingQuery:
    """Sum incremental vote counts in ``live_votes`` and track station winners in ``live_winners``.

    Only stations and elections in the static turnout table are included, and only stations that
    a batch may have affected are re-ranked.
    """
    coverage = TurnoutCoverage(raw_turnout_df)

    def sum_votes(votes_df: DataFrame) -> DataFrame:
        return aggregate_by_key(votes_df, LIVE_VOTES.fold)

    def process_batch(txn: Transaction, raw_df: DataFrame, batch_id: int) -> None:
        matched_df = coverage.of_known_elections(coverage.screen(staging.VOTES, raw_df))
        staged_df = staging.VOTES.stage(matched_df).fillna({"voix": 0})
        batch_df = materialize(
            staged_df.select(*FACT_VOTES.natural_key, "voix"), txn.spark
        )
        append_micro_batch(
            txn,
            LIVE_VOTES,
            sum_votes(range_partition(batch_df, FACT_VOTES.natural_key)),
            batch_id,
        )
        stored_df = txn.read(LIVE_VOTES.name, count_rows_by_year(batch_df), fold=False)
        for key in RESULT_KEY:
            stored_df = stored_df.filter(
                col(key).between(*batch_df.agg(F.min(key), F.max(key)).first())
            )
        affected_df, _ = split_by_bloom_filter(stored_df, batch_df, RESULT_KEY)
        # Vote sums, station totals and ranking all share a single shuffle by station.
        station_groups = (
            SkewAwareGroups.of(affected_df, RESULT_KEY)
            .transform(sum_votes)
            .with_total("voix", "total")
        )
        top_two_df = marts.get_top_two_candidates(
            station_groups, "candidate_nk", "total"
        )
        top_two_df = top_two_df.drop("runnerup_voix", "runnerup_total", "margin_total")
        append_micro_batch(
            txn,
            LIVE_WINNERS,
            top_two_df.withColumnRenamed("winner_total", "total_voix"),
            batch_id,
        )

    stream_df = trigger.reader(warehouse.spark).schema(schemas.VOTES).parquet(input_dir)
    return start(
        stream_df, warehouse, [LIVE_WINNERS, LIVE_VOTES], process_batch, trigger
    )


def stream_jobseeker_files(
    warehouse: Warehouse,
    input_dir: str,
    raw_turnout_df: DataFrame,
    trigger: Pace = Pace(),
) -> StreamingQuery:
    """Maintain the maximum year-end counts across all input files in ``live_jobseekers_year``.

    Files missing a required header are recorded in ``skipped_jobseeker_files``.
    """
    coverage = TurnoutCoverage(raw_turnout_df)

    def process_batch(txn: Transaction, paths_df: DataFrame, batch_id: int) -> None:
        paths = [unquote(path) for (path,) in paths_df.collect()]
        csv_archive = archive.CsvArchive(warehouse.spark, paths)
        if csv_archive.skipped_count:
            txn.append(SKIPPED_FILES, csv_archive.skipped_files())
        staged_df = staging.JOBSEEKERS.stage(
            coverage.screen(staging.JOBSEEKERS, csv_archive.rows())
        )
        append_micro_batch(
            txn, LIVE_JOBSEEKERS, marts.year_end_counts(staged_df), batch_id
        )

    # Each micro-batch contains only file paths, at most ``files_per_batch`` of them.
    files_df = trigger.reader(warehouse.spark).load(
        input_dir, "binaryFile", _BINARY_FILE_SCHEMA
    )
    stream_df = files_df.select("_metadata.file_path")
    return start(
        stream_df, warehouse, [LIVE_JOBSEEKERS, SKIPPED_FILES], process_batch, trigger
    )


def stream_crime_deliveries(
    warehouse: Warehouse,
    input_dir: str,
    get_turnout: Callable[[int], DataFrame],
    trigger: Pace = Pace(),
) -> StreamingQuery:
    """Maintain ``live_crime`` with the measures from the latest delivery containing each key.

    Args:
        input_dir: Directory with the Parquet files of delivery N under ``delivery-N``.
        get_turnout: Returns the raw turnout DataFrame used to stage a given delivery number.
    """
    get_coverage = cache(
        lambda delivery_number: TurnoutCoverage(get_turnout(delivery_number))
    )

    def get_latest_records(df: DataFrame) -> DataFrame:
        return merge_latest(df, FACT_CRIME.natural_key, FACT_CRIME.measures, DELIVERY)

    def stage_delivery(delivery_number: int, raw_df: DataFrame) -> DataFrame:
        matched_df = get_coverage(delivery_number).screen(
            staging.CRIME, raw_df.filter(col(DELIVERY) == delivery_number)
        )
        return staging.CRIME.stage(matched_df)

    def process_batch(txn: Transaction, raw_df: DataFrame, batch_id: int) -> None:
        if delivery_numbers := [
            n for (n,) in raw_df.select(DELIVERY).distinct().collect()
        ]:
            batch_df = get_latest_records(
                union_all(stage_delivery(n, raw_df) for n in delivery_numbers)
            )
            append_micro_batch(txn, LIVE_CRIME, batch_df, batch_id)

    reader = trigger.reader(warehouse.spark).schema(schemas.CRIME)
    delivery_col = regexp_extract(
        "_metadata.file_path", r"/delivery-([^/]*)/[^/]*$", 1
    ).cast("int")
    stream_df = reader.parquet(files.join(input_dir, "delivery-*")).withColumn(
        DELIVERY, delivery_col
    )
    return start(stream_df, warehouse, [LIVE_CRIME], process_batch, trigger)
