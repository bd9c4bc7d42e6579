"""Exactly-once sink that writes micro-batches to merge-on-read tables.

Data may arrive arbitrarily late, so a watermark could never evict state. The target table holds
the state instead. Every stream's merge is associative, so batches are just pre-aggregated and
appended, and readers merge rows by key. Each batch is committed together with its batch ID, so
batches that Spark replays after a crash are detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.warehouse.store import Transaction, Table, Warehouse, aggregate_by_key

BATCH = "batch"

# Every 16th batch compacts the last 16 into one part, every 256th the last 256, and so on. This
# keeps write amplification and the number of rows per key logarithmic in the number of batches.
COMPACTION = 16


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a file stream.

    Attributes:
        files_per_batch: Maximum files per micro-batch. The rest are deferred to later batches.
        interval: Processing-time trigger interval, such as ``"1 minute"``. If unset, the
            stream processes all available files and stops.
    """

    files_per_batch: int = 10_000
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a rate-limited file stream reader that does not skip old files."""
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )


def append_micro_batch(
    txn: Transaction, table: Table, batch: DataFrame, number: int
) -> None:
    """Append a pre-aggregated batch to a merge-on-read table, compacting the table when due.

    The batch ID ``number`` is stored in the ``batch`` column to support last-write-wins merges.
    """
    compaction_span = 1
    while (number + 1) % (compaction_span * COMPACTION) == 0:
        compaction_span *= COMPACTION
    batch_id_by_part = txn.notes(table.name).get("written_in", {})
    parts_to_compact = [
        part
        for part, batch_id in batch_id_by_part.items()
        if batch_id > number - compaction_span
    ]
    if parts_to_compact:
        existing_df = txn.read_parts(table.name, parts_to_compact).withColumn(
            BATCH, lit(number - 1)
        )
        incoming_df = materialize(batch, txn.spark).withColumn(BATCH, lit(number))
        batch = aggregate_by_key(existing_df.unionByName(incoming_df), table.fold)
    txn.replace_parts(table, batch.withColumn(BATCH, lit(number)), parts_to_compact)
    parts = txn.parts(table.name)
    txn.annotate(
        table.name,
        written_in={part: batch_id_by_part.get(part, number) for part in parts},
    )


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    tables: Sequence[Table],
    process_batch: Callable[[Transaction, DataFrame, int], None],
    trigger: Pace,
) -> StreamingQuery:
    """Start or resume the query maintaining ``tables``, checkpointed under the first one's name."""
    name = tables[0].name
    if missing_tables := [
        table for table in tables if table.name not in warehouse.latest().versions
    ]:
        txn = warehouse.draft()
        for table in missing_tables:
            txn.clear(table)
        txn.publish()

    def commit_batch_once(batch: DataFrame, number: int) -> None:
        txn = warehouse.draft()
        last_committed_id = txn.notes(name).get("batch", -1)
        if number < last_committed_id:
            raise RuntimeError(
                f"{name} is ahead of its stream, whose checkpoint must be lost."
            )
        if number > last_committed_id:
            with scratch_scope():
                process_batch(txn, batch, number)
            txn.annotate(name, batch=number)
            txn.publish()

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(commit_batch_once)
        .option("checkpointLocation", warehouse.path("_streams", name))
        .trigger(**trigger_options)
        .start()
    )
