"""Jobs that initialize and load the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.config import COUNTRY, Scope
from tallyhouse.operators.merging import union_all
from tallyhouse.scratch import scratch_scope
from tallyhouse.session import parallel_map, run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.delivery import Delivery
from tallyhouse.warehouse import integrity, run_log
from tallyhouse.warehouse.merge import ProgressCallback, merge_delivery
from tallyhouse.warehouse.model import DIMENSIONS, FACTS, Dimension, Fact
from tallyhouse.warehouse.staging import SOURCES, TURNOUT, VOTES, StagingSource, Staging
from tallyhouse.warehouse.store import Transaction, Snapshot, Warehouse

log = logging.getLogger(__name__)

LAYERS = ("raw", "stg", "dwh", "mart")


class DeliveryRefused(RuntimeError):
    """Raised when a delivery is rejected, such as when a strict load finds invalid rows."""


class NothingToResume(RuntimeError):
    """Raised when there is no fully staged, interrupted load to resume."""


def create_layers(warehouse: Warehouse) -> Snapshot:
    """Create the warehouse layers, the run log and empty tables with their declared schemas.

    Rerunning truncates the tables derived from the two voting sources and preserves the rest.
    """
    for layer in LAYERS:
        files.make_folder(warehouse.spark, warehouse.path(layer))
    run_log.create(warehouse)
    tables = [(source.table, source) for source in SOURCES]
    tables += [(target.table, target.source) for target in DIMENSIONS + FACTS]
    txn = warehouse.draft()
    for table, source in tables:
        if source in (TURNOUT, VOTES) or table.name not in txn.versions:
            txn.clear(table)
    return txn.publish()


def load(
    warehouse: Warehouse,
    delivery: Delivery,
    scope: Scope = COUNTRY,
    strict: bool = False,
    on_written: ProgressCallback | None = None,
) -> Snapshot:
    """Load a delivery through staging into the star schema, and log the run.

    Staging tables are overwritten and rejected rows are quarantined. New dimension members are
    inserted and facts are upserted. Once the constraint checks pass, all tables are committed
    atomically. The load is idempotent: reloading the same delivery changes no rows or IDs.

    Args:
        strict: Reject the entire delivery before staging if any row is invalid. In that case,
            only the rejected rows are committed, for inspection.
        on_written: Called with the name of each dimension and fact once it is written.

    Raises:
        DeliveryRefused: If ``strict`` is set and any row is rejected.
    """
    with run_log.logged_run(warehouse) as run, scratch_scope():
        staging = Staging(warehouse.spark, delivery, scope)
        txn = warehouse.draft()

        def write_staging(source: StagingSource) -> None:
            staged_df = staging.staged(source)
            txn.replace(
                source.table, staged_df, delivery=delivery.number, strict=strict
            )

        def write_rejects(source: StagingSource) -> None:
            txn.replace(source.rejects_table, staging.rejected(source))

        if strict:
            parallel_map(warehouse.spark, write_rejects, SOURCES)
            _check_rejected_rows(txn, run, strict)
        steps = (write_staging,) if strict else (write_staging, write_rejects)
        run_concurrently(
            warehouse.spark,
            *(partial(step, source) for step in steps for source in SOURCES),
        )
        return _complete_load(txn, run, on_written)


def resume(
    warehouse: Warehouse, on_written: ProgressCallback | None = None
) -> Snapshot:
    """Resume an interrupted load from its staged data, skipping tables already written.

    Raises:
        NothingToResume: If there is no interrupted load, or its staging did not complete.
    """
    txn = warehouse.unfinished_draft()
    required_tables = {
        table.name
        for source in SOURCES
        for table in (source.table, source.rejects_table)
    }
    if txn is None or not required_tables <= txn.written:
        raise NothingToResume(
            f"{warehouse.root} holds no fully staged, unfinished load."
        )
    with run_log.logged_run(warehouse) as run, scratch_scope():
        return _complete_load(txn, run, on_written)


def _check_rejected_rows(txn: Transaction, run: run_log.Run, strict: bool) -> None:
    """Record the rejected row count. If nonzero in strict mode, commit the rejects and raise."""
    reject_tables = [source.rejects_table.name for source in SOURCES]
    row_counts = dict(
        zip(reject_tables, parallel_map(txn.spark, txn.count, reject_tables))
    )
    run.rejected_count = sum(row_counts.values())
    if strict and run.rejected_count:
        txn.publish(only=reject_tables)
        summary = ", ".join(
            f"{row_counts[name]} in {name}"
            for name in reject_tables
            if row_counts[name]
        )
        raise DeliveryRefused(f"Invalid rows were set aside: {summary}")


def _complete_load(
    txn: Transaction, run: run_log.Run, on_written: ProgressCallback | None
) -> Snapshot:
    """Merge the staging tables into the star schema, verify integrity and commit."""
    settings = txn.notes(TURNOUT.table.name)
    _check_rejected_rows(txn, run, settings["strict"])
    staging_tables = [source.table.name for source in SOURCES]
    row_counts = dict(
        zip(staging_tables, parallel_map(txn.spark, txn.count, staging_tables))
    )
    merge_delivery(
        txn,
        lambda source: txn.read(source.table.name),
        settings["delivery"],
        on_written=on_written,
        rereadable=True,
    )
    integrity.verify(txn)
    snapshot = txn.publish()
    run.note = "Rows loaded: " + ", ".join(
        f"{row_counts[name]} into {name}" for name in staging_tables
    )
    log.info(run.note)
    return snapshot


def load_direct(
    warehouse: Warehouse,
    delivery: Delivery,
    targets: Sequence[Dimension | Fact] = FACTS,
    scope: Scope = COUNTRY,
) -> Snapshot:
    """Merge a delivery directly from its sources into the selected dimensions and facts.

    The targets match the result of ``load``, but no staging tables, rejects or run log are written.
    """
    txn = warehouse.draft()
    with scratch_scope():
        staging = Staging(warehouse.spark, delivery, scope)
        merge_delivery(txn, staging.staged, delivery.number, targets)
    return txn.publish()


def append_staging(
    warehouse: Warehouse, source: StagingSource, batch_df: DataFrame | None
) -> None:
    """Append a batch to a staging table by column name, filling missing columns with nulls.

    Does nothing if the batch is ``None`` or empty.

    Raises:
        SchemaMismatch: If the batch has a column that the table does not. Nothing is appended.
    """
    if batch_df is None or batch_df.isEmpty():
        return
    txn = warehouse.draft()
    txn.append(source.table, batch_df)
    txn.publish()


def quarantine(
    warehouse: Warehouse, deliveries: Sequence[Delivery], scope: Scope = COUNTRY
) -> Snapshot:
    """Write the deliveries' invalid rows to the rejects tables without loading any other data."""
    stagings = [Staging(warehouse.spark, delivery, scope) for delivery in deliveries]
    txn = warehouse.draft()

    def write_rejects(source: StagingSource) -> None:
        txn.replace(
            source.rejects_table,
            union_all(staging.rejected(source) for staging in stagings),
        )

    parallel_map(warehouse.spark, write_rejects, SOURCES)
    return txn.publish()
