"""Versioned Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so nothing is modified in place. Every write goes to a new
directory, and a numbered *release* manifest lists the directories that make up each table.
Readers use the latest release, so they see all of a load or none of it. Only one writer is
supported at a time; a concurrent writer fails when it tries to commit.

    <root>/<layer>/<table>/write=<id>/[annee=<year>/[<column>=<value>/]]part-*.parquet
    <root>/_releases/<number>.json
    <root>/_drafts/<number>/<id>/*.json
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tallyhouse.functions.periods import election_year
from tallyhouse.operators.columns import conform_to_schema
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources import files

# Every table version is retained, so compression ratio matters more than a small speed gain.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Table:
    """The definition of a warehouse table.

    Attributes:
        schema: Fixed columns and types. If None, each overwrite uses its DataFrame's schema.
        by_year: Partition by year, so that an update rewrites only the affected years.
            The year comes from ``annee`` if present, otherwise from ``id_election``.
        then_by: A low-cardinality integer column used to subpartition each year.
        fold: For an append-only table, the merge-on-read SQL that combines rows with the same
            key: the grouping ``keys`` and the aggregate expressions in ``values``.
        rebalanced: Rebalance on the partition columns before writing. Disable this if the input
            tasks are already large or each write to only a few partitions.
    """

    name: str
    layer: str
    schema: StructType | None = None
    by_year: bool = False
    then_by: str | None = None
    fold: Mapping[str, list[str]] | None = field(default=None, hash=False)
    rebalanced: bool = True

    @property
    def folder(self) -> str:
        """The table's path relative to the warehouse root."""
        return files.join(self.layer, self.name)

    @property
    def divided_by(self) -> list[str]:
        """The table's partition columns."""
        return ["annee", *filter(None, [self.then_by])] if self.by_year else []


@dataclass(frozen=True)
class TableVersion:
    """One version of a table: its schema, relative partition paths and writer metadata."""

    folder: str
    schema: dict[str, Any]
    parts: list[str]
    notes: dict[str, Any] = field(default_factory=dict)
    fold: Mapping[str, list[str]] | None = None


def with_year(df: DataFrame) -> DataFrame:
    """Add the ``annee`` partition column if it is missing."""
    return df if "annee" in df.columns else df.withColumn("annee", election_year())


def count_rows_by_year(df: DataFrame) -> dict[int, int]:
    """Return a batch's row count for each year partition."""
    return dict(with_year(df).groupBy("annee").count().collect())


def get_partition_values(partition_path: str) -> tuple[int, ...]:
    """Parse the year and any subpartition value from a partition path."""
    return tuple(map(int, re.findall(r"/\w+=(-?\d+)", partition_path)))


def get_partition_year(partition_path: str) -> int:
    """Parse the year from a partition path of a year-partitioned table."""
    return get_partition_values(partition_path)[0]


def aggregate_by_key(df: DataFrame, fold: Mapping[str, list[str]]) -> DataFrame:
    """Aggregate to one row per key, using the keys and expressions in ``fold``."""
    return df.groupBy(fold["keys"]).agg(*map(expr, fold["values"]))


def _new_id() -> str:
    """Generate a unique id that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class Snapshot:
    """A view of the tables as of one release, isolated from later loads."""

    def __init__(
        self, warehouse: Warehouse, number: int, versions: Mapping[str, TableVersion]
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.number = number
        self.versions = dict(versions)

    def parts(self, name: str) -> list[str]:
        """Return a table's partition paths, or an empty list if it was never populated."""
        return self.versions[name].parts if name in self.versions else []

    def notes(self, name: str) -> dict[str, Any]:
        """Return the metadata recorded by a table's last writer."""
        return self.versions[name].notes if name in self.versions else {}

    def count(self, name: str) -> int:
        """Return a table's row count, or 0 if it is absent. Parquet stores counts as metadata."""
        return self.read(name).count() if self.parts(name) else 0

    def read(
        self, name: str, years: Collection[int] | None = None, fold: bool = True
    ) -> DataFrame:
        """Read a table, optionally pruning a year-partitioned table to the given years."""
        partitions = [
            path
            for path in self.parts(name)
            if years is None or get_partition_year(path) in years
        ]
        return self.read_parts(name, partitions, fold)

    def read_parts(
        self, name: str, partitions: Collection[str], fold: bool = True
    ) -> DataFrame:
        """Read the given partitions of a table. Pass ``fold=False`` to skip merge-on-read."""
        if name not in self.versions:
            raise LookupError(f"{self.warehouse.root} has no table {name}.")
        version = self.versions[name]
        schema = StructType.fromJson(version.schema)
        if partitions:
            base_path = self.warehouse.path(version.folder)
            reader = self.spark.read.schema(schema).option("basePath", base_path)
            df = reader.parquet(
                *(files.join(base_path, partition) for partition in partitions)
            )
            df = df.to(schema.toNullable())
        else:
            df = create_small_dataframe(self.spark, [], schema)
        return aggregate_by_key(df, version.fold) if fold and version.fold else df


class Transaction(Snapshot):
    """An uncommitted release whose changes are visible only to its writer.

    Each completed table write is also recorded in the transaction log, so that a later process
    can resume the transaction.
    """

    def __init__(
        self, base: Snapshot, log_dir: str, written: Mapping[str, TableVersion]
    ):
        super().__init__(base.warehouse, base.number + 1, {**base.versions, **written})
        self.base = base
        self.written = set(written)
        self._journal = log_dir

    def clear(self, table: Table) -> None:
        """Truncate a table, creating it with its declared schema if it does not exist."""
        self._record(table, table.schema, [], {})

    def replace(self, table: Table, df: DataFrame, **notes: Any) -> None:
        """Overwrite all rows of a table."""
        self._write(table, df, [], notes)

    def replace_years(
        self, table: Table, df: DataFrame, years: Collection[int], **notes: Any
    ) -> None:
        """Overwrite only the given year partitions. ``df`` must not contain other years."""
        retained = [
            path
            for path in self.parts(table.name)
            if get_partition_year(path) not in years
        ]
        self._write(table, df, retained, notes)

    def replace_parts(
        self, table: Table, df: DataFrame, partitions: Collection[str], **notes: Any
    ) -> None:
        """Replace the given partitions of a table with ``df``."""
        self._write(
            table, df, [p for p in self.parts(table.name) if p not in partitions], notes
        )

    def append(self, table: Table, df: DataFrame, **notes: Any) -> None:
        """Append rows to a table."""
        self._write(table, df, self.parts(table.name), notes)

    def annotate(self, name: str, **notes: Any) -> None:
        """Update the metadata that will be committed with a table."""
        self.versions[name] = replace(
            self.versions[name], notes=self.notes(name) | notes
        )
        self.written.add(name)

    def publish(self, only: Iterable[str] | None = None) -> Snapshot:
        """Atomically commit all changes, or only those to the given tables."""
        table_names = self.written if only is None else only
        versions = {
            **self.base.versions,
            **{name: self.versions[name] for name in table_names},
        }
        manifest = json.dumps(
            {name: asdict(version) for name, version in versions.items()}
        )
        files.write_new_text(
            self.spark, self.warehouse.release_path(self.number), manifest
        )
        return Snapshot(self.warehouse, self.number, versions)

    def _write(
        self, table: Table, df: DataFrame, retained: list[str], notes: dict
    ) -> None:
        if table.schema is not None:
            df = conform_to_schema(df, table.schema)
        new_partitions = [f"write={_new_id()}"]
        # Rebalancing groups each partition's rows into files of the advisory size, using as many
        # tasks as needed. Without it, every task writes a file to every partition.
        partition_columns = table.divided_by
        output_df = with_year(df) if partition_columns else df
        if partition_columns and table.rebalanced:
            output_df = output_df.hint("rebalance", *partition_columns)
        writer = output_df.write.option("compression", COMPRESSION).partitionBy(
            partition_columns
        )
        writer.parquet(self.warehouse.path(table.folder, *new_partitions))
        for column in partition_columns:
            new_partitions = [
                files.join(path, name)
                for path in new_partitions
                for name in files.list_names(
                    self.spark, self.warehouse.path(table.folder, path)
                )
                if name.startswith(f"{column}=")
            ]
        self._record(table, df.schema, retained + new_partitions, notes)

    def _record(
        self, table: Table, schema: StructType, partitions: list[str], notes: dict
    ) -> None:
        version = TableVersion(
            table.folder, schema.jsonValue(), partitions, notes, table.fold
        )
        entry = json.dumps({table.name: asdict(version)})
        files.write_new_text(
            self.spark, files.join(self._journal, f"{_new_id()}.json"), entry
        )
        self.versions[table.name] = version
        self.written.add(table.name)


class Warehouse:
    """A directory of tables on storage shared by all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._last_seen = 0

    def path(self, *segments: str) -> str:
        """Build a path under the warehouse root."""
        return files.join(self.root, *segments)

    def release_path(self, number: int) -> str:
        """Return the path of a release's manifest."""
        return self.path("_releases", f"{number:09d}.json")

    def release(self, number: int) -> Snapshot:
        """Return the snapshot for the given release. Release 0 is the empty warehouse."""
        return Snapshot(
            self, number, self._versions(self.release_path(number)) if number else {}
        )

    def latest(self) -> Snapshot:
        """Return the latest committed snapshot."""
        # List once, then probe for newer releases, to keep micro-batches cheap in a long stream.
        number = self._last_seen
        if not number and (manifests := self._listings(self.path("_releases"))):
            number = int(manifests[-1].removesuffix(".json"))
        while files.exists(self.spark, self.release_path(number + 1)):
            number += 1
        self._last_seen = number
        return self.release(number)

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest committed snapshot."""
        return self.latest().read(name)

    def draft(self) -> Transaction:
        """Begin a transaction based on the latest release."""
        base = self.latest()
        return Transaction(base, files.join(self._drafts_after(base), _new_id()), {})

    def unfinished_draft(self) -> Transaction | None:
        """Recover the most recent interrupted transaction, if nothing has been committed since."""
        base = self.latest()
        transaction_ids = files.list_names(self.spark, self._drafts_after(base))
        if not transaction_ids:
            return None
        log_dir = files.join(self._drafts_after(base), transaction_ids[-1])
        written: dict[str, TableVersion] = {}
        for entry in self._listings(log_dir):
            written |= self._versions(files.join(log_dir, entry))
        return Transaction(base, log_dir, written)

    def unused_folders(self, releases_kept: int = 1) -> list[str]:
        """List data directories not referenced by retained releases or an unfinished transaction.

        This module never deletes data. A retention job may delete these while no writer is active.
        """
        latest = self.latest()
        oldest_retained = max(1, latest.number - releases_kept + 1)
        snapshots = [*map(self.release, range(oldest_retained, latest.number)), latest]
        snapshots += filter(None, [self.unfinished_draft()])
        versions = [
            version for snapshot in snapshots for version in snapshot.versions.values()
        ]
        referenced = {
            files.join(version.folder, path)
            for version in versions
            for path in version.parts
        }
        ancestors = {
            str(parent) for path in referenced for parent in PurePosixPath(path).parents
        }

        def find_unreferenced(folder: str) -> Iterator[str]:
            for name in files.list_names(self.spark, self.path(folder)):
                path = files.join(folder, name)
                if path in ancestors:
                    yield from find_unreferenced(path)
                elif "=" in name and path not in referenced:
                    yield self.path(path)

        table_dirs = sorted({version.folder for version in versions})
        return [
            path for table_dir in table_dirs for path in find_unreferenced(table_dir)
        ]

    def _drafts_after(self, base: Snapshot) -> str:
        return self.path("_drafts", f"{base.number + 1:09d}")

    def _listings(self, folder: str) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, folder)
            if name.endswith(".json")
        ]

    def _versions(self, path: str) -> dict[str, TableVersion]:
        manifest = json.loads(files.read_text(self.spark, path))
        return {name: TableVersion(**entry) for name, entry in manifest.items()}
