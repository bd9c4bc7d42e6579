"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_temp_dirs: ContextVar[list[files.TemporaryFolder] | None] = ContextVar(
    "scratch", default=None
)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession, name: str = "rows") -> str:
    """Return an unused path in a new temporary directory that is deleted on application exit."""
    temp_dir = files.TemporaryFolder(spark, _shared_folder(spark))
    if (temp_dirs := _scoped_temp_dirs.get()) is not None:
        temp_dirs.append(temp_dir)
    return files.join(temp_dir.path, name)


@contextmanager
def scratch_scope(keep: bool = False) -> Iterator[None]:
    """On exit, delete scratch directories created in the block, including via ``parallel_map``.

    If ``keep`` is set, they are retained until the application ends, even inside an outer scope.
    """
    temp_dirs: list[files.TemporaryFolder] = []
    token = _scoped_temp_dirs.set(None if keep else temp_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within the block, have Spark delete each query's shuffle files as soon as it completes.

    Otherwise they remain until garbage collection. Use this for queries whose results are stored.
    """
    previous = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous)


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, file_rows: int | None = None
) -> DataFrame:
    """Write a DataFrame to temporary Parquet and read it back, optionally in another session.

    This truncates lineage like a checkpoint. It also enables column pruning and gives the planner
    accurate size statistics, so the result is broadcast exactly when it is small enough.

    Args:
        file_rows: Maximum rows per file. A scan packs at most 32 files into a task by default,
            so this bounds the rows per downstream task regardless of compression ratio.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark)
    rows.write.options(compression="zstd", maxRecordsPerFile=file_rows or 0).parquet(
        path
    )
    return spark.read.schema(rows.schema).parquet(path)


def write_report(rows: DataFrame, name: str, path: str | None = None) -> str:
    """Write the full report as Parquet to a new path (scratch by default) and return the path."""
    path = path or scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly create a reliable checkpoint, preserving partitioning and row order."""
    spark = rows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        with scratch_scope(keep=True):
            spark.sparkContext.setCheckpointDir(scratch_path(spark, "checkpoints"))
    return rows.checkpoint()
