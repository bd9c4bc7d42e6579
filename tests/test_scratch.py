"""Tests for scratch folders and concurrent jobs."""

from types import SimpleNamespace

import pytest

from tallyhouse.scratch import materialize, scratch_path, scratch_scope
from tallyhouse.session import parallel_map
from tallyhouse.sources import files


def test_scratch_scope_removes_only_its_own_folders(spark):
    def write_scratch_file() -> str:
        return materialize(spark.range(0, 1, 1, 1)).inputFiles()[0]

    unscoped_path = write_scratch_file()
    with scratch_scope():
        scoped_path = write_scratch_file()
        with scratch_scope(keep=True):
            retained_path = write_scratch_file()
    assert [
        files.exists(spark, path)
        for path in (unscoped_path, scoped_path, retained_path)
    ] == [True, False, True]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}))


def test_parallel_map_preserves_order_and_inherits_local_properties(spark):
    def run_action(num_rows: int) -> tuple:
        return spark.range(num_rows).count(), spark.sparkContext.getLocalProperty(
            "owner"
        )

    spark.sparkContext.setLocalProperty("owner", "test")
    results = parallel_map(spark, run_action, [2, 1])
    spark.sparkContext.setLocalProperty("owner", None)
    assert results == [(2, "test"), (1, "test")]
