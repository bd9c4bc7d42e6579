"""Helpers for tasks that process Arrow batches with bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 * 2**20


def release_memory() -> None:
    """Release unused Arrow memory to the OS. A Python worker would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly on row boundaries, into about ``BLOCK_BYTES`` of ``column`` each."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        )
        if len(cumulative_bytes):
            byte_offsets = np.linspace(
                0, cumulative_bytes[-1], cumulative_bytes[-1] // BLOCK_BYTES + 2
            )
            split_indices = np.unique(
                np.searchsorted(cumulative_bytes, byte_offsets, "right")
            )
            for start, end in pairwise(split_indices):
                yield batch[start:end]
                release_memory()


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def run_ids(starts: np.ndarray, length: int) -> np.ndarray:
    """Return the run id for each of ``length`` rows, given the start index of each run."""
    return np.repeat(
        np.arange(len(starts), dtype=np.int32), np.diff(starts, append=length)
    )
