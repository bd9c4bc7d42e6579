"""Training data preparation for iterative fitting, and the shared classifier interfaces."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

from tallyhouse.scratch import checkpoint

LABEL = "label_index"
PREDICTION = "predicted_index"

# Training runs hundreds of jobs, so partitions must amortise task overhead yet fit in executor
# memory. Between these two sizes, partition count and partition size grow at the same rate.
SMALL_TASK_ROWS = 40_000
LARGE_TASK_ROWS = 500_000


def as_vector(columns: Iterable[Column | str]) -> Column:
    """Assemble numeric columns into the ``features`` vector that MLlib expects."""
    return array_to_vector(array(*columns)).alias("features")


def checkpoint_deterministic(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Partition and sort deterministically by ``keys``, then drop the keys and checkpoint.

    MLlib's random draws depend on partition and row position, so a seeded fit is reproducible only
    on the same layout. Checkpointing also truncates the lineage that each iteration would ship.
    """
    num_partitions = math.ceil(
        max(1, math.sqrt(row_count / SMALL_TASK_ROWS), row_count / LARGE_TASK_ROWS)
    )
    return checkpoint(
        df.repartition(num_partitions, *keys).sortWithinPartitions(*keys).drop(*keys)
    )


@dataclass(frozen=True)
class TrainingSet:
    """Partitioned training data with non-null double features and a zero-based ``label_index``."""

    rows: DataFrame
    features: Sequence[str]
    row_count: int
    class_count: int

    def for_mllib(self, features: Iterable[Column | str]) -> DataFrame:
        """Select a ``features`` vector and a ``label`` with the class count in its metadata."""
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": self.class_count}}
        label = col(LABEL).cast("double").alias("label", metadata=label_metadata)
        return self.rows.select(as_vector(features), label)


class FittedClassifier(Protocol):
    """A trained classification model."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_index`` and its ``probability`` to a DataFrame of features."""


class Classifier(Protocol):
    """An estimator that holds the hyperparameters for one type of classifier."""

    def fit(self, training_set: TrainingSet) -> FittedClassifier:
        """Fit a model to the training set."""
