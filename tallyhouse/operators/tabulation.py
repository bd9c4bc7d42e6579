"""Long-format summary tables: cross-tabulations, group profiles and classification metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from tallyhouse.functions.numbers import ratio_or_zero
from tallyhouse.operators.columns import melt
from tallyhouse.scratch import materialize

GRID_STRIPES = 64
RANGE_EPSILON = 1e-9
SCORES = ("precision_score", "recall_score", "f1_score")


def crosstab(df: DataFrame, group: str, label: str) -> DataFrame:
    """Count rows per (group, label) pair, filling missing pairs with 0 and excluding nulls.

    Each output row has the pair's ``row_count``, the label's total across groups (``label_rows``)
    and the pair's percentage of its group (``share_percent``).
    """
    counts = materialize(
        df.dropna(subset=[group, label])
        .groupBy(group, label)
        .agg(count("*").alias("_rows"))
    )
    # Bucket the groups by hash so that no single task builds the whole cross product.
    groups = counts.groupBy(group).agg(F.sum("_rows").alias("_group_rows"))
    groups = groups.withColumn("_stripe", pmod(F.hash(group), lit(GRID_STRIPES)))
    labels = counts.groupBy(label).agg(F.sum("_rows").alias("label_rows"))
    labels = labels.withColumn(
        "_stripe", explode(sequence(lit(0), lit(GRID_STRIPES - 1)))
    )
    cells = groups.join(labels, "_stripe").join(counts, [group, label], "left")
    row_count = coalesce("_rows", lit(0))
    share = 100 * row_count / col("_group_rows")
    return cells.select(
        group,
        label,
        row_count.alias("row_count"),
        "label_rows",
        share.alias("share_percent"),
    )


def group_profiles(
    df: DataFrame, group: str, features: Sequence[str], decimals: int | None = None
) -> DataFrame:
    """Compute each feature's mean per group, excluding rows missing the group or any feature.

    ``normalized_value`` is the mean, min-max scaled to [0, 1] across groups. If ``decimals`` is
    set, the means are rounded half to even before scaling.
    """
    long_df = melt(
        df.dropna(subset=[group, *features]), [group], features, "feature", "_value"
    )
    # Clamp the mean to [min, max] so that it is exact for a constant feature.
    mean = least(greatest(avg("_value"), F.min("_value")), F.max("_value"))
    means_df = long_df.groupBy(group, "feature").agg(
        count("*").alias("row_count"),
        (mean if decimals is None else bround(mean, decimals)).alias("mean_value"),
    )
    feature_window = Window.partitionBy("feature")
    min_mean, max_mean = (
        agg_fn("mean_value").over(feature_window) for agg_fn in (F.min, F.max)
    )
    normalized = (col("mean_value") - min_mean) / (max_mean - min_mean + RANGE_EPSILON)
    return means_df.withColumn("normalized_value", normalized)


def classification_report(
    confusion_df: DataFrame, labels_df: DataFrame | None = None
) -> DataFrame:
    """Compute per-label precision, recall and F1, their macro and weighted averages, and accuracy.

    Args:
        confusion_df: Confusion matrix with ``truth``, ``prediction`` and ``count`` columns.
        labels_df: Single column of labels to report even if they never occur. Labels that never
            occur are excluded from the macro average.
    """
    counts_df = confusion_df.selectExpr(
        "stack(2, truth, count, 0L, if(truth = prediction, count, 0L), prediction, 0L, count, 0L)"
        " AS (label, support, predicted, correct)"
    )
    if labels_df is not None:
        counts_df = counts_df.union(labels_df.selectExpr("*", "0L", "0L", "0L"))
    totals = (F.sum(name).alias(name) for name in ("support", "predicted", "correct"))
    scores = {
        "precision_score": ratio_or_zero("correct", "predicted"),
        "recall_score": ratio_or_zero("correct", "support"),
        "f1_score": ratio_or_zero(
            2 * col("correct"), col("predicted") + col("support")
        ),
    }
    scores_df = materialize(counts_df.groupBy("label").agg(*totals).withColumns(scores))
    per_label_df = scores_df.select(
        lit("label").alias("row_kind"), "label", *SCORES, "support"
    )
    observed_df = scores_df.filter("support + predicted > 0")
    if observed_df.isEmpty():
        return per_label_df.filter(lit(False))

    support = F.sum("support")
    aggregators = {
        "macro": avg,
        "weighted": lambda score: F.sum(col(score) * col("support")) / support,
        "accuracy": lambda _: F.sum("correct") / support,
    }
    summary_rows = (
        struct(
            lit(kind).alias("row_kind"),
            lit("").alias("label"),
            *(agg_fn(score).alias(score) for score in SCORES),
            support.alias("support"),
        )
        for kind, agg_fn in aggregators.items()
    )
    summary_df = observed_df.agg(array(*summary_rows).alias("rows")).select(
        inline("rows")
    )
    return per_label_df.unionByName(summary_df)
