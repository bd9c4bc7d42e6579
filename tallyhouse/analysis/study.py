"""Run correlation, classification and clustering as one job and store the results together."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tallyhouse import config
from tallyhouse.analysis import classification, clustering, correlations
from tallyhouse.analysis.classification import Holdout, TrainingSet
from tallyhouse.analysis.selection import latest_years
from tallyhouse.models.examples import Classifier
from tallyhouse.models.forest import RandomForest
from tallyhouse.models.kmeans import RestartedKMeans
from tallyhouse.operators.columns import available
from tallyhouse.operators.merging import union_all
from tallyhouse.session import parallel_map, run_concurrently, create_small_dataframe
from tallyhouse.sources.delivery import Delivery
from tallyhouse.warehouse import mart_tables, marts
from tallyhouse.warehouse.staging import Staging
from tallyhouse.warehouse.star import DeliveryStarSchema
from tallyhouse.warehouse.store import Transaction, Snapshot, Table, Warehouse

SUMMARY_TABLE = "study_summary"
_SUMMARY_TYPES = {
    "rows_analysed": "bigint",
    "rows_correlated": "bigint",
    "strongest_r": "double",
    "rows_classified": "bigint",
    "class_count": "bigint",
    "holdout_rows": "bigint",
    "rows_clustered": "bigint",
    "holdout_accuracy": "double",
    "inertia": "double",
}

Metrics = dict[str, float | None]


@dataclass(frozen=True)
class StudySettings:
    """Study parameters. Holdout evaluation always uses ``forest``, whichever model scores best."""

    years: int = config.STUDY_YEARS
    max_fit_rows: int = classification.MAX_FIT_ROWS
    models: Mapping[str, Classifier] = field(
        default_factory=lambda: classification.MODELS
    )
    forest: RandomForest = RandomForest()
    kmeans: RestartedKMeans = RestartedKMeans()
    clusters: int = clustering.CLUSTERS
    elbow_sizes: Sequence[int] = clustering.ELBOW_SIZES


def run_study(
    features: DataFrame, output: Warehouse, settings: StudySettings = StudySettings()
) -> Snapshot:
    """Analyse the latest years of a feature table and publish all result tables atomically.

    Analysis columns missing from the table are skipped. An analysis with too few rows writes empty
    tables and leaves its metric in ``study_summary`` null.
    """
    draft = output.draft()
    rows = _write_table(draft, "latest_years", latest_years(features, settings.years))
    summary: Metrics = {"rows_analysed": rows.count()}
    analyses = (_run_correlation, _run_classification, _run_clustering)
    for metrics in parallel_map(
        draft.spark, lambda analysis: analysis(draft, rows, settings), analyses
    ):
        summary |= metrics
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _SUMMARY_TYPES.items())
    _write_table(
        draft,
        SUMMARY_TABLE,
        create_small_dataframe(draft.spark, [map(summary.get, _SUMMARY_TYPES)], schema),
    )
    return draft.publish()


def run_area_study(
    delivery: Delivery,
    scope: config.Scope,
    output: Warehouse,
    settings: StudySettings = StudySettings(),
) -> Snapshot:
    """Build one area's feature table directly from the sources, store it and run the study."""
    draft = output.draft()
    star = DeliveryStarSchema(Staging(output.spark, delivery, scope))
    draft.replace(mart_tables.FINAL, marts.build_final_features(star))
    return run_study(draft.publish().read(mart_tables.FINAL.name), output, settings)


def summarize_results(results: Snapshot) -> DataFrame:
    """Return a study's key metrics in long format, each with its sample size ``n``.

    Exact metrics are in ``value``, and those that depend on a randomized fit in ``fitted_value``.
    """
    summary = results.read(SUMMARY_TABLE).first()
    n_classified = summary.rows_classified
    n_clustered = summary.rows_clustered
    pair_expr = "concat_ws('|', vote_column, socio_column)"
    exact_specs = (
        ("pearson", "pearson_matrix", "true", pair_expr, "n", "max(r)"),
        ("spearman", "spearman_matrix", "true", pair_expr, "n", "max(rho)"),
        ("slope", "linear_trends", "true", "x_column", "n", "max(slope)"),
        (
            "label_rows",
            "class_counts",
            "kept",
            config.TARGET,
            n_classified,
            "max(row_count)",
        ),
        (
            "variance_share",
            "pca_components",
            "true",
            "component",
            n_clustered,
            "max(variance_share)",
        ),
    )
    accuracy_filter = "row_kind = 'accuracy'"
    forest_literal = "'random_forest'"
    fitted_specs = (
        (
            "mean_accuracy",
            "compare_models",
            "true",
            "model",
            n_classified,
            "max(mean_accuracy)",
        ),
        (
            "holdout_accuracy",
            "forest_report",
            accuracy_filter,
            forest_literal,
            n_classified,
            "max(f1_score)",
        ),
        (
            "importance",
            "feature_importances",
            "true",
            "feature",
            n_classified,
            "max(importance)",
        ),
        ("inertia", "kmeans_elbow", "true", "k", n_clustered, "max(inertia)"),
        (
            "cluster_size",
            "kmeans_clusters",
            "true",
            "cluster_id",
            n_clustered,
            "count(*)",
        ),
    )

    def aggregate_metrics(value_col: str, specs: Sequence[tuple]) -> DataFrame:
        return union_all(
            results.read(table)
            .filter(condition)
            .groupBy(
                lit(finding).alias("finding"), expr(f"string({item})").alias("item")
            )
            .agg(
                expr(f"bigint(max({n})) AS n"),
                expr(f"double({agg_expr}) AS {value_col}"),
            )
            for finding, table, condition, item, n, agg_expr in specs
            if table in results.versions
        )

    exact_df = aggregate_metrics("value", exact_specs)
    fitted_df = aggregate_metrics("fitted_value", fitted_specs)
    return exact_df.unionByName(fitted_df, allowMissingColumns=True)


def _write_table(draft: Transaction, name: str, rows: DataFrame) -> DataFrame:
    draft.replace(Table(name, "study"), rows)
    return draft.read(name)


def _write_tables(draft: Transaction, **builders: Callable[[], DataFrame]) -> None:
    parallel_map(
        draft.spark, lambda name: _write_table(draft, name, builders[name]()), builders
    )


def _compute_metric(draft: Transaction, table: str, agg_expr: Column) -> float | None:
    return draft.read(table).agg(agg_expr).first()[0]


def _run_correlation(
    draft: Transaction, rows: DataFrame, settings: StudySettings
) -> Metrics:
    vote_cols = available(rows, config.VOTE_COLUMNS)
    socio_cols = available(rows, config.SOCIO_COLUMNS)
    if not vote_cols or not socio_cols:
        return {"rows_correlated": 0}
    matrix = _write_table(
        draft,
        "pearson_matrix",
        correlations.pearson_matrix(rows, vote_cols, socio_cols),
    )
    _write_table(draft, "top_correlations", correlations.strongest(matrix))
    _write_table(
        draft,
        "spearman_matrix",
        correlations.spearman_matrix(rows, vote_cols, socio_cols),
    )
    if trends := [
        trend
        for trend in correlations.TRENDS
        if set(trend.columns) <= set(rows.columns)
    ]:
        trend_lines = _write_table(
            draft, "linear_trends", correlations.linear_trends(rows, trends)
        )
        _write_table(draft, "trend_points", correlations.trend_points(trend_lines))
        _write_table(draft, "trend_scatter", correlations.trend_scatter(rows, trends))
    rows_correlated, strongest_r = matrix.agg(F.max("n"), F.max(F.abs("r"))).first()
    return {"rows_correlated": rows_correlated, "strongest_r": strongest_r}


def _run_classification(
    draft: Transaction, rows: DataFrame, settings: StudySettings
) -> Metrics:
    feature_cols = available(rows, config.MODEL_FEATURES)
    training_set = TrainingSet.prepare(
        rows, feature_cols, max_fit_rows=settings.max_fit_rows
    )

    def compare_models() -> None:
        comparison = classification.Comparison.run(training_set, settings.models)
        _write_table(draft, "compare_models", comparison.scores)
        _write_table(draft, "model_accuracy_boxes", comparison.boxes)

    def evaluate_holdout() -> None:
        holdout = Holdout.run(training_set, settings.forest)
        _write_table(draft, "forest_report", holdout.report())
        importances = classification.feature_importances(draft.spark, holdout.model)
        _write_table(draft, "feature_importances", importances)

    _write_table(draft, "class_counts", training_set.classes)
    _write_table(draft, "rare_labels", training_set.rare_labels)
    run_concurrently(draft.spark, compare_models, evaluate_holdout)
    accuracy = F.max(when(col("row_kind") == "accuracy", col("f1_score")))
    return {
        "rows_classified": training_set.row_count,
        "class_count": training_set.class_count,
        "holdout_rows": math.ceil(training_set.row_count * classification.TEST_SHARE),
        "holdout_accuracy": _compute_metric(draft, "forest_report", accuracy),
    }


def _run_clustering(
    draft: Transaction, rows: DataFrame, settings: StudySettings
) -> Metrics:
    points = clustering.Points.prepare(rows, available(rows, config.CLUSTER_FEATURES))
    fits_by_k = points.fit_centres(
        sorted({*settings.elbow_sizes, settings.clusters}), settings.kmeans
    )
    clusters = points.assign(fits_by_k.get(settings.clusters))
    pca = points.axes()
    _write_tables(
        draft,
        kmeans_elbow=lambda: points.elbow(fits_by_k),
        kmeans_clusters=clusters.members,
        cluster_profiles=clusters.profiles,
        cluster_label_mix=clusters.label_mix,
        pca_components=pca.loadings,
        pca_projection=pca.projection,
        cluster_map=lambda: pca.cluster_map(clusters),
    )
    return {
        "rows_clustered": points.scaler.row_count,
        "inertia": _compute_metric(draft, "kmeans_clusters", F.sum("squared_distance")),
    }
