"""Clustering jobs for the unlabelled table.

Every job reads the first four features, unscaled, and skips rows with an invalid feature. Clusters
are numbered from 0 in ascending order of their centres, so cluster IDs are stable across runs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitgauge.execution import cached_for_training
from fitgauge.jobs.common import (
    evaluate_many,
    evaluate_one,
    evaluation_of,
    fit_many,
    fit_one,
    attach_evaluation,
    select_scored_rows,
)
from fitgauge.models import diagnostics
from fitgauge.models.silhouette import with_silhouette
from fitgauge.operators.profile import union_tables
from fitgauge.plans.experiments import STANDARD_EXPERIMENTS, STANDARD_FEATURES
from fitgauge.sources.small import SmallTable, small_frame
from fitgauge.sources.tables import read_table

MODELS = ("kmeans", "bisecting_kmeans", "gaussian_mixture")
CENTER_COLUMNS = ", ".join(f"center_{i} double" for i in range(STANDARD_FEATURES))


def kmeans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit k-means with k=2 and return each row's cluster and squared distance to its centre."""
    evaluation = evaluate_one(spark, data_dir, "kmeans", output_dir)
    return select_scored_rows(
        evaluation, "row_id", F.col("prediction").alias("cluster"), "squared_distance"
    )


def bisecting_kmeans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit two levels of bisecting k-means and return each row's top-level branch and cluster."""
    evaluation = evaluate_one(spark, data_dir, "bisecting_kmeans", output_dir)
    cluster = F.col("prediction")
    branch = F.get(F.lit(evaluation.model.stage.branches()), cluster)
    return select_scored_rows(
        evaluation, "row_id", branch.alias("branch"), cluster.alias("cluster")
    )


def gaussian_mixture(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a two-component Gaussian mixture; return each row's cluster and cluster 1 probability."""
    evaluation = evaluate_one(spark, data_dir, "gaussian_mixture", output_dir)
    output_exprs = "prediction AS cluster", "probabilities[1] AS probability"
    return select_scored_rows(evaluation, "row_id", *map(F.expr, output_exprs))


def clustering_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the three clustering models and return the size and centre of every cluster.

    The Gaussian mixture also has weights and a total log-likelihood, and its published report
    includes covariances.
    """
    evaluations = evaluate_many(spark, data_dir, MODELS, output_dir).evaluations
    rows = []
    for name, evaluation in evaluations.items():
        k, log_likelihood = map(evaluation.report.metrics.get, ("k", "log_likelihood"))
        centers = diagnostics.center_points(evaluation.model)
        for cluster, n, _, weight in evaluation.report.tables["clusters"].rows:
            rows.append(
                (name, cluster, k, n, *centers[cluster], weight, log_likelihood)
            )
    size_fields = "model string, cluster int, k int, n bigint"
    schema = f"{size_fields}, {CENTER_COLUMNS}, weight double, log_likelihood double"
    return attach_evaluation(small_frame(spark, schema, rows), evaluations)


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's silhouette score under each model, comparable across models.

    Adds the mean ``silhouette`` and a per-cluster ``silhouettes`` table to each model's report.
    """
    evaluations = evaluate_many(spark, data_dir, MODELS).evaluations
    dfs_by_model = {}
    for name, evaluation in evaluations.items():
        assignments_df = evaluation.scored.withColumn("cluster", F.col("prediction"))
        silhouette_df = with_silhouette(assignments_df, STANDARD_FEATURES)
        means = dict(silhouette_df.rollup("cluster").avg("silhouette").collect())
        evaluation.report.metrics["silhouette"] = means.pop(None)
        by_cluster = SmallTable("cluster int, silhouette double", sorted(means.items()))
        evaluation.report.tables["silhouettes"] = by_cluster
        evaluation.publish(name)
        dfs_by_model[name] = silhouette_df.select("row_id", "cluster", "silhouette")
    return attach_evaluation(union_tables(dfs_by_model, "model"), evaluations)


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's cluster sizes; a tiny or empty cluster may indicate a poor fit."""
    report_df = clustering_report(spark, data_dir)
    evaluations = {name: evaluation_of(report_df, name) for name in MODELS}
    return attach_evaluation(
        report_df.select("model", "k", "cluster", "n"), evaluations
    )


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster centre coordinates of both k-means variants in long format."""
    models = fit_many(spark, data_dir, ("kmeans", "bisecting_kmeans"))
    centers = {
        name: diagnostics.centers(model).to_frame(spark)
        for name, model in models.items()
    }
    return union_tables(centers, "model")


def gmm_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the Gaussian mixture's component weights and total log-likelihood."""
    evaluation = evaluate_one(spark, data_dir, "gaussian_mixture", output_dir)
    log_likelihood = F.lit(evaluation.report.metrics["log_likelihood"]).alias(
        "log_likelihood"
    )
    return attach_evaluation(
        evaluation.report["clusters"].select("cluster", "weight", log_likelihood),
        evaluation,
    )


def gmm_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the means and covariances of the Gaussian mixture's components in long format."""
    model = fit_one(spark, data_dir, "gaussian_mixture")
    return diagnostics.mixture_components(model).to_frame(spark)


def cluster_count_sweep(
    spark: SparkSession, data_dir: str, cluster_counts: Sequence[int] = (2, 3, 4, 5, 6)
) -> DataFrame:
    """Fit k-means for each cluster count, so that k can be chosen by the elbow method on ``sse``.

    All values of k share the same passes over the data, so the sweep costs little more than one fit.
    """
    experiment = STANDARD_EXPERIMENTS["kmeans"]
    df = read_table(spark, data_dir, experiment.table)
    inputs = experiment.inputs(df)
    estimator = experiment.learner().fitter()
    with cached_for_training(df, inputs.columns) as cached_df:
        points = inputs.usable_rows(cached_df).select(
            inputs.vector(cached_df).alias("features")
        )
        solutions = estimator.sweep(points, cluster_counts)
    rows = (
        (k, cluster, int(solution.sizes[cluster]), solution.costs[cluster], *center)
        for k, solution in zip(cluster_counts, solutions)
        for cluster, center in enumerate(solution.centers)
    )
    return small_frame(
        spark, f"k int, cluster int, n bigint, sse double, {CENTER_COLUMNS}", rows
    )
