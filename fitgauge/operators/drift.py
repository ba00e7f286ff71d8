"""Feature drift between a model's training data and new data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgauge.functions.numeric import finite_or_null
from fitgauge.operators import curves
from fitgauge.operators.profile import union_tables

# Lower bound on a bin's fraction of rows, so the logarithm stays finite for empty bins.
MIN_BIN_FRACTION = 1e-4


def feature_drift(
    training: DataFrame, new: DataFrame, features: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute each dataset's finite and missing counts and two exact drift metrics per ``feature``.

    ``ks_distance`` is the Kolmogorov-Smirnov statistic, the largest difference between the CDFs.
    ``stability_index`` is the population stability index over ``n_bins`` equal-frequency bins of
    the training data. Both are null if either dataset has no finite value. The CDFs come from the
    cumulative counts of a ROC curve of training versus new rows, so no feature is sorted in a
    single task.
    """
    values = F.array(*map(finite_or_null, features)).alias("values")
    df = union_tables(
        {True: training.select(values), False: new.select(values)}, "is_positive"
    )
    ranked = df.select(
        "is_positive", F.posexplode("values").alias("place", "score")
    ).dropna()
    points = curves.curve_points(
        ranked.withColumn("score", F.col("score") + 0.0), ["place"]
    )
    distances = _distances(points.where("n_positive > 0 AND n_negative > 0"), n_bins)
    return (
        _count_feature_values(df, features)
        .join(distances, "place", "left")
        .drop("place")
    )


def _count_feature_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    conditions = {
        "n_train": "is_positive AND values[{}] IS NOT NULL",
        "n_new": "NOT is_positive AND values[{}] IS NOT NULL",
        "missing_train": "is_positive AND values[{}] IS NULL",
        "missing_new": "NOT is_positive AND values[{}] IS NULL",
    }
    feature_stats = (
        F.struct(
            F.lit(i).alias("place"),
            F.lit(feature).alias("feature"),
            *(
                F.count_if(F.expr(sql.format(i))).alias(name)
                for name, sql in conditions.items()
            ),
        )
        for i, feature in enumerate(features)
    )
    return df.agg(F.array(*feature_stats).alias("features")).select(
        F.inline("features")
    )


def _distances(points: DataFrame, n_bins: int) -> DataFrame:
    """Compute KS and PSI. A bin ends where the training CDF reaches a multiple of 1/``n_bins``."""
    n_below = "(n_positive - tp)"
    n_at_or_below = "(n_positive - tp + positives)"
    cdfs = points.where("threshold IS NOT NULL").selectExpr(
        "place",
        f"{n_at_or_below} / n_positive AS train",
        "(n_negative - fp + negatives) / n_negative AS new",
        f"least({n_at_or_below} * {n_bins} div n_positive, {n_bins - 1})"
        f" > {n_below} * {n_bins} div n_positive AS ends_bin",
    )
    edges = "sort_array(collect_list(if(ends_bin, array(train, new), null)))"
    stats_df = cdfs.groupBy("place").agg(
        F.expr("max(abs(train - new)) AS ks_distance"),
        F.expr(f"concat(array(array(0D, 0D)), {edges}, array(array(1D, 1D))) AS edges"),
    )
    train, new = (
        f"greatest(edges[i][{j}] - edges[i - 1][{j}], {MIN_BIN_FRACTION}D)"
        for j in (0, 1)
    )
    merge_sql = f"(total, i) -> total + ({train} - {new}) * ln({train} / {new})"
    psi_sql = (
        f"aggregate(sequence(1, size(edges) - 1), 0D, {merge_sql}) AS stability_index"
    )
    return stats_df.selectExpr("place", "ks_distance", psi_sql)
