"""Per-row silhouette coefficients, computed without pairwise distances.

The mean squared distance from a point to a cluster's rows is its squared distance to the centroid
plus the cluster's variance, so only one aggregation and a projection are needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgauge.functions import algebra
from fitgauge.functions.numeric import as_double
from fitgauge.models.centers import squared_distance_array
from fitgauge.models.stages import POINT
from fitgauge.operators.features import FeatureChoice, Inputs
from fitgauge.sources.small import SmallTable


def with_silhouette(
    table: DataFrame,
    features: FeatureChoice,
    cluster: str = "cluster",
    max_clusters: int = 10_000,
) -> DataFrame:
    """Return the rows with valid features and a ``cluster`` ID, adding a ``silhouette`` column.

    The coefficient is (b - a) / max(a, b), where a is the mean squared distance to the other rows
    in the same cluster and b is the smallest mean squared distance to another cluster's rows. It is
    0 for singleton clusters or when both a and b are 0, and null if there is only one cluster.
    """
    inputs = Inputs.of(table, features)
    valid_df = (
        inputs.usable_rows(table)
        .dropna(subset=cluster)
        .withColumn(POINT, inputs.vector(table))
    )
    coordinates = algebra.elements(POINT, len(inputs.terms))
    # Avoid avg() on constant values, where it can introduce floating-point error.
    means = (f"if(min({x}) = max({x}), min({x}), avg({x}))" for x in coordinates)
    variance = algebra.total([f"var_pop({x})" for x in coordinates])
    agg_exprs = "count(*)", algebra.array(means), variance
    stats_df = valid_df.groupBy(cluster).agg(*map(F.expr, agg_exprs))
    cluster_stats = SmallTable.collect(stats_df, max_rows=max_clusters).rows
    if len(cluster_stats) < 2:
        return valid_df.drop(POINT).withColumn("silhouette", as_double(F.lit(None)))
    ids, sizes, centers, variances = zip(*cluster_stats)
    cluster_idx = (
        F.array_position(F.expr(algebra.numbers(ids)), as_double(cluster)).cast("int")
        - 1
    )
    mean_distances = F.zip_with(
        squared_distance_array(centers),
        F.expr(algebra.numbers(variances)),
        lambda sq_dist, var: sq_dist + var,
    )
    cluster_size = F.get(F.expr(algebra.numbers(sizes)), "_own")
    intra_dist = F.try_divide(
        F.get("_mean_distances", "_own") * cluster_size, cluster_size - 1
    )
    inter_dist = F.array_min(
        F.filter("_mean_distances", lambda _, i: i != F.col("_own"))
    )
    silhouette = F.coalesce(
        F.try_divide(inter_dist - intra_dist, F.greatest(intra_dist, inter_dist)),
        F.lit(0.0),
    )
    distances_df = valid_df.withColumns(
        {"_own": cluster_idx, "_mean_distances": mean_distances}
    )
    return distances_df.withColumn("silhouette", silhouette).drop(
        POINT, "_own", "_mean_distances"
    )
