"""Curves with a fixed number of points, computed in two scans without shuffling the input rows.

The first scan computes each group's score quantiles and the second counts the rows between them.
The output has the same schema as :func:`fitgauge.operators.curves.curve_points`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitgauge.operators.curves import outcome_counts
from fitgauge.operators.lookup import MAX_BROADCAST_BYTES, GroupLookup
from fitgauge.operators.quantiles import group_quantiles, with_bucket_index

BYTES_PER_CUT = 8


def binned_points(
    ranked: DataFrame, by: Sequence[str] = (), n_cuts: int = 1000
) -> DataFrame:
    """Compute points for estimating curve areas by binning scores between adjacent cut points.

    Half of the cuts are quantiles of the positives and half of the negatives, and a score equal to
    a cut gets its own bin. No merged bin therefore holds more than about 2 / ``n_cuts`` of either
    class, regardless of class imbalance or ties. With 1,000 cuts, the error is at most 0.002 for
    the ROC area and 0.02 for the precision-recall area.
    """
    cuts_per_class = n_cuts // 2
    probabilities = [i / cuts_per_class for i in range(1, cuts_per_class + 1)]
    cuts = (
        group_quantiles(ranked, "score", probabilities, [*by, "is_positive"])
        .groupBy(*by)
        .agg(
            F.sort_array(
                F.array_distinct(F.flatten(F.collect_list("quantiles")))
            ).alias("cuts")
        )
    )
    bucketed = with_bucket_index(
        _build_cuts_lookup(cuts, by, n_cuts).attach(ranked), "score", "cuts", n_cuts
    )
    on_cut = F.expr("get(cuts, place - 1) <=> score").alias("on_cut")
    bins = bucketed.groupBy(*by, "place", on_cut).agg(
        F.min("score").alias("threshold"), *outcome_counts()
    )
    index = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("threshold")))
    return _with_cumulative_counts(bins.withColumn("point_index", index), by)


def evenly_spaced_points(
    ranked: DataFrame, by: Sequence[str] = (), n_points: int = 1000
) -> DataFrame:
    """Return a starting point plus ``n_points`` points per group at evenly spaced score quantiles.

    Thresholds are approximate quantiles and may repeat; the counts at each one are exact.
    """
    probabilities = [i / n_points for i in range(n_points)]
    quantiles = group_quantiles(ranked, "score", probabilities, by)
    lookup = _build_cuts_lookup(
        quantiles.select(*by, F.col("quantiles").alias("cuts")), by, n_points
    )
    bucketed = with_bucket_index(lookup.attach(ranked), "score", "cuts", n_points)
    point_index = (n_points + 1 - F.col("place")).alias("point_index")
    counts = bucketed.groupBy(*by, point_index).agg(*outcome_counts())
    thresholds = F.array_prepend(F.reverse("cuts"), F.lit(None).cast("double"))
    points = (
        lookup.table.select(
            *by, F.posexplode(thresholds).alias("point_index", "threshold")
        )
        .withColumns({"positives": F.lit(0), "negatives": F.lit(0)})
        .unionByName(counts, allowMissingColumns=True)
        .groupBy(*by, "point_index")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("threshold", "positives", "negatives")
            )
        )
    )
    return _with_cumulative_counts(points, by)


def _build_cuts_lookup(cuts: DataFrame, by: Sequence[str], n_cuts: int) -> GroupLookup:
    return GroupLookup(
        cuts, by, max_rows=MAX_BROADCAST_BYTES // (BYTES_PER_CUT * n_cuts)
    )


def _with_cumulative_counts(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add cumulative counts and totals. A window is safe because points per group are bounded."""
    running_window = Window.partitionBy(*by).orderBy("point_index")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return points.select(
        *by,
        "point_index",
        "threshold",
        "positives",
        "negatives",
        F.sum("positives").over(running_window).alias("tp"),
        F.sum("negatives").over(running_window).alias("fp"),
        F.sum("positives").over(group_window).alias("n_positive"),
        F.sum("negatives").over(group_window).alias("n_negative"),
    )
