"""Confusion matrices and the rates derived from them.

Scored rows are pre-aggregated into matrix cells before the shuffle, and all metrics are computed
from those cells. No task has to hold all of a model's cells or classes, even if every row has a
distinct prediction.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitgauge.functions.numeric import all_of, as_double, finite_or_null, is_finite
from fitgauge.functions.rates import rate, rate_columns
from fitgauge.operators.lookup import GroupLookup

MULTICLASS_METRICS = (
    "accuracy",
    "weighted_f1",
    "weighted_precision",
    "weighted_recall",
)


def positive_labels(
    scored: DataFrame, by: Sequence[str] = (), label: str = "label"
) -> GroupLookup:
    """Build a lookup of each group's ``positive_label``, defined as its largest finite label.

    This lets models that encode their classes as 0/1, -1/1 or 1/2 share one prediction log.
    """
    labels_df = scored.groupBy(*by).agg(
        F.max(finite_or_null(label) + 0.0).alias("positive_label")
    )
    return GroupLookup(labels_df, by)


def confusion_cells(
    scored: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Count rows as ``n`` per observed ``label`` and ``prediction`` pair. Supports streaming."""
    cell_keys = as_double(label).alias("label"), as_double(prediction).alias(
        "prediction"
    )
    valid_df = scored.where(is_finite(label) & is_finite(prediction))
    return valid_df.groupBy(*by, *cell_keys).agg(F.count("*").alias("n"))


def binary_counts(
    cells: DataFrame, by: Sequence[str] = (), positive: float | Column = 1.0
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn`` and ``tn``. Any value other than ``positive`` is negative."""
    actual = F.col("label") == positive
    predicted = F.col("prediction") == positive
    return cells.groupBy(*by).agg(
        _count_where(actual & predicted).alias("tp"),
        _count_where(~actual & predicted).alias("fp"),
        _count_where(actual & ~predicted).alias("fn"),
        _count_where(~actual & ~predicted).alias("tn"),
    )


def binary_confusion(
    scored: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Compute each group's ``positive_label`` and its four confusion counts in one scan.

    The positive label is the group's largest label, including labels of rows with no prediction.
    """
    cell_keys = as_double(label).alias("label"), finite_or_null(prediction).alias(
        "prediction"
    )
    cells = (
        scored.where(is_finite(label))
        .groupBy(*by, *cell_keys)
        .agg(F.count("*").alias("n"))
    )
    classes = (
        _class_contributions(cells, by)
        .groupBy(*by, "label")
        .agg(*_sums("tp", "fp", "fn", "labelled"))
    )
    observed_label = F.when(F.col("labelled") > 0, F.col("label"))
    groups = classes.groupBy(*by).agg(
        F.max(observed_label).alias("positive_label"),
        *(F.max_by(count, observed_label).alias(count) for count in ("tp", "fp", "fn")),
        F.expr("sum(tp + fn) AS _n_rows"),
    )
    return _with_true_negatives(groups.where("_n_rows > 0"))


def class_counts_without_tn(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``tp``, ``fp`` and ``fn`` for each class that appears as a label or prediction."""
    return (
        _class_contributions(cells, by)
        .groupBy(*by, "label")
        .agg(*_sums("tp", "fp", "fn"))
    )


def class_counts(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute one-vs-rest ``tp``, ``fp``, ``fn`` and ``tn`` for each class.

    Group totals reuse the same shuffled cells. Spark broadcasts the totals if there are few groups.
    """
    counts = class_counts_without_tn(cells, by)
    aliases = {name: f"_of_{name}" for name in by}
    totals = (
        cells.groupBy(*by).agg(F.sum("n").alias("_n_rows")).withColumnsRenamed(aliases)
    )
    if not by:
        return _with_true_negatives(counts.withColumn("_n_rows", totals.scalar()))
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    )
    return _with_true_negatives(
        counts.join(totals, join_condition, "left").drop(*aliases.values())
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Append the nine rates to the result of :func:`binary_counts` or :func:`class_counts`."""
    return counts.select("*", *rate_columns())


def multiclass_summary(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, accuracy, and support-weighted F1, precision and recall.

    A class that is never predicted contributes a precision of 0.
    """
    support = F.col("tp") + F.col("fn")

    def weighted_average(name: str) -> Column:
        total = F.sum(support * F.coalesce(rate(name), F.lit(0.0)))
        return (total / F.sum(support)).alias(f"weighted_{name}")

    accuracy = F.sum("tp") / F.sum(support)
    return (
        class_counts_without_tn(cells, by)
        .groupBy(*by)
        .agg(
            F.coalesce(F.sum(support), F.lit(0)).alias("n_rows"),
            accuracy.alias("accuracy"),
            weighted_average("f1"),
            weighted_average("precision"),
            accuracy.alias("weighted_recall"),
        )
    )


def _class_contributions(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode each cell into its contributions to the actual and predicted class counts."""
    contributions_sql = """inline(array(
        named_struct('label', label, 'tp', hits, 'fp', 0L, 'fn', misses, 'labelled', n),
        named_struct('label', prediction, 'tp', 0L, 'fp', misses, 'fn', 0L, 'labelled', 0L)))"""
    outcomes = {
        "hits": "if(label = prediction, n, 0L)",
        "misses": "if(label != prediction, n, 0L)",
    }
    outcomes_df = cells.withColumns(
        {name: F.expr(sql) for name, sql in outcomes.items()}
    )
    return outcomes_df.select(*by, F.expr(contributions_sql))


def _with_true_negatives(counts: DataFrame) -> DataFrame:
    return counts.withColumn("tn", F.expr("_n_rows - tp - fp - fn")).drop("_n_rows")


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _count_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
