"""Evaluation reports for binary, multiclass, regression and clustering models."""

import math
from collections.abc import Callable, Iterator, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitgauge.functions.numeric import as_double, is_finite, log_loss
from fitgauge.functions.residuals import ERROR_METRICS, error_metrics, error_moments
from fitgauge.models import diagnostics
from fitgauge.models.fitted import FittedModel
from fitgauge.models.learners import CLASSIFICATION, CLUSTERING, REGRESSION
from fitgauge.models.trees import TREE_MODELS
from fitgauge.operators import confusion, curves
from fitgauge.operators.features import BINARY_LABELS
from fitgauge.operators.least_squares import NOISE_TOLERANCE
from fitgauge.sources.scratch import materialize
from fitgauge.sources.small import SmallTable, small_frame

BINARY, MULTICLASS = "binary", "multiclass"
METRICS = "metrics"
ENTRY_SCHEMA = "section string, scope string, metric string, value double"
RAW_AREAS = tuple(f"{area}_raw" for area in curves.AREAS)

# Size of a dense confusion matrix with 1,000 classes.
MAX_CELLS = 1_000_000

# Maps each clustering objective's metric name to its MLlib training summary attribute.
CLUSTERING_OBJECTIVES = {"sse": "trainingCost", "log_likelihood": "logLikelihood"}

MetricValues = dict[str, float | None]


class Report(Mapping[str, DataFrame]):
    """A model's evaluation results as named DataFrames, such as ``report["confusion"]``.

    ``metrics`` holds model-level metrics, and ``tables`` holds metrics per class, term or cluster;
    both are precomputed. Curves grow with the data, so they stay distributed. They are derived
    from materialized outcomes without rescoring the input rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        kind: str,
        n_rows: int,
        metrics: MetricValues,
        tables: dict[str, SmallTable],
        deferred: dict[str, Callable[[], DataFrame]] | None = None,
    ):
        self.spark = spark
        self.kind = kind
        self.n_rows = n_rows
        self.metrics = metrics
        self.tables = tables
        self._deferred = deferred or {}

    def __getitem__(self, name: str) -> DataFrame:
        if name == METRICS:
            return small_frame(
                self.spark, "metric string, value double", self.metrics.items()
            )
        if name in self.tables:
            return self.tables[name].to_frame(self.spark)
        return self._deferred[name]()

    def __iter__(self) -> Iterator[str]:
        return iter([METRICS, *self.tables, *self._deferred])

    def __contains__(self, name: object) -> bool:
        return name in list(self)

    def __len__(self) -> int:
        return 1 + len(self.tables) + len(self._deferred)

    def entries(self) -> Iterator[tuple[str, str, str, float | None]]:
        """Yield every precomputed metric as ``(section, scope, metric, value)``."""
        for metric, value in self.metrics.items():
            yield METRICS, "all", metric, None if value is None else float(value)
        for section, table in self.tables.items():
            for cell in table.cells():
                yield section, *cell

    def long_form(self, *sections: str) -> DataFrame:
        """Return the :meth:`entries` of the given sections (default: all) as one DataFrame."""
        rows = (
            entry for entry in self.entries() if not sections or entry[0] in sections
        )
        return small_frame(self.spark, ENTRY_SCHEMA, rows)

    def __str__(self) -> str:
        lines: dict[str, list[str]] = {}
        for section, scope, metric, value in self.entries():
            formatted = "null" if value is None else f"{value:.10g}"
            lines.setdefault(f"{section} {scope}", []).append(f"{metric}={formatted}")
        body = (f"  {heading}: {' '.join(values)}" for heading, values in lines.items())
        return "\n".join([f"{self.kind} report", *body])


def report_kind(model: FittedModel) -> str:
    """Binary for a classifier of exactly two classes or of a declared 0/1 task.

    Multiclass for any other classifier, and otherwise the model's family.
    """
    if model.family != CLASSIFICATION:
        return model.family
    return (
        BINARY
        if len(model.classes) == 2 or model.inputs.labels == BINARY_LABELS
        else MULTICLASS
    )


def positive_label(model: FittedModel) -> float:
    return 1.0 if model.inputs.labels == BINARY_LABELS else model.classes[-1]


def select_outcomes(model: FittedModel, scored_df: DataFrame) -> DataFrame:
    """Project a scored DataFrame to the columns needed for its report."""
    columns = {"prediction": F.col("prediction")}
    if model.inputs.label:
        columns["label"] = as_double(model.inputs.label)
    if report_kind(model) == BINARY:
        columns["score"] = model.ranking(scored_df, positive_label(model))
        if not model.has_margin:
            columns["raw_score"] = model.raw_score(positive_label(model))
    if model.family == CLUSTERING:
        for name in ("squared_distance", "log_density"):
            columns[name] = as_double(
                name if name in scored_df.columns else F.lit(None)
            )
    # With a plain projection, Spark would copy the scoring expressions into each downstream filter.
    outcome = F.struct(*(column.alias(name) for name, column in columns.items()))
    return scored_df.select(F.inline(F.array(outcome)))


def build_report(
    model: FittedModel,
    results: DataFrame,
    on_training_rows: bool = True,
    with_curves: bool = False,
    max_cells: int = MAX_CELLS,
) -> Report:
    """Build a model's report in one pass over the output of :func:`select_outcomes`.

    Fit statistics, such as the AIC, are included only when ``on_training_rows`` is true.
    """
    kind = report_kind(model)
    if kind == REGRESSION:
        return _regression_report(model, results, on_training_rows)
    if kind == CLUSTERING:
        return _clustering_report(model, results, on_training_rows)
    if kind == BINARY:
        return _binary_report(model, results, with_curves, max_cells)
    cells = SmallTable.collect(confusion.confusion_cells(results), 2, max_cells)
    return one_vs_rest_report(results.sparkSession, model, cells)


def one_vs_rest_report(
    spark: SparkSession, model: FittedModel, cells: SmallTable
) -> Report:
    """Build a multiclass report from confusion matrix cells, for any number of classes."""
    cells_df = _to_single_partition(cells, spark)
    summary_df = confusion.multiclass_summary(cells_df).select(
        *confusion.MULTICLASS_METRICS
    )
    tables = {
        "confusion": cells,
        "classes": SmallTable.collect(
            confusion.with_rates(confusion.class_counts(cells_df))
        ),
        "coefficients": diagnostics.coefficients(model),
        "importances": diagnostics.importances(model),
    }
    return Report(
        spark, MULTICLASS, _total(cells), _collect_single_row(summary_df), tables
    )


def _binary_report(
    model: FittedModel, results: DataFrame, with_curves: bool, max_cells: int
) -> Report:
    """Materialize the outcomes once and build a binary report from them.

    ROC and precision-recall AUC are computed for both the ranking score and the raw score. The two
    scores are identical for margin-based models.
    """
    spark = results.sparkSession
    positive = positive_label(model)
    counts_df = materialize(_with_outcome_counts(model, results))

    valid_df = counts_df.where(is_finite("prediction"))
    cells = valid_df.groupBy("label", "prediction").agg(F.sum("n").alias("n"))
    cells = SmallTable.collect(cells, 2, max_cells)
    totals_df = confusion.binary_counts(
        _to_single_partition(cells, spark), positive=positive
    )

    score_cols = (name for name in ("score", "raw_score") if name in results.columns)
    rankings = [
        curves.prepare_ranking_input(counts_df, col, ["n"], positive)
        for col in score_cols
    ]
    areas = [curves.ranking_areas(ranking_df, weight="n") for ranking_df in rankings]
    metrics = _collect_single_row(confusion.with_rates(totals_df))
    metrics |= zip((*curves.AREAS, *RAW_AREAS), (*areas[0], *areas[-1]))

    @cache
    def get_curve_points() -> DataFrame:
        points_df = curves.curve_points(rankings[0], numbered=True, weight="n")
        return materialize(points_df) if with_curves else points_df

    if with_curves:
        get_curve_points()
    tables = {
        "confusion": cells,
        "coefficients": diagnostics.coefficients(model),
        "importances": diagnostics.importances(model),
    }
    deferred = {
        "roc": lambda: curves.roc_curve(get_curve_points()),
        "precision_recall": lambda: curves.precision_recall_curve(get_curve_points()),
    }
    return Report(spark, BINARY, _total(cells), metrics, tables, deferred)


def _with_outcome_counts(model: FittedModel, results: DataFrame) -> DataFrame:
    """Add a column ``n`` with the number of input rows each outcome represents.

    Tree models give many rows the same score, so their outcomes are aggregated. Other models
    produce mostly distinct scores, so aggregating would add a shuffle with little benefit.
    """
    if isinstance(model.stage, TREE_MODELS):
        return results.groupBy(results.columns).agg(F.count("*").alias("n"))
    return results.withColumn("n", F.lit(1))


def _regression_report(
    model: FittedModel, results: DataFrame, on_training_rows: bool
) -> Report:
    label = F.col("label")
    prediction = F.col("prediction")
    is_linear = isinstance(model.stage, diagnostics.LINEAR_REGRESSIONS)
    linear_aggs = _linear_aggregates(label, prediction) if is_linear else {}
    binomial_aggs = _binomial_aggregates(label, prediction) if is_linear else {}
    agg_exprs = (
        aggregate.alias(name)
        for name, aggregate in (linear_aggs | binomial_aggs).items()
    )
    moments_df = results.agg(*error_moments(label, prediction), *agg_exprs)
    mean = F.expr("label_anchor + label_offset AS label_mean")
    stats = _collect_single_row(
        moments_df.select(
            *error_metrics(), mean, "label_variance", *linear_aggs, *binomial_aggs
        )
    )
    metrics = {name: stats[name] for name in ERROR_METRICS}
    if is_linear:
        metrics |= {name: stats[name] for name in linear_aggs}
        metrics |= _fit_statistics(model, stats) if on_training_rows else {}
    tables = {
        "inference": diagnostics.inference(model),
        "importances": diagnostics.importances(model),
    }
    return Report(results.sparkSession, REGRESSION, stats["n_rows"], metrics, tables)


def _linear_aggregates(label: Column, prediction: Column) -> dict[str, Column]:
    return {
        "explained_variance": F.var_pop(prediction) + F.avg(prediction - label) ** 2,
        "min_residual": F.min(label - prediction),
        "max_residual": F.max(label - prediction),
    }


def _binomial_aggregates(label: Column, prediction: Column) -> dict[str, Column]:
    return {
        "binomial_deviance": 2 * F.sum(log_loss(label == 1, prediction)),
        "has_binary_labels": F.every((label == 0) | (label == 1)),
    }


def _fit_statistics(model: FittedModel, stats: MetricValues) -> MetricValues:
    """Compute the AIC, deviances, dispersion, rank and degrees of freedom of a linear regression.

    For Gaussian errors and 0/1 outcomes, these are derived from the precomputed ``stats``. Other
    cases fall back to MLlib's training summary, which costs one pass over the data per statistic.
    """
    terms = diagnostics.fitted_terms(model)
    n = model.n_rows
    rank, mean = len(terms), stats["label_mean"]
    has_intercept = rank > len(model.inputs.terms)
    distribution = diagnostics.distribution(model)
    if distribution == "gaussian":
        mean_square = stats["label_variance"] + mean * mean
        deviance = (
            n * stats["mse"] if stats["mse"] > NOISE_TOLERANCE**2 * mean_square else 0.0
        )
        null_deviance = n * (stats["label_variance"] if has_intercept else mean_square)
        dispersion = deviance / (n - rank) if n > rank else None
        aic = (
            n * (math.log(2 * math.pi * deviance / n) + 1) + 2 + 2 * rank
            if deviance
            else None
        )
    elif distribution == "binomial" and stats["has_binary_labels"] and has_intercept:
        deviance = stats["binomial_deviance"]
        dispersion = 1.0
        null_deviance = (
            -2 * n * sum(prob * math.log(prob) for prob in (mean, 1 - mean) if prob)
        )
        aic = deviance + 2 * rank
    else:
        summary = model.stage.summary
        deviance = summary.deviance
        null_deviance = summary.nullDeviance
        dispersion = summary.dispersion
        aic = None if distribution == "tweedie" else summary.aic
    return {
        "aic": aic,
        "deviance": deviance,
        "null_deviance": null_deviance,
        "dispersion": dispersion,
        "rank": rank,
        "residual_dof": n - rank,
        "null_dof": n - has_intercept,
    }


def _clustering_report(
    model: FittedModel, results: DataFrame, on_training_rows: bool
) -> Report:
    totals_df = results.groupBy("prediction").agg(
        F.count("*").alias("n"),
        F.sum("squared_distance").alias("sse"),
        F.sum("log_density").alias("log_likelihood"),
    )
    cluster_stats = {row.prediction: row for row in totals_df.collect()}
    k = len(diagnostics.center_points(model)) or max(cluster_stats, default=-1) + 1
    metrics = {"k": k, "occupied_clusters": len(cluster_stats)}
    metrics |= _training_objective(model) if on_training_rows else {}
    for objective in CLUSTERING_OBJECTIVES:
        if sums := [
            row[objective]
            for row in cluster_stats.values()
            if row[objective] is not None
        ]:
            metrics[objective] = math.fsum(sums)

    clusters = []
    for cluster, weight in enumerate(getattr(model.stage, "weights", [None] * k)):
        row = cluster_stats.get(cluster, {"n": 0, "sse": None})
        clusters.append((cluster, row["n"], row["sse"], weight))
    tables = {
        "clusters": SmallTable(
            "cluster int, n bigint, sse double, weight double", clusters
        ),
        "centers": diagnostics.centers(model),
        "components": diagnostics.mixture_components(model),
    }
    n_rows = sum(row.n for row in cluster_stats.values())
    return Report(results.sparkSession, CLUSTERING, n_rows, metrics, tables)


def _training_objective(model: FittedModel) -> MetricValues:
    """Read the objective from the training summary, as MLlib has no per-row distance or density."""
    summary = model.stage.summary if getattr(model.stage, "hasSummary", False) else None
    attrs = {
        name: attr
        for name, attr in CLUSTERING_OBJECTIVES.items()
        if hasattr(summary, attr)
    }
    return {name: getattr(summary, attr) for name, attr in attrs.items()}


def _to_single_partition(cells: SmallTable, spark: SparkSession) -> DataFrame:
    """Coalesce a model's confusion matrix to one partition so computing rates needs no shuffle."""
    return cells.to_frame(spark).coalesce(1)


def _total(cells: SmallTable) -> int:
    return sum(n for _, _, n in cells.rows)


def _collect_single_row(df: DataFrame) -> MetricValues:
    return df.collect()[0].asDict()
