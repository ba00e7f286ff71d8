"""Compare fitted models on the same rows, sharing scans across models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgauge.execution import cached
from fitgauge.functions.numeric import as_double
from fitgauge.functions.rates import COUNTS
from fitgauge.models.fitted import OUTPUT_COLUMNS, FittedModel
from fitgauge.operators import confusion, curves
from fitgauge.plans.reports import BINARY, positive_label, report_kind
from fitgauge.sources.small import SmallTable


def score_with_models(
    models: Mapping[str | int, FittedModel],
    table: DataFrame,
    model_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score a table with several supervised models in one scan, using only rows valid for all.

    Returns one row per input row and model: the ``keep`` columns, ``label``, the model name in
    ``model_col``, its ``prediction``, and a ranking ``score`` for binary classifiers.
    """
    label = as_double(next(iter(models.values())).inputs.label).alias("label")
    result_cols = [f"_model_{i}" for i in range(len(models))]
    for result_col, (name, model) in zip(result_cols, models.items()):
        scored = model.score_usable(table)
        score = as_double(F.lit(None))
        if report_kind(model) == BINARY:
            score = model.ranking(scored, positive_label(model))
        result = F.struct(
            F.lit(name).alias(model_col), "prediction", score.alias("score")
        )
        table = scored.withColumn(result_col, result).drop(*OUTPUT_COLUMNS)
    return table.select(*keep, label, F.inline(F.array(*result_cols)))


def compare_binary(
    scored: DataFrame, groups: DataFrame, pos_label: float = 1.0
) -> DataFrame:
    """Return ``n_rows``, confusion counts, rates and curve areas for each row of ``groups``.

    ``scored`` is the output of :func:`score_with_models`. ``groups`` is a small table of the
    grouping keys to report on; a group with no scored rows gets zero counts and null rates.
    """
    by, spark = groups.columns, scored.sparkSession
    with cached(scored):
        points = curves.curve_points(
            curves.prepare_ranking_input(scored, "score", by, pos_label), by
        )
        counts = confusion.binary_counts(
            confusion.confusion_cells(scored, by), by, pos_label
        )
        metrics_df = (
            groups.join(counts, by, "left")
            .join(curves.curve_areas(points, by).select(*by, *curves.AREAS), by, "left")
            .fillna(0, COUNTS)
            .withColumn("n_rows", F.expr(" + ".join(COUNTS)))
        )
        return SmallTable.collect(confusion.with_rates(metrics_df), len(by)).to_frame(
            spark
        )
