"""Multinomial naive Bayes trained incrementally on a stream.

Per-class row counts and feature sums are the model's sufficient statistics. They are the query's
only state, and the model is recomputed from them after every micro-batch.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitgauge.errors import NoUsableRowsError
from fitgauge.models.fitted import FittedModel
from fitgauge.models.learners import CLASSIFICATION
from fitgauge.models.naive_bayes import aggregate_class_totals
from fitgauge.models.softmax import LinearScoresModel
from fitgauge.models.stages import with_stage_columns
from fitgauge.operators.features import WHOLE_LABELS, FeatureChoice, Inputs
from fitgauge.streaming.running import StreamingJob, start_derived_table_stream

PRIOR = "prior"


def naive_bayes_inputs(
    df: DataFrame, features: FeatureChoice, label_col: str = "label"
) -> Inputs:
    """Build an input spec that requires non-negative features and integer class labels."""
    return Inputs.of(df, features, label_col, WHOLE_LABELS, non_negative=True)


def maintain_naive_bayes(
    stream: DataFrame,
    inputs: Inputs,
    work_dir: str,
    *,
    smoothing: float = 1.0,
    every: str | None = None,
) -> StreamingJob:
    """Maintain a model in ``<work_dir>/naive_bayes`` that matches a batch fit on all rows so far.

    The table has one row per ``label`` and ``term``, with the class's ``n_rows`` and ``log_value``:
    the log prior for the term ``prior``, otherwise the feature's log probability given the class.
    """
    totals = aggregate_class_totals(inputs.usable_rows(stream), inputs)
    compute_params = partial(
        _compute_parameters, terms=inputs.terms, smoothing=smoothing
    )
    return start_derived_table_stream(
        totals, compute_params, work_dir, "naive_bayes", every
    )


def as_model(params_df: DataFrame, inputs: Inputs) -> FittedModel:
    """Build a ``FittedModel`` from the stored parameters for scoring, evaluation and saving."""
    params_by_key = {(row.label, row.term): row for row in params_df.collect()}
    classes = tuple(sorted({label for label, _ in params_by_key}))
    if not classes:
        raise NoUsableRowsError("no usable row has arrived yet")
    terms = [*inputs.terms, PRIOR]
    estimates = [
        [params_by_key[label, term].log_value for term in terms] for label in classes
    ]
    stage = with_stage_columns(LinearScoresModel(estimates=estimates))
    n_rows = sum(params_by_key[label, PRIOR].n_rows for label in classes)
    return FittedModel("naive_bayes", CLASSIFICATION, inputs, stage, n_rows, classes)


def _compute_parameters(
    totals: DataFrame, terms: Sequence[str], smoothing: float
) -> DataFrame:
    """Compute log priors and feature log probabilities from ``totals`` (one row per class)."""
    smoothed_count = F.col("n_rows") + smoothing
    prior = smoothed_count / F.sum(smoothed_count).over(Window.partitionBy())
    smoothed_sums = F.transform("sums", lambda total: total + smoothing)
    feature_probs = F.transform(
        smoothed_sums, lambda total: total / F.col("class_total")
    )
    term_probs = F.map_from_arrays(
        F.lit([PRIOR, *terms]), F.array_prepend(feature_probs, F.col(PRIOR))
    )
    return (
        totals.withColumn(PRIOR, prior)
        .withColumn(
            "class_total",
            F.aggregate(smoothed_sums, F.lit(0.0), lambda acc, x: acc + x),
        )
        .select("label", "n_rows", F.explode(term_probs).alias("term", "share"))
        .select("label", "term", "n_rows", F.log("share").alias("log_value"))
    )
