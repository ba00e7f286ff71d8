"""Helpers shared by multiple jobs."""

from collections.abc import Iterable, Mapping
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from fitgauge.models.fitted import FittedModel
from fitgauge.operators.revisions import latest_per_key
from fitgauge.plans.evaluation import Evaluation
from fitgauge.plans.experiments import STANDARD_EXPERIMENTS, Experiment
from fitgauge.plans.suite import SuiteResult, for_each_experiment, run_suite
from fitgauge.sources.tables import read_table, read_tables

TRAINING_TABLES = (
    "binary_samples",
    "multiclass_samples",
    "regression_samples",
    "cluster_points",
    "wide_samples",
)

_evaluations_by_result: WeakKeyDictionary[
    DataFrame, Evaluation | Mapping[str, Evaluation]
]
_evaluations_by_result = WeakKeyDictionary()


def evaluation_of(result: DataFrame, name: str | None = None) -> Evaluation:
    """Return the evaluation (model, scored rows, report and timings) for a job's result.

    For jobs that run multiple experiments, ``name`` is required and selects the experiment.
    """
    entry = _evaluations_by_result[result]
    return entry if isinstance(entry, Evaluation) else entry[name]


def attach_evaluation(
    result: DataFrame, evaluation: Evaluation | Mapping[str, Evaluation]
) -> DataFrame:
    """Register ``evaluation`` for lookup with :func:`evaluation_of` and return ``result``."""
    _evaluations_by_result[result] = evaluation
    return result


def select_scored_rows(evaluation: Evaluation, *columns: str | Column) -> DataFrame:
    return attach_evaluation(evaluation.scored.select(*columns), evaluation)


def evaluate_one(
    spark: SparkSession,
    data_dir: str,
    experiment: str | Experiment,
    output_dir: str | None = None,
    **options,
) -> Evaluation:
    """Fit, score and evaluate an experiment on its table, then publish the report and timings."""
    experiment = _resolve_experiment(experiment)
    df = read_table(spark, data_dir, experiment.table)
    return experiment.evaluate(df, **options).publish(experiment.name, output_dir)


def evaluate_many(
    spark: SparkSession,
    data_dir: str,
    experiments: Iterable[str | Experiment],
    output_dir: str | None = None,
    **options,
) -> SuiteResult:
    """Run experiments concurrently, each as in :func:`evaluate_one`.

    ``options`` are passed to ``run_suite``.
    """
    experiments = [_resolve_experiment(experiment) for experiment in experiments]
    tables = read_tables(
        spark, data_dir, (experiment.table for experiment in experiments)
    )
    return run_suite(spark, tables, experiments, output_dir=output_dir, **options)


def fit_one(
    spark: SparkSession, data_dir: str, experiment: str | Experiment
) -> FittedModel:
    experiment = _resolve_experiment(experiment)
    return experiment.fit(read_table(spark, data_dir, experiment.table))


def fit_many(
    spark: SparkSession, data_dir: str, experiments: Iterable[str | Experiment]
) -> dict[str, FittedModel]:
    experiments = [_resolve_experiment(experiment) for experiment in experiments]
    tables = read_tables(
        spark, data_dir, (experiment.table for experiment in experiments)
    )
    return for_each_experiment(spark, tables, experiments, Experiment.fit)


def read_latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``incoming_samples``, keeping only the latest revision of each ``row_id``."""
    return latest_per_key(
        read_table(spark, data_dir, "incoming_samples"), ["row_id"], "revision"
    )


def _resolve_experiment(experiment: str | Experiment) -> Experiment:
    return (
        STANDARD_EXPERIMENTS[experiment] if isinstance(experiment, str) else experiment
    )
