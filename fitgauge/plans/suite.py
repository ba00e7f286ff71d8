"""Run a suite of experiments and collect their results."""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from fitgauge.errors import RequestError
from fitgauge.execution import (
    DEFAULT_PARALLELISM,
    Result,
    cached_for_training,
    max_cached_copies,
    run_concurrently,
)
from fitgauge.functions.residuals import ERROR_METRICS
from fitgauge.models.learners import CLUSTERING, REGRESSION
from fitgauge.operators.confusion import MULTICLASS_METRICS
from fitgauge.operators.curves import AREAS
from fitgauge.plans.evaluation import Evaluation
from fitgauge.plans.experiments import Experiment
from fitgauge.plans.reports import BINARY, ENTRY_SCHEMA, MULTICLASS, RAW_AREAS
from fitgauge.sources.small import small_frame

log = logging.getLogger(__name__)

# Metrics used to compare experiments, by report type.
HEADLINE_METRICS = {
    BINARY: ("accuracy", "precision", "recall", *AREAS, *RAW_AREAS),
    MULTICLASS: MULTICLASS_METRICS,
    REGRESSION: ERROR_METRICS,
    CLUSTERING: ("k", "log_likelihood"),
}

# These need about 100 sequential passes, so schedule them first to overlap with other experiments.
SLOW_ALGORITHMS = ("gbt", "linear_svc")


@dataclass(frozen=True)
class SuiteResult:
    """Evaluations keyed by experiment name, with DataFrame views for comparing them."""

    spark: SparkSession
    evaluations: dict[str, Evaluation]

    def metrics(self) -> DataFrame:
        """Return the headline metrics, one row per experiment and metric."""
        rows = (
            (name, result.model.family, result.n_rows, metric, value)
            for name, result in self.evaluations.items()
            for metric, value in result.report.metrics.items()
            if metric in HEADLINE_METRICS[result.report.kind]
        )
        schema = "experiment string, family string, n_rows bigint, metric string, value double"
        return small_frame(self.spark, schema, rows)

    def reports(self) -> DataFrame:
        """Return the entries of all reports in long format."""
        rows = (
            (name, result.report.kind, *entry)
            for name, result in self.evaluations.items()
            for entry in result.report.entries()
        )
        return small_frame(
            self.spark, f"experiment string, report string, {ENTRY_SCHEMA}", rows
        )

    def timings(self) -> DataFrame:
        """Return wall-clock seconds per experiment phase; ``score`` requires ``time_scoring``."""
        rows = (
            (name, phase, result.n_rows, seconds)
            for name, result in self.evaluations.items()
            for phase, seconds in result.seconds.items()
        )
        schema = "experiment string, phase string, n_rows bigint, seconds double"
        return small_frame(self.spark, schema, rows)


def run_suite(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    experiments: Iterable[Experiment],
    *,
    output_dir: str | None = None,
    time_scoring: bool = False,
    parallelism: int = DEFAULT_PARALLELISM,
) -> SuiteResult:
    """Evaluate and publish every experiment, reading each table once."""

    def run(experiment: Experiment, df: DataFrame) -> Evaluation:
        result = experiment.evaluate(df, time_scoring=time_scoring)
        return replace(result, table=tables[experiment.table]).publish(
            experiment.name, output_dir
        )

    return SuiteResult(
        spark, for_each_experiment(spark, tables, experiments, run, parallelism)
    )


def for_each_experiment(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    experiments: Iterable[Experiment],
    func: Callable[[Experiment, DataFrame], Result],
    parallelism: int = DEFAULT_PARALLELISM,
) -> dict[str, Result]:
    """Call ``func`` with each experiment and a shared cache of its input table.

    Up to ``parallelism`` experiments run concurrently, subject to available memory. Tree models
    trained on the same rows share split thresholds and binned data; clustering models share their
    summary and 2-means fit.
    """
    experiments = list(experiments)
    names = [experiment.name for experiment in experiments]
    if len(set(names)) < len(names):
        raise RequestError("experiments need different names")
    queue = sorted(
        experiments, key=lambda experiment: experiment.algorithm not in SLOW_ALGORITHMS
    )
    with _cache_shared_tables(tables, experiments) as cached_tables:
        max_workers = max_cached_copies(list(cached_tables.values()), parallelism)
        results = run_concurrently(
            spark,
            lambda exp: (exp.name, func(exp, cached_tables[exp.table])),
            queue,
            max_workers,
        )
    return dict(sorted(results, key=lambda result: names.index(result[0])))


@contextmanager
def _cache_shared_tables(
    tables: Mapping[str, DataFrame], experiments: Sequence[Experiment]
) -> Iterator[dict[str, DataFrame]]:
    """Validate every experiment against its table up front, then cache the required columns."""
    inputs = {}
    for experiment in experiments:
        inputs.setdefault(experiment.table, []).append(
            experiment.inputs(tables[experiment.table])
        )
    with ExitStack() as stack:
        cached_tables = {}
        for name, input_specs in inputs.items():
            columns = {column for spec in input_specs for column in spec.columns}
            cached_tables[name] = stack.enter_context(
                cached_for_training(tables[name], columns)
            )
            n_features = len({term for spec in input_specs for term in spec.terms})
            shape = cached_tables[name].count(), len(tables[name].columns)
            log.info(
                "%s: %d rows, %d columns, %d features in use", name, *shape, n_features
            )
        yield cached_tables
