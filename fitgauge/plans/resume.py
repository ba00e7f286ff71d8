"""Resumable experiment suites that persist each result as it completes."""

import posixpath
from collections.abc import Iterable, Mapping
from threading import Lock
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitgauge.execution import DEFAULT_PARALLELISM
from fitgauge.models.fitted import FittedModel
from fitgauge.plans.evaluation import Evaluation
from fitgauge.plans.experiments import Experiment
from fitgauge.plans.suite import for_each_experiment
from fitgauge.sources.small import small_frame
from fitgauge.sources.versioned import VersionedTable

RESULT_SCHEMA = "experiment string, family string, run_number int, n_rows bigint, metric string, value double"


class ResultStore:
    """File-based store for the models and metrics of completed experiments.

    An experiment is complete once its metrics are in the results table. Metrics are committed
    atomically after the model is saved, so an interrupted experiment leaves no partial rows.
    Experiments are keyed by name only, so changing an experiment's settings requires a new name.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        results_path = posixpath.join(path, "results")
        self._table = VersionedTable(
            spark, results_path, RESULT_SCHEMA, ["experiment", "metric"]
        )
        self._writing = Lock()

    def results(self) -> DataFrame:
        """Return one row per completed experiment and metric, including its run number."""
        return self._table.read()

    def load_model(self, name: str) -> FittedModel:
        return FittedModel.load(self.spark, self._model_path(name))

    def run(
        self,
        tables: Mapping[str, DataFrame],
        experiments: Iterable[Experiment],
        *,
        stop_after: int | None = None,
        parallelism: int = DEFAULT_PARALLELISM,
    ) -> list[str]:
        """Run the pending experiments and return their names.

        ``stop_after`` limits the number of experiments, to split a large suite across several runs.
        """
        runs = dict(
            self.results().groupBy("experiment").agg(F.max("run_number")).collect()
        )
        run_number = max(runs.values(), default=0) + 1
        pending = [
            experiment for experiment in experiments if experiment.name not in runs
        ]

        def run_and_store(experiment: Experiment, df: DataFrame) -> None:
            result = experiment.evaluate(df).publish(experiment.name)
            self._store(experiment.name, run_number, result)

        done = for_each_experiment(
            self.spark, tables, pending[:stop_after], run_and_store, parallelism
        )
        return list(done)

    def _store(self, name: str, run_number: int, result: Evaluation) -> None:
        result.model.save(self.spark, self._model_path(name))
        metadata = name, result.model.family, run_number, result.n_rows
        rows = (
            (*metadata, metric, value)
            for metric, value in result.report.metrics.items()
        )
        metrics_df = small_frame(self.spark, RESULT_SCHEMA, rows).coalesce(1)
        with self._writing:
            self._table.upsert(metrics_df)

    def _model_path(self, name: str) -> str:
        return posixpath.join(self.path, "models", quote(name, safe=""))
