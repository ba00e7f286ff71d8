"""The main entry point: fit a model, score a table and build an evaluation report."""

import logging
import posixpath
import time
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from fitgauge.execution import cached, run_concurrently
from fitgauge.models.fitted import FittedModel
from fitgauge.models.learners import Learner, as_learner
from fitgauge.models.stages import FEATURES
from fitgauge.models.training import fit, cache_if_needed, resolve_inputs
from fitgauge.operators.features import ANY_LABELS, FeatureChoice
from fitgauge.plans.archive import MODEL_FOLDER
from fitgauge.plans.reports import MAX_CELLS, Report, build_report, select_outcomes
from fitgauge.sources.small import small_frame
from fitgauge.sources.versioned import VersionedFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """A model, the table it was evaluated on, its report, and per-phase timings in seconds.

    ``folder`` is the output location, or ``None`` if the evaluation has not been saved.
    """

    model: FittedModel
    table: DataFrame
    report: Report
    seconds: dict[str, float]
    folder: str | None = None

    @property
    def n_rows(self) -> int:
        return self.report.n_rows

    @property
    def scored(self) -> DataFrame:
        """The valid rows of the table with the model's output columns appended."""
        return self.model.score_usable(self.table)

    def publish(
        self, name: str, output_dir: str | None = None, **extra_tables: DataFrame
    ) -> "Evaluation":
        """Log the report and timings, and save the evaluation if ``output_dir`` is given.

        ``<output_dir>/<name>`` then contains the model, the timings, each report table, any
        ``extra_tables``, and the scored rows, with an MLlib vector column ``features`` added if
        missing. Load it with :class:`fitgauge.Archive`. A new version replaces the previous one
        only once it is fully written, so a run can safely be repeated or interrupted.
        """
        phases = ", ".join(
            f"{phase} {seconds:.2f} s" for phase, seconds in self.seconds.items()
        )
        log.info("%s on %d rows (%s): %s", name, self.n_rows, phases, self.report)
        if not output_dir:
            return self
        spark = self.table.sparkSession
        scored = self.scored
        if FEATURES not in scored.columns:
            scored = scored.withColumn(
                FEATURES, array_to_vector(self.model.inputs.vector(scored))
            )
        timings = small_frame(
            spark, "phase string, seconds double", self.seconds.items()
        )
        tables = {"scored": scored, "timings": timings, **self.report, **extra_tables}
        versions = VersionedFolder(spark, posixpath.join(output_dir, name))
        with versions.writing(versions.next_version()) as version_path:

            def write_table(table_name: str) -> None:
                tables[table_name].write.parquet(
                    posixpath.join(version_path, table_name)
                )

            run_concurrently(spark, write_table, list(tables))
            self.model.save(spark, posixpath.join(version_path, MODEL_FOLDER))
        log.info("%s is stored in %s", name, versions.path)
        return replace(self, folder=versions.path)


def evaluate(
    table: DataFrame,
    algorithm: str | Estimator | Learner,
    features: FeatureChoice,
    *,
    holdout: DataFrame | None = None,
    label: str = "label",
    labels: str = ANY_LABELS,
    on_invalid: str = "error",
    **options,
) -> Evaluation:
    """Fit and evaluate a model, choosing the report type by model family and class count.

    Unless a ``holdout`` table is given, metrics are computed on the training rows and are therefore
    optimistic. See :func:`fitgauge.fit` and :func:`assess` for the other arguments.
    """
    algorithm = as_learner(algorithm)
    evaluator = _ModelEvaluator(**options)
    inputs = resolve_inputs(table, algorithm, features, label, labels)
    if holdout is not None:
        inputs.check(holdout)
    start_time = time.perf_counter()
    with cache_if_needed(algorithm, table, inputs) as train_df:
        model = fit(
            train_df,
            algorithm,
            features,
            label=label,
            labels=labels,
            on_invalid=on_invalid,
        )
        fit_timing = {"fit": time.perf_counter() - start_time}
        if holdout is None:
            report, seconds = evaluator.run(
                model, model.score_usable(train_df), training=True
            )
        else:
            report, seconds = evaluator.run(
                model, model.score_usable(holdout, on_invalid)
            )
    return Evaluation(
        model, table if holdout is None else holdout, report, fit_timing | seconds
    )


def assess(
    model: FittedModel, table: DataFrame, *, on_invalid: str = "error", **options
) -> Evaluation:
    """Score a table once with a fitted or loaded model and build its evaluation report.

    Options:
        time_scoring: time scoring as a separate ``score`` phase, which requires caching the
            predictions. Scoring is lazy, so it otherwise counts towards the ``evaluate`` phase.
        with_curves: compute a binary model's curve points eagerly instead of on access.
        max_cells: maximum number of (label, prediction) pairs in a report, one million by default.
    """
    report, seconds = _ModelEvaluator(**options).run(
        model, model.score_usable(table, on_invalid)
    )
    return Evaluation(model, table, report, seconds)


@dataclass(frozen=True)
class _ModelEvaluator:
    time_scoring: bool = False
    with_curves: bool = False
    max_cells: int = MAX_CELLS

    def run(
        self, model: FittedModel, scored: DataFrame, training: bool = False
    ) -> tuple[Report, dict[str, float]]:
        results = select_outcomes(model, scored)
        seconds = {}
        with cached(results) if self.time_scoring else nullcontext():
            if self.time_scoring:
                with _timed(seconds, "score"):
                    results.count()
            with _timed(seconds, "evaluate"):
                report = build_report(
                    model, results, training, self.with_curves, self.max_cells
                )
        return report, seconds


@contextmanager
def _timed(seconds: dict[str, float], phase: str) -> Iterator[None]:
    start_time = time.perf_counter()
    yield
    seconds[phase] = time.perf_counter() - start_time
