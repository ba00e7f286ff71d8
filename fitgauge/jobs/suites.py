"""Jobs that run experiment suites."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitgauge.jobs.common import TRAINING_TABLES, evaluate_many, attach_evaluation
from fitgauge.models.learners import CLASSIFICATION, CLUSTERING, REGRESSION
from fitgauge.plans.experiments import STANDARD_EXPERIMENTS
from fitgauge.plans.requests import check_plan, run_plan
from fitgauge.plans.resume import ResultStore
from fitgauge.sources.files import new_work_folder
from fitgauge.sources.small import small_frame
from fitgauge.sources.tables import read_table, read_tables

# Primary metric per model family, as (name in the output, name in the report).
MAIN_METRICS = {
    CLASSIFICATION: ("accuracy", "accuracy"),
    REGRESSION: ("rmse", "rmse"),
    CLUSTERING: ("k", "occupied_clusters"),
}

RESUMED_EXPERIMENTS = (
    "naive_bayes_binary",
    "linear_regression",
    "naive_bayes_multiclass",
    "glm_binomial",
    "isotonic_regression",
)


def model_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all twenty standard experiments and return their summary metrics.

    Intended as a first pass over new data. Six binary classifiers, four multiclass classifiers,
    seven regressors and three clustering models share one read of each table. The full reports are
    also published.
    """
    suite = evaluate_many(spark, data_dir, STANDARD_EXPERIMENTS, output_dir)
    return attach_evaluation(suite.metrics(), suite.evaluations)


def model_suite_reports(
    spark: SparkSession,
    data_dir: str,
    experiments: Sequence[str] = tuple(STANDARD_EXPERIMENTS),
) -> DataFrame:
    """Return full experiment reports, with confusion matrices, coefficients and cluster centres."""
    suite = evaluate_many(spark, data_dir, experiments)
    return attach_evaluation(suite.reports(), suite.evaluations)


def model_timings(
    spark: SparkSession, data_dir: str, parallelism: int = 1
) -> DataFrame:
    """Return the fit, scoring and evaluation time in seconds for each standard experiment.

    Use this to decide which experiments are worth running on a larger table. They run sequentially
    by default so that timings exclude waiting for other experiments' tasks. Shared work is
    attributed to the first experiment that needs it.
    """
    suite = evaluate_many(
        spark,
        data_dir,
        STANDARD_EXPERIMENTS,
        time_scoring=True,
        parallelism=parallelism,
    )
    return attach_evaluation(suite.timings(), suite.evaluations)


def evaluate_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate a fast baseline per task type and return its report type and primary metric.

    :func:`fitgauge.evaluate` handles every task type, inferring the report type from the
    algorithm's family and the classes in the table.
    """
    naive_bayes = STANDARD_EXPERIMENTS["naive_bayes_multiclass"]
    experiments = (
        replace(naive_bayes, name="bayes_binary", table="binary_samples"),
        replace(naive_bayes, name="bayes_multiclass"),
        "glm_gaussian",
        "kmeans",
    )
    results = evaluate_many(spark, data_dir, experiments, output_dir).evaluations
    rows = []
    for name, result in results.items():
        model, report = result.model, result.report
        metric, report_key = MAIN_METRICS[model.family]
        task_fields = name, model.family, report.kind, len(model.classes) or None
        rows.append((*task_fields, result.n_rows, metric, report.metrics[report_key]))
    task_schema = "experiment string, family string, report string, n_classes bigint"
    schema = f"{task_schema}, n_rows bigint, metric string, value double"
    return attach_evaluation(small_frame(spark, schema, rows), results)


def model_suite_resume(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, first_run: int = 2
) -> DataFrame:
    """Run a five-experiment suite, stopping and resuming it without refitting any experiment.

    The first run stops after ``first_run`` experiments. The second receives the full list and
    resumes using only the results persisted in ``work_dir``.
    """
    work_dir = work_dir or new_work_folder(spark, "suite")
    experiments = [STANDARD_EXPERIMENTS[name] for name in RESUMED_EXPERIMENTS]
    tables = read_tables(
        spark, data_dir, (experiment.table for experiment in experiments)
    )
    ResultStore(spark, work_dir).run(tables, experiments, stop_after=first_run)
    store = ResultStore(spark, work_dir)
    store.run(tables, experiments)
    main_metrics_df = store.results().where(F.col("metric").isin("accuracy", "rmse"))
    return main_metrics_df.drop("family")


def experiment_plan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the experiment plan and return each request's status and usable row count.

    No models are fitted, so validating a hand-written plan costs only a scan.
    """
    plan_df = read_table(spark, data_dir, "experiment_plan")
    status_df = check_plan(plan_df, read_tables(spark, data_dir, TRAINING_TABLES))
    return status_df.select("experiment_id", "status", "report", "n_classes", "n_rows")


def experiment_plan_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the experiment plan and return all reports in long format, one value per row.

    A request that cannot run is reported with a status and reason, and does not block the others.
    """
    plan_df = read_table(spark, data_dir, "experiment_plan")
    return run_plan(plan_df, read_tables(spark, data_dir, TRAINING_TABLES))
