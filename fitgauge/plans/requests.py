"""Validate user-defined experiment plans against their input tables and run them.

A plan is a table with ``experiment_id``, ``family``, ``algorithm``, ``input_table``,
``n_features`` and ``params``, a JSON object of settings. An invalid request never stops the others.
"""

import json
import logging
from collections.abc import Iterator, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fitgauge.errors import RequestError
from fitgauge.execution import DEFAULT_PARALLELISM
from fitgauge.functions.numeric import is_false_or_null, finite_or_null, is_finite
from fitgauge.models.learners import (
    ALGORITHMS,
    CLASSIFICATION,
    CLUSTERING,
    TASK_KINDS,
    BINARY_ONLY_ALGORITHMS,
)
from fitgauge.operators.features import FEATURE_PREFIX, count_numbered_features
from fitgauge.operators.profile import union_tables
from fitgauge.plans.evaluation import Evaluation
from fitgauge.plans.experiments import Experiment
from fitgauge.plans.reports import BINARY, ENTRY_SCHEMA, MULTICLASS
from fitgauge.plans.suite import for_each_experiment
from fitgauge.sources.small import small_frame

log = logging.getLogger(__name__)

OK = "ok"
USABLE_COUNTS = ("n_points", "n_labelled", "n_labels")

RUN_SCHEMA = (
    "experiment_id bigint, status string, detail string, report string, n_rows bigint, "
    + ENTRY_SCHEMA
)


def check_plan(plan_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Validate the plan and add a ``status`` to each request, without fitting any models.

    The status is the first match among ``bad_family``, ``bad_table``, ``missing_column``,
    ``too_many_classes`` and ``ok``. Valid requests also get their ``report`` type, usable
    ``n_rows`` and, for classification, ``n_classes``. Each table is scanned at most once,
    regardless of how many requests reference it.
    """
    requests_df = _with_usable_counts(_check_schemas(plan_df, tables), tables)
    family = F.col("family")
    n_classes = F.col("n_labels")
    is_classifier = family == CLASSIFICATION
    is_ok = F.col("status") == OK

    too_many_classes = (
        is_classifier
        & F.col("algorithm").isin(*BINARY_ONLY_ALGORITHMS)
        & (n_classes > 2)
    )
    status = F.when(is_ok & too_many_classes, "too_many_classes").otherwise(
        F.col("status")
    )
    report = (
        F.when(~is_classifier, family)
        .when(n_classes == 2, BINARY)
        .otherwise(MULTICLASS)
    )
    n_rows = F.when(family == CLUSTERING, F.col("n_points")).otherwise(
        F.col("n_labelled")
    )
    return requests_df.withColumn("status", status).select(
        *plan_df.columns,
        "status",
        F.when(is_ok, report).alias("report"),
        F.when(is_ok & is_classifier, n_classes).alias("n_classes"),
        F.when(is_ok, n_rows).alias("n_rows"),
    )


def run_plan(
    plan_df: DataFrame,
    tables: Mapping[str, DataFrame],
    parallelism: int = DEFAULT_PARALLELISM,
    max_requests: int = 10_000,
) -> DataFrame:
    """Run every valid request and return all reports in long format, one metric per row.

    A skipped or failed request gets a single row with its ``status``: either one from
    :func:`check_plan`, or ``bad_algorithm``, ``bad_params`` or ``failed`` with the reason in
    ``detail``. Duplicate requests share one fit. Plans with more than ``max_requests`` rows are
    rejected, since each row can require a separate fit.
    """
    requests = check_plan(plan_df, tables).take(max_requests + 1)
    if len(requests) > max_requests:
        raise RequestError(
            f"the plan has over {max_requests} requests; raise max_requests"
        )
    rows, experiments, ids_by_name = [], {}, {}
    for request in requests:
        try:
            experiment = _build_experiment(request, tables)
        except _SkippedRequest as skipped:
            rows.append(skipped.row(request.experiment_id))
        else:
            experiments[experiment.name] = experiment
            ids_by_name.setdefault(experiment.name, []).append(request.experiment_id)
    spark = plan_df.sparkSession
    results = for_each_experiment(
        spark, tables, experiments.values(), _try_evaluate, parallelism
    )
    for name, result in results.items():
        for experiment_id in ids_by_name[name]:
            rows += _result_rows(experiment_id, result)
    return small_frame(spark, RUN_SCHEMA, sorted(rows, key=lambda row: row[0]))


class _SkippedRequest(Exception):
    """Status and error detail for a request that produced no report."""

    def __init__(self, status: str, detail: object = None):
        self.status = status
        self.detail = detail and str(detail)

    def row(self, experiment_id: int) -> tuple:
        return (
            experiment_id,
            self.status,
            self.detail,
            None,
            None,
            None,
            None,
            None,
            None,
        )


def _check_schemas(plan_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    metadata_df = small_frame(
        plan_df.sparkSession,
        "input_table string, max_features int, has_label boolean",
        (
            (name, count_numbered_features(df), "label" in df.columns)
            for name, df in tables.items()
        ),
    )
    has_features = F.col("n_features").between(1, F.col("max_features"))
    has_required_label = F.col("has_label") | (F.col("family") == CLUSTERING)
    status = (
        F.when(is_false_or_null(F.col("family").isin(*TASK_KINDS)), "bad_family")
        .when(F.col("max_features").isNull(), "bad_table")
        .when(is_false_or_null(has_features & has_required_label), "missing_column")
        .otherwise(OK)
    )
    return plan_df.join(metadata_df, "input_table", "left").withColumn("status", status)


def _with_usable_counts(
    requests_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Join each request to its table's counts, scanning only the data that valid requests need."""
    requirements_df = (
        requests_df.where(F.col("status") == OK)
        .groupBy("input_table")
        .agg(F.max("n_features"), F.bool_or(F.col("family") == CLASSIFICATION))
    )
    counts = {
        name: _usable_counts(tables[name], *args)
        for name, *args in requirements_df.collect()
    }
    if not counts:
        return requests_df.withColumns(
            dict.fromkeys(USABLE_COUNTS, F.lit(0).cast("long"))
        )
    joined_df = requests_df.join(
        union_tables(counts, "input_table"), ["input_table", "n_features"], "left"
    )
    return joined_df.fillna(0, USABLE_COUNTS)


def _usable_counts(
    table: DataFrame, max_features: int, count_labels: bool
) -> DataFrame:
    """Count usable rows, labelled rows and distinct labels for every feature count in one pass.

    A row is usable for all feature counts up to the index of its first invalid feature, so rows
    are aggregated by that index and only the aggregates are exploded.
    """
    invalid_indices = (
        F.when(is_false_or_null(is_finite(f"{FEATURE_PREFIX}{i}")), i)
        for i in range(max_features)
    )
    label = finite_or_null("label" if "label" in table.columns else F.lit(None))
    counts_df = table.groupBy(
        F.coalesce(*invalid_indices, F.lit(max_features)).alias("valid_features"),
        label.isNotNull().alias("is_labelled"),
        F.when(F.lit(count_labels), label).alias("class_label"),
    ).agg(F.count("*").alias("n"))
    return (
        counts_df.where("valid_features > 0")
        .withColumn("n_features", F.explode(F.sequence(F.lit(1), "valid_features")))
        .groupBy("n_features")
        .agg(
            F.sum("n").alias("n_points"),
            F.sum(F.when(F.col("is_labelled"), F.col("n"))).alias("n_labelled"),
            F.count_distinct("class_label").alias("n_labels"),
        )
    )


def _build_experiment(request: Row, tables: Mapping[str, DataFrame]) -> Experiment:
    """Build an experiment from a request, using its serialized configuration as the name."""
    if request.status != OK:
        raise _SkippedRequest(request.status)
    family = request.family
    algorithm = request.algorithm
    table_name = request.input_table
    if algorithm not in ALGORITHMS[family]:
        raise _SkippedRequest("bad_algorithm", f"no {family} algorithm {algorithm!r}")
    try:
        settings = {} if request.params is None else json.loads(request.params)
        if not isinstance(settings, dict):
            raise ValueError("params must be a JSON object")
        name = json.dumps(
            [family, algorithm, table_name, request.n_features, settings],
            sort_keys=True,
        )
        experiment = Experiment(
            name,
            family,
            algorithm,
            table_name,
            settings=settings,
            features=request.n_features,
        )
        experiment.inputs(tables[table_name])
    except (ValueError, OverflowError) as error:
        raise _SkippedRequest("bad_params", error) from error
    return experiment


def _try_evaluate(
    experiment: Experiment, table: DataFrame
) -> Evaluation | _SkippedRequest:
    try:
        return experiment.evaluate(table).publish(experiment.name)
    except (ValueError, PySparkException, Py4JJavaError) as error:
        log.warning("%s failed", experiment.name, exc_info=True)
        is_java = isinstance(error, Py4JJavaError)
        return _SkippedRequest(
            "failed", error.java_exception.toString() if is_java else error
        )


def _result_rows(
    experiment_id: int, result: Evaluation | _SkippedRequest
) -> Iterator[tuple]:
    if isinstance(result, _SkippedRequest):
        yield result.row(experiment_id)
        return
    for entry in result.report.entries():
        yield experiment_id, OK, None, result.report.kind, result.n_rows, *entry
