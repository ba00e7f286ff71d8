"""Check the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from fitgauge import STANDARD_EXPERIMENTS
from fitgauge.jobs import classifiers, regressors, score_curves, score_logs, serving
from fitgauge.operators.confusion import confusion_cells
from fitgauge.plans.reports import select_outcomes
from fitgauge.sources.tables import read_table
from tests.support import physical_plan


@pytest.fixture(autouse=True)
def whole_plan_text(configure):
    configure("spark.sql.maxMetadataStringLength", "10000")


def columns_read(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize(
    "job", [classifiers.naive_bayes_multiclass, regressors.linear_regression]
)
def test_scoring_uses_single_pruned_scan_in_jvm(spark, data_dir, job):
    plan = physical_plan(job(spark, data_dir))
    assert columns_read(plan) == {"row_id", "col_0", "col_1", "col_2", "col_3", "label"}
    assert "GreaterThanOrEqual(col_0" in plan
    assert not re.search("Exchange|Python|Arrow", plan)


@pytest.mark.parametrize(
    "job", [score_logs.confusion_counts, score_logs.regression_metrics]
)
def test_metrics_use_partial_aggregation_before_single_shuffle(spark, data_dir, job):
    plan = physical_plan(job(spark, data_dir))
    assert columns_read(plan) == {"model_id", "label", "prediction"}
    assert len(re.findall(r"Exchange.*\n.*HashAggregate.*partial_", plan)) == 1
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("job", [score_logs.binary_rates, score_logs.per_class_rates])
def test_rates_scan_once_and_avoid_single_partition_per_model(spark, data_dir, job):
    plan = physical_plan(job(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Window|SinglePartition|SortMergeJoin|NestedLoop", plan)


def test_report_scores_each_row_once(spark, data_dir):
    df = read_table(spark, data_dir, "multiclass_samples")
    model = STANDARD_EXPERIMENTS["tree_multiclass"].fit(df)
    plan = physical_plan(
        confusion_cells(select_outcomes(model, model.score_usable(df)))
    )
    assert "UDF" in plan and not re.search("Filter .*UDF", plan)


@pytest.mark.parametrize(
    "job",
    [score_curves.roc_curve, score_curves.area_under_roc, score_curves.area_under_pr],
)
def test_exact_curves_scan_once_and_sort_scores_only_within_slices(
    spark, data_dir, job
):
    plan = physical_plan(job(spark, data_dir))
    score_sorts = re.findall(r"Sort \[.*threshold.*", plan)
    assert plan.count("FileScan") == 1
    assert score_sorts and all("_slice" in sort for sort in score_sorts)
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)


def test_latest_revision_dedup_reads_only_required_columns(spark, data_dir):
    plan = physical_plan(serving.isotonic_new_rows(spark, data_dir))
    assert columns_read(plan) == {
        "row_id",
        "revision",
        "col_0",
        "col_1",
        "col_2",
        "col_3",
    }
    assert "partial_max_by" in plan and "Sort" not in plan
