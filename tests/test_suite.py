import pytest
from pyspark.sql import functions as F

from fitgauge import (
    Experiment,
    MissingColumnError,
    RequestError,
    assess,
    fit,
    run_suite,
)
from fitgauge.plans import evaluation


def experiment(name, algorithm="tree", features=1):
    return Experiment(name, "regression", algorithm, "t", features=features)


@pytest.fixture
def counted(spark):
    """Return a DataFrame and an accumulator that counts the rows read from it."""
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def count_read(value):
        rows_read.add(1)
        return float(value)

    df = spark.range(0, 40, numPartitions=2).select(
        "id",
        count_read.asNondeterministic()("id").alias("col_0"),
        F.expr("decimal(id % 5)").alias("label"),
    )
    return df, rows_read


def test_experiments_share_one_scan_and_preserve_input_columns(spark, counted):
    df, rows_read = counted
    experiments = [experiment(name, name) for name in ("linear", "tree", "isotonic")]
    suite = run_suite(spark, {"t": df}, experiments)
    assert rows_read.value == 40
    assert list(suite.evaluations) == ["linear", "tree", "isotonic"]
    assert suite.evaluations["linear"].scored.dtypes == [
        *df.dtypes,
        ("prediction", "double"),
    ]


def test_invalid_experiments_are_rejected_before_reading_rows(spark, counted):
    df, rows_read = counted
    with pytest.raises(MissingColumnError, match="col_1"):
        run_suite(
            spark, {"t": df}, [experiment("fine"), experiment("wide", features=2)]
        )
    with pytest.raises(RequestError, match="different names"):
        run_suite(spark, {"t": df}, [experiment("twin"), experiment("twin")])
    assert rows_read.value == 0


@pytest.mark.parametrize("algorithm", ["isotonic", "naive_bayes"])
def test_single_pass_fit_reads_each_row_once(counted, algorithm):
    df, rows_read = counted
    assert fit(df, algorithm, 1).n_rows == rows_read.value == 40


def test_binary_report_and_curves_score_each_row_once(counted):
    df, rows_read = counted
    df = df.withColumn("label", F.col("id") % 2)
    model = fit(df, "logistic", 1)
    rows_read.value = 0
    report = assess(model, df).report
    assert report["roc"].count() == report["precision_recall"].count() + 1 == 41
    assert rows_read.value == 40


def test_timed_scoring_completes_before_evaluation(counted, monkeypatch):
    df, rows_read = counted
    model = fit(df, "linear", 1)
    build_report = evaluation.build_report
    reads_before_report = []
    rows_read.value = 0

    def build_report_spy(*args):
        reads_before_report.append(rows_read.value)
        return build_report(*args)

    monkeypatch.setattr(evaluation, "build_report", build_report_spy)
    assert set(assess(model, df, time_scoring=True).seconds) == {"score", "evaluate"}
    assert reads_before_report == [40] and rows_read.value == 40
