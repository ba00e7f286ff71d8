"""Streaming results must match batch results regardless of micro-batching, restarts and replays."""

import os
import time

import pyarrow.parquet as pq
import pytest

from fitgauge import FittedModel, assess, evaluate
from fitgauge.jobs import monitoring, serving
from fitgauge.sources.tables import read_stream, read_table, table_path
from fitgauge.streaming.deliveries import deduplicate_within_batches
from fitgauge.streaming.monitors import monitor_confusion, monitor_daily_accuracy
from fitgauge.streaming.naive_bayes import as_model, naive_bayes_inputs
from tests.conftest import SYNTHETIC
from tests.support import assert_close, assert_matches_sql, assert_same_rows, to_pandas


@pytest.fixture(scope="module")
def source(tables_named):
    return tables_named(SYNTHETIC)


class LandingFolder:
    """Simulates a file stream by writing a table to a landing folder one part at a time."""

    def __init__(self, source, name, folder, order=None):
        self.table = pq.read_table(table_path(source, name))
        self.table = self.table.sort_by(order) if order else self.table
        self.data_dir = str(folder)
        self.work_dir = str(folder / "work")
        self.folder = folder
        self.landing = folder / f"{name}.parquet"
        self.landing.mkdir()

    def deliver(self, part, n_parts=2):
        size = -(-len(self.table) // n_parts)
        pq.write_table(self.table.slice(part * size, size), self.folder / "in-transit")
        (self.folder / "in-transit").rename(self.landing / f"{part}.parquet")

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
        for commits_dir in self.folder.glob("work/checkpoints/*/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink()

    def run_in_two_parts(self, spark, job):
        self.deliver(0)
        job(spark, self.data_dir, self.work_dir)
        self.forget_last_commit()
        self.deliver(1)
        return job(spark, self.data_dir, self.work_dir)


@pytest.mark.parametrize("direction", ["ascending", "descending"])
def test_upserts_reuse_saved_model_and_handle_out_of_order_revisions(
    spark, source, tmp_path, direction
):
    training_path = tmp_path / "binary_samples.parquet"
    training_path.symlink_to(table_path(source, "binary_samples"))

    def run_and_remove_training_data(*args):
        result = serving.stream_score_upsert(*args)
        training_path.unlink(missing_ok=True)
        return result

    feed = LandingFolder(
        source, "incoming_samples", tmp_path, [("revision", direction)]
    )
    result = feed.run_in_two_parts(spark, run_and_remove_training_data)
    assert_same_rows(
        result.collect(), serving.stream_score_upsert(spark, source).collect()
    )


def test_streaming_naive_bayes_matches_batch_fit(spark, source, tmp_path):
    df = read_table(spark, source, "multiclass_samples")
    parameters = monitoring.stream_naive_bayes_fit(spark, source)
    as_model(parameters, naive_bayes_inputs(df, 4)).save(spark, str(tmp_path))
    streamed = assess(FittedModel.load(spark, str(tmp_path)), df, on_invalid="skip")
    batch = evaluate(df, "naive_bayes", 4, labels="whole", on_invalid="skip")
    assert streamed.report.metrics == batch.report.metrics
    actual = to_pandas(streamed.scored, "row_id")
    expected = to_pandas(batch.scored, "row_id")
    for output in ("raw_scores", "probabilities"):
        assert_close(list(actual[output]), list(expected[output]))


def test_hot_key_is_partially_deduplicated_before_shuffle(spark):
    skewed_df = spark.range(90_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    counts = to_pandas(
        deduplicate_within_batches(skewed_df, ["key"])
    ).key.value_counts()
    assert len(counts) == 60_001 and counts[0] <= 9


def test_late_rows_are_counted_with_bounded_dedup_state(spark, source, tmp_path):
    def job(spark, data_dir, work_dir):
        scores = read_stream(spark, data_dir, "multiclass_scores")
        monitor = monitor_daily_accuracy(
            scores, ["model_id"], work_dir, forget_after="1 hour"
        )
        return monitor.result()

    result = LandingFolder(source, "multiclass_scores", tmp_path).run_in_two_parts(
        spark, job
    )
    assert_matches_sql(result, "stream_daily_accuracy", source)


@pytest.mark.parametrize(
    "job, table",
    [
        (monitoring.stream_regression_metrics, "regression_scores"),
        (serving.stream_saved_model_scoring, "incoming_samples"),
    ],
)
def test_stream_starts_with_empty_landing_folder(spark, source, tmp_path, job, table):
    (tmp_path / "binary_samples.parquet").symlink_to(
        table_path(source, "binary_samples")
    )
    feed = LandingFolder(source, table, tmp_path)
    assert job(spark, feed.data_dir, feed.work_dir).collect() == []


def test_stream_reads_new_file_with_old_modification_time(spark, source, tmp_path):
    feed = LandingFolder(source, "binary_scores", tmp_path)
    feed.deliver(0)
    monitoring.stream_confusion_counts(spark, feed.data_dir, feed.work_dir)
    feed.deliver(1)
    one_month_ago = time.time() - 30 * 24 * 3600
    os.utime(feed.landing / "1.parquet", (one_month_ago, one_month_ago))
    result = monitoring.stream_confusion_counts(spark, feed.data_dir, feed.work_dir)
    assert_matches_sql(result, "stream_confusion_counts", source)


def test_running_monitor_picks_up_new_files(spark, source, tmp_path):
    feed = LandingFolder(source, "binary_scores", tmp_path)
    scores = read_stream(spark, feed.data_dir, "binary_scores")
    monitor = monitor_confusion(
        scores, ["model_id"], feed.work_dir, every="100 milliseconds"
    )
    try:
        for part in range(2):
            feed.deliver(part)
            time.sleep(0.2)
            monitor.queries[0].processAllAvailable()
        assert_matches_sql(monitor.read(), "stream_confusion_counts", source)
    finally:
        monitor.stop()


def test_starting_stream_does_not_modify_caller_session_conf(
    spark, source, monkeypatch
):
    monkeypatch.setattr(
        spark.conf, "set", lambda *setting: pytest.fail(f"set {setting}")
    )
    assert monitoring.stream_confusion_counts(spark, source).count()
