"""Jobs that profile and validate the training tables before fitting."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitgauge.execution import run_concurrently
from fitgauge.jobs.common import TRAINING_TABLES
from fitgauge.operators import profile
from fitgauge.operators.features import assemble, numbered_features
from fitgauge.plans.experiments import STANDARD_EXPERIMENTS, STANDARD_FEATURES
from fitgauge.sources.files import new_work_folder
from fitgauge.sources.tables import read_table, read_tables
from fitgauge.sources.versioned import VersionedTable

# For each table, the standard experiment with the strictest input validation.
STRICTEST_EXPERIMENTS = ("naive_bayes_binary", "naive_bayes_multiclass", "kmeans")


def parquet_scan(
    spark: SparkSession, data_dir: str, table: str = "binary_samples"
) -> DataFrame:
    """Return a table exactly as stored, including invalid values.

    Every other job starts from this read, so it is useful for debugging unexpected results.
    """
    return read_table(spark, data_dir, table)


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the five training tables.

    This is a cheap completeness check to run before spending cluster time on the data.
    """
    tables = read_tables(spark, data_dir, TRAINING_TABLES)
    shapes = {name: profile.shape(df) for name, df in tables.items()}
    return profile.union_tables(shapes, "table_name")


def feature_select(
    spark: SparkSession, data_dir: str, n_features: int = 12
) -> DataFrame:
    """Select ``row_id`` and the first ``n_features`` numbered features from the wide table.

    Columns keep their stored order and types. Non-canonical names such as ``col_01`` are excluded.
    """
    df = read_table(spark, data_dir, "wide_samples")
    return df.select("row_id", *numbered_features(df, n_features))


def feature_assemble(
    spark: SparkSession,
    data_dir: str,
    n_features: int = STANDARD_FEATURES,
    on_invalid: str = "skip",
) -> DataFrame:
    """Assemble the wide table's features into the array of doubles used as model input.

    Rows with a null, NaN or infinite feature are skipped, or fail the job if ``on_invalid`` is
    ``"error"``.
    """
    assembled_df = assemble(
        read_table(spark, data_dir, "wide_samples"), n_features, on_invalid
    )
    return assembled_df.select("row_id", "segment", "remark", "label", "features")


def class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count per class for the binary and multiclass tables.

    A task with exactly two classes is binary, and the larger label is the positive class.
    """
    tables = read_tables(spark, data_dir, ("binary_samples", "multiclass_samples"))
    label_dfs = {name: df.select("label") for name, df in tables.items()}
    return profile.classes(
        profile.union_tables(label_dfs, "table_name"), ["table_name"]
    )


def fit_input_check(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return every feature or label value a standard experiment would reject, with the reason.

    Experiments silently skip invalid rows, so this shows what is dropped. The full rows are written
    to ``<work_dir>/quarantine/<table>`` with their rejection reasons.
    """
    work_dir = work_dir or new_work_folder(spark, "input-check")

    def quarantine_invalid_rows(experiment_name: str) -> tuple[str, DataFrame]:
        experiment = STANDARD_EXPERIMENTS[experiment_name]
        df = read_table(spark, data_dir, experiment.table)
        rejected_df = profile.rejected_rows(df, experiment.inputs(df))
        path = posixpath.join(work_dir, "quarantine", experiment.table)
        quarantine_table = VersionedTable(spark, path, rejected_df.schema)
        quarantine_table.replace(rejected_df)
        return experiment.table, quarantine_table.read().select(
            "row_id", F.inline("faults")
        )

    errors_by_table = dict(
        run_concurrently(spark, quarantine_invalid_rows, STRICTEST_EXPERIMENTS)
    )
    return profile.union_tables(errors_by_table, "table_name")
