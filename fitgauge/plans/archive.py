"""Load saved evaluation results without refitting the model."""

import posixpath
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from fitgauge.models.fitted import FittedModel
from fitgauge.sources import files
from fitgauge.sources.versioned import COMMIT_MARKER, VersionedFolder

MODEL_FOLDER = "model"


class Archive(Mapping[str, DataFrame]):
    """The latest committed version written by ``Evaluation.publish``, as tables keyed by name.

    Contains ``scored``, ``timings`` and each report table, such as ``metrics`` or ``roc``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        commits = VersionedFolder(spark, folder).commits()
        if not commits:
            raise FileNotFoundError(f"no evaluation is stored under {folder}")
        self.spark = spark
        self.path = commits[-1].path
        self._names = sorted(
            set(files.list_names(spark, self.path)) - {COMMIT_MARKER, MODEL_FOLDER}
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return self.spark.read.parquet(posixpath.join(self.path, name))

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def model(self) -> FittedModel:
        return FittedModel.load(self.spark, posixpath.join(self.path, MODEL_FOLDER))
