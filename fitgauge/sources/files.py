"""File utilities for any Hadoop-compatible filesystem (HDFS, S3, local disk)."""

import posixpath
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_local_defaults: dict[str, str] = {}


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.isFile(jvm_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    filesystem, jvm_path = hadoop_path(spark, folder)
    entries = filesystem.listStatus(jvm_path) if filesystem.exists(jvm_path) else []
    return [entry.getPath().getName() for entry in entries]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    filesystem, jvm_path = hadoop_path(spark, path)
    stream = filesystem.create(jvm_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, jvm_path = hadoop_path(spark, path)
    stream = filesystem.open(jvm_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def set_local_work_folder(folder: str) -> None:
    """Name the folder for single-machine sessions that leave ``spark.checkpoint.dir`` unset."""
    _local_defaults[CHECKPOINT_SETTING] = folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and is_single_machine(spark):
        folder = _local_defaults.get(CHECKPOINT_SETTING)
    if not folder:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return folder


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory for a job with no configured location."""
    return posixpath.join(
        get_shared_folder(spark), f"fitgauge-{purpose}-{uuid.uuid4().hex}"
    )
