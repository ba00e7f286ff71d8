"""Atomic writes on plain files, so that a job can be interrupted at any point and rerun.

Each write goes to a new subdirectory and ends with a commit marker. Readers ignore uncommitted
subdirectories, and nothing is renamed or overwritten, so this is as safe on an object store as on
HDFS. Concurrent writers to the same directory are not supported.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fitgauge.operators.revisions import latest_per_key
from fitgauge.sources import files
from fitgauge.sources.small import small_frame

COMMIT_MARKER = "_COMMITTED"
FULL, CHANGES = "full", "changes"
SUBFOLDER_NAME = re.compile(rf"v(?P<version>\d+)-(?P<kind>{FULL}|{CHANGES})-\w+")
VERSION = "_version"

MIN_CHANGE_SETS_TO_COMPACT = 8


class Commit(NamedTuple):
    version: int
    kind: str
    path: str


class VersionedFolder:
    """Manages the versioned commits under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._written: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return the latest full snapshot and the change sets committed after it, oldest first."""
        commits = []
        for name in sorted(files.list_names(self.spark, self.path), reverse=True):
            commit_dir = posixpath.join(self.path, name)
            match = SUBFOLDER_NAME.fullmatch(name)
            if match and files.is_file(
                self.spark, posixpath.join(commit_dir, COMMIT_MARKER)
            ):
                commits.append(Commit(int(match["version"]), match["kind"], commit_dir))
                if match["kind"] == FULL:
                    break
        return commits[::-1]

    def next_version(self) -> int:
        return max((commit.version + 1 for commit in self.commits()), default=0)

    @contextmanager
    def writing(self, version: int, kind: str = FULL) -> Iterator[str]:
        """Yield a new subdirectory path and commit it only if the block succeeds."""
        commit_dir = posixpath.join(
            self.path, f"v{version:010d}-{kind}-{uuid.uuid4().hex}"
        )
        yield commit_dir
        files.write_text(self.spark, posixpath.join(commit_dir, COMMIT_MARKER), "")
        self._written.append(Commit(version, kind, commit_dir))
        self._remove_own_superseded()

    def _remove_own_superseded(self) -> None:
        """Delete this instance's old commits, retaining the previous state for active readers."""
        snapshot_indices = [
            i for i, commit in enumerate(self._written) if commit.kind == FULL
        ]
        for _ in range(snapshot_indices[-2] if len(snapshot_indices) > 1 else 0):
            filesystem, location = files.hadoop_path(
                self.spark, self._written.pop(0).path
            )
            filesystem.delete(location, True)


class VersionedTable:
    """A Parquet table that supports full replacement and upserts by ``keys``.

    For each key, the row with the highest value in the ``newest`` column is kept. By default that
    is the most recently written row, in which case keys must be unique within each write. Writes
    with an already committed version are skipped, so replaying a micro-batch is idempotent when
    the stream passes its batch ID as the version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str] = (),
        newest: str = VERSION,
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = keys
        self.newest = newest

    def read(self) -> DataFrame:
        return self._read(self.folder.commits()).select(*self.schema.names)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        self._write_once(df, version, FULL)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert new keys and update existing ones, at a cost proportional to the size of ``df``.

        Only change sets are written, and they are merged on read. Once they reach the size of the
        last snapshot they are compacted into a new one, which bounds write amplification.
        """
        self._write_once(df, version, CHANGES)
        commits = self.folder.commits()
        if len(commits) > MIN_CHANGE_SETS_TO_COMPACT:
            base_size, *change_sizes = (
                self._stored_bytes(commit) for commit in commits
            )
            if sum(change_sizes) >= base_size:
                with self.folder.writing(commits[-1].version) as path:
                    self._read(commits).write.parquet(path)

    def _write_once(self, df: DataFrame, version: int | None, kind: str) -> None:
        next_version = self.folder.next_version()
        version = next_version if version is None else version
        if version < next_version:
            # A stateful query only commits its state once the batch is fully consumed.
            df.write.format("noop").mode("append").save()
            return
        df = df.select(*self.schema.names, F.lit(version).cast("long").alias(VERSION))
        if kind == CHANGES and self.newest != VERSION:
            df = latest_per_key(df, self.keys, self.newest)
        with self.folder.writing(version, kind) as path:
            df.write.parquet(path)

    def _read(self, commits: Sequence[Commit]) -> DataFrame:
        schema = StructType([*self.schema, StructField(VERSION, LongType())])
        if not commits:
            return small_frame(self.spark, schema, [])
        stored_df = self.spark.read.schema(schema).parquet(
            *(commit.path for commit in commits)
        )
        return (
            latest_per_key(stored_df, self.keys, self.newest)
            if len(commits) > 1
            else stored_df
        )

    def _stored_bytes(self, commit: Commit) -> int:
        filesystem, location = files.hadoop_path(self.spark, commit.path)
        return filesystem.getContentSummary(location).getLength()
