"""Versioned directories and tables that can be updated safely without a transactional table format.

Every write goes to a new subdirectory and is committed only once its ``_SUCCESS`` marker exists.
Interrupted writes are therefore invisible to readers, and nothing is ever overwritten or deleted.
Each table assumes a single writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.frames import empty_frame
from linkloom.runtime import sql_settings
from linkloom.sources.files import (
    set_commit_dependency,
    is_complete,
    list_names,
    mark_complete,
    move_file,
    list_visible_names,
)

_FULL = "full"
_SUCCESS_MARKER_CONFIG_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_VERSION_FOLDER_PATTERN = re.compile(r"(\d{12})-(\w+)-[0-9a-f]{32}")


class Version(NamedTuple):
    """The number, tag and path of a version directory."""

    number: int
    tag: str
    path: str


class VersionedFolder:
    """A directory of numbered versions, of which only the committed ones are visible to readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def attempts(self) -> list[Version]:
        """Return all versions, including uncommitted ones, newest first."""
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch,
            reversed(list_names(self.spark, self.path)),
        )
        return [
            Version(int(match[1]), match[2], f"{self.path}/{match[0]}")
            for match in matches
            if match
        ]

    def versions(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return (
            version
            for version in self.attempts()
            if is_complete(self.spark, version.path)
        )

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.versions(), None)

    def next_number(self) -> int:
        """Return the latest committed version number plus one, or 0 if there is none."""
        latest = self.latest()
        return 0 if latest is None else latest.number + 1

    def new_path(self, version_number: int | None = None, tag: str = _FULL) -> str:
        """Return a unique path for ``version_number``, which defaults to the next version."""
        version_number = (
            self.next_number() if version_number is None else version_number
        )
        return f"{self.path}/{version_number:012d}-{tag}-{uuid.uuid4().hex}"


@contextmanager
def completed_together(
    spark: SparkSession, leader: str, *others: str
) -> Iterator[None]:
    """Atomically commit the directories written in the block, using ``leader``'s success marker."""
    with sql_settings(spark, {_SUCCESS_MARKER_CONFIG_KEY: "false"}):
        yield
    for directory in others:
        set_commit_dependency(spark, directory, leader)
    for directory in (leader, *others):
        mark_complete(spark, directory)


class ResumableFolder:
    """A plain output directory whose write can be resumed after an interruption at any point.

    Files are written to a hidden staging directory and moved into place only after it is
    committed. ``tag`` identifies the content, so a run only resumes from its own staged output.
    """

    def __init__(self, spark: SparkSession, path: str, tag: str):
        self._spark = spark
        self._path = path
        self._tag = tag
        self._drafts = VersionedFolder(spark, f"{path}/_drafts")

    def require_available(self) -> None:
        """Raise :class:`FileExistsError` if the directory is committed or has unrelated files."""
        has_unrelated_files = (
            list_visible_names(self._spark, self._path) and not self._own_draft()
        )
        if has_unrelated_files or is_complete(self._spark, self._path):
            raise FileExistsError(f"output folder {self._path} already exists")

    def fill(self, write_fn: Callable[[str], None]) -> None:
        """Populate and commit the directory.

        Calls ``write_fn`` with a new staging path, unless committed staged output can be reused.
        """
        self.require_available()
        if not (staging_dir := self._own_draft()):
            write_fn(staging_dir := self._drafts.new_path(tag=self._tag))
            mark_complete(self._spark, staging_dir)
        for name in list_visible_names(self._spark, staging_dir):
            move_file(self._spark, f"{staging_dir}/{name}", f"{self._path}/{name}")
        mark_complete(self._spark, self._path)

    def _own_draft(self) -> str | None:
        latest = self._drafts.latest()
        return latest.path if latest and latest.tag == self._tag else None


class VersionedTable(VersionedFolder):
    """A Parquet table whose current snapshot is its latest committed version."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path)
        self.schema = schema

    def write(
        self,
        df: DataFrame,
        version_number: int | None = None,
        tag: str = _FULL,
        **options,
    ) -> None:
        """Write ``df`` as ``version_number`` (default: the next), passing ``options`` to Spark.

        Numbers up to the latest committed version are skipped, so replaying a batch is idempotent.
        """
        if version_number is None or version_number >= self.next_number():
            df.write.option(_SUCCESS_MARKER_CONFIG_KEY, "true").parquet(
                self.new_path(version_number, tag), **options
            )

    def read(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        latest = self.latest()
        return self.read_versions([latest] if latest else [])

    def read_versions(self, versions: list[Version]) -> DataFrame:
        """Read all rows from the given versions."""
        if not versions:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[version.path for version in versions]
        )
