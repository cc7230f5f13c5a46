"""Replace a report in place, for consumers that only read plain ``part-`` files."""

from __future__ import annotations

from pyspark.sql import SparkSession

from linkloom.sources.files import (
    SUCCESS_MARKER,
    exists,
    make_folder,
    mark_complete,
    move_file,
    read_text_file,
    get_visible_file_sizes,
    write_text_file,
)
from linkloom.sources.versions import VersionedFolder

_LISTING = "_FILES"


class ReportFolder:
    """A directory whose visible files, ``part-00000`` onwards, are the latest report.

    Each run writes to a staging directory under the hidden ``_runs``, along with a manifest that
    later runs use to verify file ownership. Nothing is deleted: a replaced report is archived in
    the ``superseded`` subdirectory of the run that replaced it.

    Multiple files cannot be replaced atomically, so ``_SUCCESS`` is absent during the swap. Files
    from two reports are never visible together, and the next run recovers from an interrupted one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path
        self._runs = VersionedFolder(spark, f"{path}/_runs")

    def new_draft(self) -> str:
        """Return a new staging path for the next report. Fails fast if :meth:`own_files` raises."""
        self.own_files()
        return self._runs.new_path()

    def own_files(self) -> list[str]:
        """Return the visible file names.

        Raises :class:`FileExistsError` if a file's name and size match no run's manifest.
        """
        sizes = get_visible_file_sizes(self._spark, self.path)
        untracked_files = {f"{name} {size}": name for name, size in sizes.items()}
        for run in self._runs.attempts():
            if untracked_files and exists(self._spark, f"{run.path}/{_LISTING}"):
                for entry in read_text_file(
                    self._spark, f"{run.path}/{_LISTING}"
                ).splitlines():
                    untracked_files.pop(entry, None)
        if untracked_files:
            first_untracked = min(untracked_files.values())
            raise FileExistsError(
                f"{self.path} holds {first_untracked}, which no replaceable report wrote"
            )
        return list(sizes)

    def publish(self, staging_dir: str) -> None:
        """Replace the current report with the files in ``staging_dir``, preserving name order."""
        old_files = self.own_files()
        staged_sizes = get_visible_file_sizes(self._spark, staging_dir)
        new_files = [name for name, size in staged_sizes.items() if size] or list(
            staged_sizes
        )[:1]
        renames = {name: f"part-{index:05d}" for index, name in enumerate(new_files)}
        manifest = "".join(
            f"{target} {staged_sizes[name]}\n" for name, target in renames.items()
        )
        write_text_file(self._spark, f"{staging_dir}/{_LISTING}", manifest)
        if exists(self._spark, f"{self.path}/{SUCCESS_MARKER}"):
            old_files.insert(0, SUCCESS_MARKER)
        make_folder(self._spark, f"{staging_dir}/superseded")
        for name in old_files:
            move_file(
                self._spark, f"{self.path}/{name}", f"{staging_dir}/superseded/{name}"
            )
        for name, target in renames.items():
            move_file(self._spark, f"{staging_dir}/{name}", f"{self.path}/{target}")
        mark_complete(self._spark, self.path)
