"""File and directory helpers built on the Hadoop FileSystem API that Spark uses."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession

# The marker file that Spark's writers create when they commit an output directory.
SUCCESS_MARKER = "_SUCCESS"

# A file holding the path of another directory, whose success marker also commits this one.
COMMIT_DEPENDENCY_MARKER = "_COMPLETE_WITH"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_visible_names(spark: SparkSession, directory: str) -> list[str]:
    """Return :func:`list_names` without marker files and hidden entries, which readers skip."""
    return [
        name for name in list_names(spark, directory) if not name.startswith(("_", "."))
    ]


def get_visible_file_sizes(
    spark: SparkSession, directory: str
) -> dict[str, int | None]:
    """Map :func:`list_visible_names`, in order, to sizes in bytes. Subdirectories map to None."""
    sizes = {}
    for name in list_visible_names(spark, directory):
        fs, hadoop_path = _resolve_hadoop_path(spark, f"{directory}/{name}")
        status = fs.getFileStatus(hadoop_path)
        sizes[name] = status.getLen() if status.isFile() else None
    return sizes


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if ``path`` exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def iter_data_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the non-empty files that Spark would read from ``path``, in name order."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isFile():
        yield from [path] if status.getLen() else []
        return
    for name in list_visible_names(spark, path):
        if "=" in name or fs.isFile(_resolve_hadoop_path(spark, f"{path}/{name}")[1]):
            yield from iter_data_files(spark, f"{path}/{name}")


def require_paths_absent(spark: SparkSession, *paths: str | None) -> None:
    """Raise :class:`FileExistsError` if any output path exists, so that a job can fail fast."""
    for path in filter(None, paths):
        if exists(spark, path):
            raise FileExistsError(f"output folder {path} already exists")


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return its fully qualified URI, which is the same on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` or its commit dependency has a success marker."""
    if exists(spark, f"{directory}/{SUCCESS_MARKER}"):
        return True
    fs, marker_path = _resolve_hadoop_path(
        spark, f"{directory}/{COMMIT_DEPENDENCY_MARKER}"
    )
    if not fs.exists(marker_path):
        return False
    with closing(fs.open(marker_path)) as stream:
        return exists(spark, f"{stream.readUTF()}/{SUCCESS_MARKER}")


def set_commit_dependency(spark: SparkSession, directory: str, leader_dir: str) -> None:
    """Make ``directory`` count as committed as soon as ``leader_dir`` has a success marker."""
    temp_path = f"{directory}/{COMMIT_DEPENDENCY_MARKER}.draft"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.writeUTF(make_folder(spark, leader_dir))
    move_file(spark, temp_path, f"{directory}/{COMMIT_DEPENDENCY_MARKER}")


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Commit ``directory`` by creating its success marker."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{directory}/{SUCCESS_MARKER}")
    fs.createNewFile(hadoop_path)


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``. Fails if ``target`` exists."""
    require_paths_absent(spark, target)
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")
