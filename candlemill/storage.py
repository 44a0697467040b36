"""Folder utilities for the cluster's shared file system, using the connector for each path's scheme."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from candlemill.errors import StorageError

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Commit marker, written last. Spark's readers skip names that start with an underscore or a dot.
COMPLETE_MARKER = "_COMPLETE"

# Folders created by this run. No other folders are ever deleted.
_own_folders: set[str] = set()


def ensure_shared_root(spark: SparkSession) -> str:
    """Return the root folder shared by all executors, and ensure a checkpoint directory is set.

    If none is configured, only local mode falls back to a temporary folder, deleted on exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise StorageError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that executors share"
            )
        root = tempfile.mkdtemp(prefix="candlemill-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def unique_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root, for output that outlives the call."""
    return f"{ensure_shared_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary shared folder owned by this run, and delete it when the block exits."""
    folder = unique_shared_path(spark, "scratch")
    _create_owned_folder(spark, folder)
    try:
        yield folder
    finally:
        _remove_if_owned(spark, folder)


@dataclass(frozen=True)
class VersionedFolder:
    """A folder whose content is replaced atomically, so an interrupted write cannot corrupt it.

    New content is written to a separate ``version=N`` folder and becomes visible only once it is
    committed with a marker. A run deletes only superseded versions that it created. Versions from
    earlier runs are kept; :meth:`superseded_folders` lists them for an external retention policy.
    There is no locking, so concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether the path contains any version folders."""
        return bool(glob_paths(self.spark, f"{self.path}/version=*"))

    def current_folder(self) -> str | None:
        """Return the latest committed version folder, or ``None`` if there is none."""
        return next(self._complete_folders(), None)

    def superseded_folders(self) -> list[str]:
        """List the version folders, committed or not, that are older than the current one."""
        return self._folders_before(self.current_folder())

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield a new, empty version folder, and commit it if the block exits without an error."""
        folder = self._folder(max(self._all_versions(), default=0) + 1)
        _create_owned_folder(self.spark, folder)
        yield folder
        mark(self.spark, folder)

    def remove_own_superseded(self, num_retained: int = 0) -> None:
        """Delete this run's superseded versions, except for the latest ``num_retained``."""
        for folder in self.superseded_folders()[: -num_retained or None]:
            _remove_if_owned(self.spark, folder)

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _all_versions(self) -> list[int]:
        names = list_visible_names(self.spark, self.path)
        matches = [re.fullmatch(r"version=(\d+)", name) for name in names]
        if not all(matches):
            raise StorageError(
                f"{self.path} holds something other than this library's versions"
            )
        return sorted(int(match[1]) for match in matches)

    def _complete_folders(self) -> Iterator[str]:
        """Iterate over committed version folders, newest first, checking markers lazily."""
        folders = map(self._folder, reversed(self._all_versions()))
        return (folder for folder in folders if has_marker(self.spark, folder))

    def _folders_before(self, folder: str | None) -> list[str]:
        folders = list(map(self._folder, self._all_versions()))
        return folders[: folders.index(folder)] if folder else []


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entries that Spark would read, or return an empty list if the folder is missing."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under a folder."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def mark(spark: SparkSession, folder: str, marker: str = COMPLETE_MARKER) -> None:
    """Create a marker file in a folder. The default marker indicates that the write is complete."""
    file_system, path = _resolve_hadoop_path(spark, f"{folder}/{marker}")
    file_system.create(path).close()


def has_marker(spark: SparkSession, folder: str, marker: str = COMPLETE_MARKER) -> bool:
    """Return whether a folder contains the given marker file, as created by :func:`mark`."""
    file_system, path = _resolve_hadoop_path(spark, f"{folder}/{marker}")
    return file_system.exists(path)


@contextmanager
def appearing_at_once(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a hidden staging path under ``parent``, and publish it by renaming it on success.

    The files appear atomically wherever folder renames are atomic, as on HDFS and POSIX mounts.
    """
    name = uuid.uuid4().hex
    staging_path = f"{parent}/_{name}"
    yield staging_path
    file_system, source = _resolve_hadoop_path(spark, staging_path)
    _, destination = _resolve_hadoop_path(spark, f"{parent}/{name}")
    if not file_system.rename(source, destination):
        raise StorageError(f"could not reveal {staging_path}")


def _create_owned_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(path) or not file_system.mkdirs(path):
        raise StorageError(f"could not make the new folder {folder}")
    _own_folders.add(folder)


def _remove_if_owned(spark: SparkSession, folder: str) -> None:
    if folder in _own_folders:
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)
        _own_folders.remove(folder)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop file system and path objects for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
