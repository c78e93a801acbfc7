"""Folder utilities for Hadoop-compatible file systems, and scratch space shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from tidemill.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
VERSION = "version"

_scoped_folders: ContextVar[list["Folder"] | None] = ContextVar(
    "scoped_folders", default=None
)
_owned_folders: set[str] = set()


class Folder:
    """A thin Hadoop ``FileSystem`` wrapper for the operations that jobs need beyond DataFrame I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def uri(self) -> str:
        """Return the fully qualified URI, resolved against Spark's file system and working directory."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def is_on_local_disk(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def size(self) -> int:
        """Return the total size in bytes of the files under this path."""
        return self._files.getContentSummary(self._location).getLength()

    def matching(self, pattern: str) -> list[str]:
        """List the paths under this folder that match a glob pattern."""
        statuses = (
            self._files.globStatus(self._hadoop_path(self._location, pattern)) or []
        )
        return [status.getPath().toString() for status in statuses]

    def values(self, column: str) -> list[str]:
        """List the partition values of the ``<column>=<value>`` subfolders."""
        return [path.rpartition("=")[2] for path in self.matching(f"{column}=*")]

    def numbered(self, column: str) -> list[int]:
        """List the integer partition values of the ``<column>=<number>`` subfolders in ascending order."""
        return sorted(map(int, self.values(column)))

    def move_to(self, target: "Folder") -> None:
        """Rename the folder so that its files appear at ``target`` atomically."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._location.getParent())
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders that the caller created in this run."""
        self._files.delete(self._location, True)

    def note_as_own(self) -> None:
        """Register a newly created folder as owned by this application."""
        _owned_folders.add(self.uri())

    def remove_if_own(self) -> None:
        """Delete the folder only if it is registered as owned by this application."""
        if self.uri() in _owned_folders:
            self.remove()
            _owned_folders.discard(self.uri())

    def remove_at_exit(self) -> None:
        """Delete the folder on application exit. The restriction on :meth:`remove` also applies."""
        self._files.deleteOnExit(self._location)


@contextmanager
def attempt_folder(spark: SparkSession, parent: str) -> Iterator[Folder]:
    """Yield a unique staging location hidden from readers of ``parent``, and delete anything left there on exit."""
    staging = Folder(spark, f"{parent}/_attempt-{uuid.uuid4().hex}")
    try:
        yield staging
    finally:
        staging.remove()


@contextmanager
def written_aside(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a hidden staging path, and rename it to ``parent/name`` if the block succeeds."""
    with attempt_folder(spark, parent) as staging:
        yield staging.path
        staging.move_to(Folder(spark, f"{parent}/{name}"))


def find_latest_version(spark: SparkSession, path: str) -> str | None:
    """Return the path of the highest ``version=<number>`` subfolder, or None if there is none."""
    versions = Folder(spark, path).numbered(VERSION)
    return f"{path}/{VERSION}={versions[-1]}" if versions else None


def get_shared_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="tidemill-")
        Folder(spark, root).remove_at_exit()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch folder under the shared root.

    It is deleted when the enclosing :func:`scratch_scope` exits, or on application exit if there is no scope.
    """
    folder = Folder(
        spark, f"{get_shared_root(spark)}/tidemill-{purpose}-{uuid.uuid4().hex}"
    )
    folder.create()
    scope = _scoped_folders.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()
