"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so any path that Spark can read is supported.
"""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from parcelstar.session import is_local_mode


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. As with Spark's readers, it may be a glob."""
    return last_match(spark, path) is not None


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves identically in every application."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob, or ``None`` if nothing matches."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically; raise ``FileExistsError`` if it already exists."""
    with appearing_at_once(spark, path) as temp_path:
        file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
        with closing(file_system.create(hadoop_path, False)) as stream:
            stream.write(text.encode())


@contextmanager
def appearing_at_once(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden temp path to write to, then rename it to ``path``, which must not exist."""
    temp_path = f"{posixpath.dirname(path)}/.pending-{uuid.uuid4().hex}"
    yield temp_path
    file_system, target_path = _resolve_hadoop_path(spark, path)
    _, source_path = _resolve_hadoop_path(spark, temp_path)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise FileExistsError(path)


class ScratchFolder:
    """A new temp folder shared by all executors, deleted on application exit at the latest."""

    def __init__(self, spark: SparkSession, label: str):
        self.path = f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder that is deleted on application exit."""
    return ScratchFolder(spark, label).path


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a scratch folder and delete it when the block exits."""
    folder = ScratchFolder(spark, label)
    try:
        yield folder.path
    finally:
        folder.remove()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may do without that setting; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="parcelstar-"))
        checkpoint_dir = context.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
