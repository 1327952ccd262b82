"""Helpers for small control files and directory metadata on any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def generate_unique_name() -> str:
    """Return a file or directory name that is unique across runs."""
    return uuid.uuid4().hex


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, in the format Spark uses."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a URI, with spaces and other special characters percent-encoded."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in lexicographic order."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        match.getPath().toString()
        for match in file_system.globStatus(hadoop_path) or []
    ]


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path that matches a glob pattern, or None if there is no match."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def signature(spark: SparkSession, path: str) -> str | None:
    """Return a change-detection fingerprint of file count, size and modification time. None if the path is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    summary = file_system.getContentSummary(hadoop_path)
    return f"{summary.getFileCount()}:{summary.getLength()}:{file_system.getFileStatus(hadoop_path).getModificationTime()}"


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. Raise OSError if the destination already exists or the rename fails."""
    file_system, source = _resolve_hadoop_path(spark, path)
    _, target = _resolve_hadoop_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"cannot move {path} to {new_path}")


class TemporaryFolder:
    """A temporary directory under `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{generate_unique_name()}"
        self._file_system, self._folder = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._folder)
        self._file_system.deleteOnExit(self._folder)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.cancelDeleteOnExit(self._folder)
        self._file_system.delete(self._folder, True)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON document."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{generate_unique_name()}.draft"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    write_bytes(spark, path, text.encode())


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Atomically create a small JSON file. Dates and timestamps are serialised as strings."""
    write_text(spark, path, json.dumps(document, indent=2, default=str))
