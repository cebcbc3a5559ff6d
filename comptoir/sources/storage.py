"""Hadoop FileSystem helpers for file operations that Spark does not expose."""

import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_path(parent: str, prefix: str) -> str:
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, with the scheme and host Spark would use."""
    file_system, target = _resolve(spark, path)
    return file_system.makeQualified(target).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, target = _resolve(spark, path)
    return file_system.exists(target)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it does not exist."""
    file_system, target = _resolve(spark, folder)
    if not file_system.exists(target):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(target)]


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, target = _resolve(spark, folder)
    file_system.mkdirs(target)


class TemporaryFolder:
    """A temporary folder under ``parent``, deleted by :meth:`remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = unique_path(parent, "staging")
        self._file_system, self._made = _resolve(spark, self.path)
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)

    def remove(self) -> None:
        self._file_system.delete(self._made, True)
        self._file_system.cancelDeleteOnExit(self._made)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename ``source`` to ``destination``, failing if the destination exists."""
    file_system, source_path = _resolve(spark, source)
    _, target = _resolve(spark, destination)
    if file_system.exists(target):
        raise FileExistsError(destination)
    if not file_system.rename(source_path, target):
        raise OSError(f"Could not move {source} to {destination}")


def read_text(spark: SparkSession, path: str) -> str:
    file_system, target = _resolve(spark, path)
    stream = file_system.open(target)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically by renaming a temporary file; fail if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    file_system, target = _resolve(spark, temp_path)
    stream = file_system.create(target, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move(spark, temp_path, path)
