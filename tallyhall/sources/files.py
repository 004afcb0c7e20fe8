"""File utilities for any Hadoop-compatible file system available to the session."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def generate_unique_name() -> str:
    """Return a random name that is unique across runs."""
    return uuid.uuid4().hex


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as required by the catalog."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file rather than a folder."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return when a file or a folder's listing last changed, in epoch milliseconds."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's entries."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last name matching a glob pattern, or ``None``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    write_bytes_atomic(spark, path, text.encode())


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{generate_unique_name()}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = join(parent, generate_unique_name())
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller created."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.delete(hadoop_path, True)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
