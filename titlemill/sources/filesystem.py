"""Hadoop FileSystem helpers for small metadata files on local disk, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's configuration."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically in any session."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists or matches anything as a glob pattern."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path) or bool(fs.globStatus(jvm_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.isFile(jvm_path)


def require_input(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if no input exists at ``path``."""
    if not exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's entry names non-recursively, or return an empty list if it does not exist."""
    fs, jvm_path = hadoop_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(jvm_path)]
        if fs.exists(jvm_path)
        else []
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file in full."""
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file, creating parent directories as needed."""
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.create(jvm_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a directory recursively. Use only on directories that the caller created."""
    fs, jvm_path = hadoop_path(spark, folder)
    fs.delete(jvm_path, True)
    fs.cancelDeleteOnExit(jvm_path)
