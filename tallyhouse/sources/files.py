"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, when

join = posixpath.join


def _resolve_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` via the JVM, as PySpark does not wrap them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: Column) -> Column:
    """Qualify paths with Spark's default file system and working directory."""
    fs, working_dir = _resolve_filesystem(spark, ".")
    working_dir = fs.makeQualified(working_dir)
    root = working_dir.toString().removesuffix(working_dir.toUri().getPath())
    prefix = when(path.startswith("/"), root).otherwise(
        f"{working_dir.toString().rstrip('/')}/"
    )
    return when(path.rlike("^[A-Za-z][A-Za-z0-9+.-]*:/"), path).otherwise(
        concat(prefix, path)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def list_hidden_files(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> list[str]:
    """List the files Spark ignores in a directory, excluding empty marker files and checksums."""
    fs, glob_path = _resolve_filesystem(spark, join(folder, f"[_.]{pattern}"))
    entries = fs.globStatus(glob_path) or []
    paths = (
        entry.getPath().toString()
        for entry in entries
        if entry.isFile() and entry.getLen()
    )
    return [path for path in paths if not path.endswith(".crc")]


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to a new path."""
    copy_args = (
        *_resolve_filesystem(spark, source),
        *_resolve_filesystem(spark, target),
    )
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(*copy_args, False, False, spark._jsc.hadoopConfiguration())


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    fs.mkdirs(hadoop_path)


class TemporaryFolder:
    """A uniquely named temporary directory, deleted on application exit if not removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        name = f"tallyhouse-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_filesystem(spark, join(parent, name))
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
        self.path = self._system.makeQualified(self._location).toString()

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Raise ``FileExistsError`` rather than overwrite."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    _, temp_path = _resolve_filesystem(
        spark, join(posixpath.dirname(path), f".{uuid.uuid4().hex}.pending")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
