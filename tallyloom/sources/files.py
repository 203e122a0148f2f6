"""List directories and read and write small metadata files through Spark's Hadoop FileSystem API."""

from __future__ import annotations

import hashlib
import json
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM so that the number of Py4J calls does not grow with the listing.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        _get_java_class(spark, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(paths)
        .mkString("\n")
    )
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def absolute(spark: SparkSession, path: str) -> str:
    """Return the absolute path including its scheme, as required by the catalog."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, in the format used by ``DataFrame.inputFiles``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def signature(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file or directory is rewritten.

    It combines the size with a file's modification time or a hash of a directory's entry names. Object stores do not
    track modification times for directories.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isFile():
        return f"{status.getLen()}:{status.getModificationTime()}"
    return f"{size(spark, path)}:{hashlib.sha256('/'.join(list_names(spark, path)).encode()).hexdigest()}"


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document."""
    payload = json.dumps(content, indent=2).encode()
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(payload)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document. Return None if it is missing or was truncated by an interrupted write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in (
            "ChecksumException",
            "EOFException",
        ):
            return None
        raise
    finally:
        stream.close()
