"""Folder listing and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from pathlib import PurePosixPath
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that avoid one listing task per small file and one read task per 32 files."""
    parallelism = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism),
        "spark.sql.files.openCostInBytes": "64k",
    }


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified, percent-encoded URI, using the default file system if needed."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def extract_relative_path(
    spark: SparkSession, folder: str, uri: Column | str
) -> Column:
    """Extract the path relative to ``folder`` from the full URI of a file under it."""
    depth = len(PurePosixPath(urlsplit(qualified_uri(spark, folder)).path).parents)
    return F.regexp_replace(uri, f"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/", "")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create the folder and its parents if they do not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def list_matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the relative paths under ``folder`` that match a glob pattern."""
    file_system, glob_path = resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString()
        for status in file_system.globStatus(glob_path) or ()
    )
    return ["/".join(path.split("/")[-depth:]) for path in matches]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or folder exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, without overwriting an existing file."""
    temp_path = f"{path}.{uuid.uuid4().hex}.pending"
    file_system, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising FileExistsError if the target exists."""
    file_system, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if not file_system.exists(target_path) and file_system.rename(
        source_path, target_path
    ):
        return
    if file_system.exists(target_path):
        raise FileExistsError(target)
    raise OSError(f"cannot move {source} to {target}")
