"""Small-file I/O and directory listings on Hadoop-compatible file systems, such as HDFS or S3."""

import json
import re
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-\d|meter=|_SUCCESS|_temporary|\.spark-staging|\..*\.crc"
)

_run_folders: set[str] = set()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    filesystem, path = _resolve_hadoop_path(spark, directory)
    if not filesystem.exists(path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(path)]


def require_safe_overwrite(spark: SparkSession, directory: str) -> None:
    """Raise `FileExistsError` if the directory contains anything other than Spark output."""
    unexpected_names = [
        name
        for name in list_names(spark, directory)
        if not _SPARK_OUTPUT_PATTERN.match(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{directory} is not an earlier result: it holds {unexpected_names[0]}"
        )


def write_text(spark: SparkSession, location: str, text: str = "") -> None:
    """Create or overwrite a small text file."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    stream = filesystem.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small text file."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    if not filesystem.exists(path):
        raise FileNotFoundError(location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, location: str, value: Any) -> None:
    """Create or overwrite a small JSON file."""
    write_text(spark, location, json.dumps(value, ensure_ascii=False))


def read_json(spark: SparkSession, location: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_text(spark, location))


def make_run_folder(spark: SparkSession, parent_dir: str) -> str:
    """Create a uniquely named directory in `parent_dir` that is deleted on application exit."""
    location = f"{parent_dir.rstrip('/')}/wattloom-{uuid4().hex}"
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    _run_folders.add(location)
    return location


def remove_from_run_folder(spark: SparkSession, location: str) -> None:
    """Delete an entry from a directory that `make_run_folder` created in this process."""
    if location.rpartition("/")[0] not in _run_folders:
        raise ValueError(f"{location} was not made by this run")
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
