"""File utilities for any Hadoop-compatible file system that Spark can access."""

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted paths directly under `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().toString() for status in fs.listStatus(hadoop_path))


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the Parquet files in `source` to `target`, preserving their file names."""
    for path in (path for path in list_dir(spark, source) if path.endswith(".parquet")):
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        if not fs.rename(
            hadoop_path,
            _resolve_hadoop_path(spark, f"{target}/{hadoop_path.getName()}")[1],
        ):
            raise OSError(f"Could not move {path} to {target}.")


def write_note(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small value to a JSON metadata file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_metadata_file(spark: SparkSession, path: str) -> Any:
    """Return the value written by `write_note`, or None if the file is missing or was truncated by a crash."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


class ScratchDirectory:
    """A temporary directory. It generates its own unique name, making it the only kind that is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/{uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._location)
