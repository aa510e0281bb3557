"""Hadoop FileSystem helpers for small files, directory listings and commit markers."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a full-overwrite writer that creates ``_SUCCESS``, regardless of cluster defaults."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    )


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether an ``overwrite_writer`` write to ``directory`` completed."""
    return exists(spark, f"{directory}/_SUCCESS")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def write_json(
    spark: SparkSession, path: str, document: Any, indent: int | None = 2
) -> None:
    """Write or overwrite a single JSON file. Dates are serialized in ISO format."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=indent, default=str).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a single JSON file."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def read_completion_marker(spark: SparkSession, path: str) -> dict:
    """Read a JSON completion marker, returning ``{}`` if it is missing or partially written."""
    try:
        return read_json(spark, path) if exists(spark, path) else {}
    except json.JSONDecodeError:
        return {}


def remove_owned_folder(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory that the caller created during this run."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, directory)
    filesystem.delete(hadoop_path, True)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
