"""Fingerprints for detecting whether the inputs of a stored result have changed."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quotelens.schemas import INPUT_TABLES
from quotelens.session import run_concurrently
from quotelens.sources.inputs import table_path
from quotelens.sources.outputs import OutputFolder


def content_fingerprint(df: DataFrame) -> str:
    """Compute an order-independent digest of all rows in one pass, shuffling only partial sums."""
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in df.columns)
    totals = df.selectExpr(
        "count(*)", f"sum(cast(xxhash64({hash_args}) AS decimal(28, 0)))"
    ).first()
    return ":".join(str(total or 0) for total in totals)


def file_fingerprint(spark: SparkSession, path: str) -> str:
    """Compute a digest of the paths, sizes and modification times of the data files under a path.

    Spark lists the files without opening them, so this is cheap for a table of any size.
    """
    try:
        files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return "absent"
    return content_fingerprint(files_df.select("path", "length", "modificationTime"))


def fingerprint_sources(
    spark: SparkSession, data_dir: str, sources: Iterable[str]
) -> dict[str, str]:
    """Return the ``file_fingerprint`` of each source (an input table name or a directory).

    Call this before reading the sources so that files modified during the read count as changed.
    """
    paths = {
        name: table_path(data_dir, name) if name in INPUT_TABLES else name
        for name in sources
    }
    jobs = [partial(file_fingerprint, spark, path) for path in paths.values()]
    return dict(zip(paths, run_concurrently(spark, jobs), strict=True))


def is_current(
    spark: SparkSession, data_dir: str, fingerprints: Mapping[str, str] | None
) -> bool:
    """Return whether ``fingerprints`` still match the sources in ``data_dir``; False if unknown."""
    return (
        bool(fingerprints)
        and fingerprint_sources(spark, data_dir, fingerprints) == fingerprints
    )


@contextmanager
def publishing(
    spark: SparkSession,
    data_dir: str,
    sources: Iterable[str],
    output_dir: str | None,
    *tables: str,
) -> Iterator[OutputFolder]:
    """Yield an ``OutputFolder``, then record the source fingerprints for ``tables``.

    Nothing is recorded without an ``output_dir``, since later jobs could not locate the tables.
    """
    output = OutputFolder.at(spark, output_dir)
    fingerprints = fingerprint_sources(spark, data_dir, sources if output_dir else ())
    with output.made_from(fingerprints, *(tables if output_dir else ())):
        yield output
