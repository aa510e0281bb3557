"""Read and write round-trip-safe CSV (RFC 4180, UTF-8, with header).

The only lossy case is an empty string, which is read back as null. Spark's defaults would also trim
whitespace, escape quotes with a backslash, and split values at line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotelens.sources.filesystem import overwrite_writer

_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, directory: str) -> None:
    """Overwrite a directory with CSV files. If ``df`` is sorted, file names follow that order."""
    overwrite_writer(df).options(**_CSV_OPTIONS).csv(directory)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``, failing on a header or type mismatch."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
