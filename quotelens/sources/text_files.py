"""Readers for external text files: supplier quote uploads and downloaded market series.

Both are read line by line so that a malformed line does not affect other records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotelens.functions.frames import (
    aggregate,
    with_derived_columns,
    create_literal_table,
)
from quotelens.functions.parsing import parse_csv_fields, parse_double, parse_long
from quotelens.operators.joins import join_dimension
from quotelens.operators.ordering import with_row_number
from quotelens.schemas import DOUBLE, INPUT_TABLES, LONG, QUOTE_COLUMNS, QUOTE_FIELDS
from quotelens.session import materialize
from quotelens.sources.filesystem import exists, resolve_hadoop_path

_PARSERS = {LONG: parse_long, DOUBLE: parse_double}

# Spark reports URI-encoded file names, where a plus sign is literal and must not decode to a space.
_URL_DECODE_TEMPLATE = "url_decode(replace({}, '+', '%2B'))"
_FILE_NAME = _URL_DECODE_TEMPLATE.format("_metadata.file_name")


def read_quote_lines(
    spark: SparkSession,
    directory: str,
    line_sep: str | None = None,
    in_subfolders: bool = False,
) -> DataFrame:
    """Read the lines of all files in a directory, with a sequential ``line_id`` in file name order.

    ``file_name`` is relative to ``directory``, and ``line_no`` starts at 1 in each file. Large
    files are read in parallel splits. Without ``line_sep``, CR, LF and CRLF all end a line.
    """
    filesystem, hadoop_path = resolve_hadoop_path(spark, directory)
    relative_path_regex = f"^[^/]*(?://[^/]*)?+(?:/[^/]+){{{filesystem.makeQualified(hadoop_path).depth()}}}/(.*)"
    path_expr = _URL_DECODE_TEMPLATE.format(
        f"regexp_extract(_metadata.file_path, '{relative_path_regex}')"
    )
    lines_df = spark.read.text(
        directory, lineSep=line_sep, recursiveFileLookup=in_subfolders
    ).selectExpr(
        "_metadata.file_path AS file_path",
        f"coalesce(nullif({path_expr}, ''), {_FILE_NAME}) AS file_name",
        "_metadata.file_block_start AS part_start",
        "monotonically_increasing_id() AS place_in_part",
        "value AS line_text",
    )
    numbered_df = with_row_number(
        lines_df, ["file_path", "part_start", "place_in_part"], "line_id"
    )
    offsets_df = materialize(
        aggregate(numbered_df, ["file_path"], first_id="min(line_id)"), "files"
    )
    return join_dimension(
        numbered_df, offsets_df, "file_path", "inner", spread_by=["line_id"]
    ).selectExpr(
        "line_id", "file_name", "line_id - first_id + 1 AS line_no", "line_text"
    )


def parse_quote_lines(lines_df: DataFrame) -> DataFrame:
    """Drop header and blank lines, then add ``status`` and the typed quote columns.

    A line is ``accepted`` if it is well-formed CSV with one field per quote column. Empty fields
    and invalid numbers become null. All quote columns of a ``malformed`` line are null.
    """
    records_df = lines_df.filter("line_no != 1 AND trim(line_text) != ''")
    split_df = with_derived_columns(records_df, fields=parse_csv_fields("line_text"))
    is_well_formed = f"array_size(fields) = {len(QUOTE_COLUMNS)}"
    field_exprs = {
        name: f"IF({is_well_formed}, nullif(get(fields, {position}), ''), NULL)"
        for position, name in enumerate(QUOTE_COLUMNS)
    }
    parsed_df = with_derived_columns(
        split_df, status=f"IF({is_well_formed}, 'accepted', 'malformed')", **field_exprs
    )
    return coerce_numbers(parsed_df.drop("fields"))


def coerce_numbers(df: DataFrame) -> DataFrame:
    """Parse the numeric quote columns from strings into their declared types.

    Columns of the same type share one lambda. Inlining the parser for each column would generate
    a method too large for the JVM to compile.
    """
    for data_type, parse in _PARSERS.items():
        names = [name for name in QUOTE_COLUMNS if QUOTE_FIELDS[name] == data_type]
        numbers_expr = f"transform(array({', '.join(names)}), text -> {parse('text')})"
        column_exprs = {
            name: f"_numbers[{position}]" for position, name in enumerate(names)
        }
        df = with_derived_columns(
            with_derived_columns(df, _numbers=numbers_expr), **column_exprs
        ).drop("_numbers")
    return df


def accepted_quotes(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted lines as raw quotes, with ``row_no`` reflecting load order."""
    return parsed_df.filter("status = 'accepted'").selectExpr(
        "line_id AS row_no", *QUOTE_COLUMNS
    )


def read_series_files(
    spark: SparkSession, directory: str, feed: str = "live"
) -> DataFrame:
    """Read CSV files, one per series and named after it, into the ``market_series`` schema.

    The two columns are read as date and value regardless of their headers. The header row is kept;
    ``series.parse_observations`` drops it like any other invalid row. Files that are unreadable
    or not two-column CSV yield no observations.
    """
    reader = spark.read.options(ignoreCorruptFiles=True, ignoreMissingFiles=True)
    lines_df = reader.text(directory).selectExpr(
        rf"regexp_replace({_FILE_NAME}, r'(?i)\.csv(\.\w+)?$', '') AS series_id",
        f"{parse_csv_fields('value')} AS fields",
        "_metadata.file_modification_time AS fetched_at",
    )
    return (
        lines_df.filter("array_size(fields) = 2")
        .withColumn("feed", lit(feed))
        .selectExpr(
            "series_id",
            "feed",
            "get(fields, 0) AS obs_date",
            "get(fields, 1) AS obs_value",
            "fetched_at",
        )
    )


def read_series_feeds(
    spark: SparkSession, download_dir: str | None, backup_dir: str | None
) -> DataFrame:
    """Read and union the ``live`` and ``fallback`` feeds. Either directory may be missing."""
    feeds_df = create_literal_table(spark, [], INPUT_TABLES["market_series"])
    for feed, directory in (("live", download_dir), ("fallback", backup_dir)):
        if directory and exists(spark, directory):
            feeds_df = feeds_df.unionByName(read_series_files(spark, directory, feed))
    return feeds_df
