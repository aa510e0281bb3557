"""Stage 3: clean raw quotes, derive features and publish the processed table used downstream."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from quotelens.functions.frames import with_derived_columns
from quotelens.operators.audits import QualityObserver
from quotelens.operators.cleaning import clip_values, fill_indices, keep_valid
from quotelens.operators.duplicates import first_copies, deduplicate_for_reuse
from quotelens.operators.features import (
    compute_component_medians,
    with_calendar,
    with_features,
)
from quotelens.schemas import INDEX_COLUMNS, PROCESSED_QUOTES, QUOTE_COLUMNS
from quotelens.session import materialize
from quotelens.sources.filesystem import write_json
from quotelens.sources.inputs import read_table
from quotelens.sources.outputs import OutputFolder
from quotelens.sources.quote_records import join_records
from quotelens.sources.text_files import (
    accepted_quotes,
    parse_quote_lines,
    read_quote_lines,
)

# The input tables of a ``QuoteLog``.
LOG_TABLES = ("supplier_quotes", "component_catalog", "contract_terms")

logger = logging.getLogger(__name__)


@dataclass
class QuoteLog:
    """Views of a raw quote log at each preprocessing step.

    Filling the indices and computing the medians each require extra scans, so a job should use the
    least processed view that has the columns it needs. ``watch`` can attach observations to the raw
    and deduplicated quotes during the single scan for ``clean`` that reads all columns.
    """

    raw: DataFrame
    components: DataFrame
    contracts: DataFrame
    watch: Callable[[str, DataFrame], DataFrame] = lambda _, quotes: quotes

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> QuoteLog:
        """Read the quote log and the component and contract lookup tables from ``data_dir``."""
        return cls.of(read_table(spark, data_dir, "supplier_quotes"), data_dir)

    @classmethod
    def of(cls, raw: DataFrame, data_dir: str) -> QuoteLog:
        """Create a quote log from ``raw``, reading the two lookup tables from ``data_dir``."""
        components = read_table(raw.sparkSession, data_dir, "component_catalog")
        return cls(
            raw, components, read_table(raw.sparkSession, data_dir, "contract_terms")
        )

    @cached_property
    def distinct(self) -> DataFrame:
        """The first occurrence of each quote, valid or not, with values clipped. Cheap to reuse."""
        return clip_values(self._first_copies[0])

    @cached_property
    def valid(self) -> DataFrame:
        """Valid, deduplicated quotes with ``date`` and ``quarter`` but without the index columns.

        No wide intermediate is materialized, so a single scan reads only the columns it needs.
        """
        return self._validated(clip_values(first_copies(self.raw)))

    @cached_property
    def medians(self) -> DataFrame:
        """The median price of each component."""
        return compute_component_medians(self._validated(self.distinct))

    @cached_property
    def priced(self) -> DataFrame:
        """``valid`` with all derived columns and the component's ``median_price``."""
        return with_features(self._validated(self.distinct), self.medians)

    @cached_property
    def clean(self) -> DataFrame:
        """Valid, deduplicated quotes with all quote columns and missing index values filled."""
        filled = fill_indices(clip_values(self._first_copies[1]), origin=self.distinct)
        valid = keep_valid(filled, self.components, self.contracts)
        return valid.selectExpr("row_no", *QUOTE_COLUMNS)

    @cached_property
    def processed(self) -> DataFrame:
        """``clean`` with all derived columns."""
        return with_features(self.clean, self.medians).selectExpr(
            *PROCESSED_QUOTES.names
        )

    @cached_property
    def _first_copies(self) -> tuple[DataFrame, DataFrame]:
        return deduplicate_for_reuse(
            self.raw.selectExpr("row_no", *QUOTE_COLUMNS), self.watch
        )

    def _validated(self, deduplicated: DataFrame) -> DataFrame:
        without_indices = deduplicated.drop(*INDEX_COLUMNS)
        return with_calendar(
            keep_valid(without_indices, self.components, self.contracts)
        )


def publish_processed(
    quote_log: QuoteLog, output: OutputFolder, table: str = "processed_quotes"
) -> dict[str, Any]:
    """Overwrite the processed table and return its quality report, also saved alongside it."""
    observer = QualityObserver()
    output.write(
        table, observer("processed", replace(quote_log, watch=observer).processed)
    )
    report = observer.report()
    logger.info("%s: %s", table, report)
    write_json(output.spark, output.path(f"{table}_quality.json"), report)
    return report


def load_quote_lines(lines: DataFrame, output: OutputFolder) -> DataFrame:
    """Parse uploaded lines once and quarantine the malformed ones in ``malformed_lines``."""
    parsed = with_derived_columns(
        parse_quote_lines(lines), line_text="IF(status = 'malformed', line_text, NULL)"
    )
    parsed = materialize(parsed, "parsed-lines")
    output.write("malformed_lines", parsed.filter("status = 'malformed'"))
    position_cols = [
        name
        for name in ("line_id", "file_name", "line_no", "n_lines")
        if name in lines.columns
    ]
    return parsed.selectExpr(*position_cols, "status", *QUOTE_COLUMNS)


def publish_quote_files(
    input_dir: str, output: OutputFolder, line_end: str | None = "\n"
) -> DataFrame:
    """Load CSV files recursively and return one row per record. Quoted fields may span lines.

    Overwrites ``accepted_quotes`` (a raw log to preprocess) and ``malformed_lines`` (quarantine).
    If ``line_end`` is None, LF, CR and CRLF are all treated as line terminators.
    """
    lines = read_quote_lines(output.spark, input_dir, line_end, in_subfolders=True)
    records = load_quote_lines(join_records(lines), output)
    output.write("accepted_quotes", accepted_quotes(records))
    return records
