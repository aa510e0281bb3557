"""Update the processed table incrementally so that it always matches a full rebuild.

A new quote can affect existing rows in two ways. It may change its component's median, so rows are
stored without their price ratio and the current medians are joined at read time. It may also supply
the value that forward-fills the next month's leading index nulls, so the few rows with such nulls
are tracked separately and upserted again when their fill value changes.

A batch reads historical data only from selected buckets of three ledgers: quote IDs with matching
stems, price counts for its components, and tracked rows for months whose fill values it changes.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotelens.functions.frames import aggregate, with_derived_columns
from quotelens.operators import features, gap_fill
from quotelens.operators.cleaning import FILL_PERIOD, clip_values, keep_valid
from quotelens.operators.duplicates import first_copies
from quotelens.operators.joins import broadcast_if_small, semi_join, anti_join
from quotelens.plans.running import IDS_PER_BUCKET, QUOTE_ID_STEM, RunningMedians
from quotelens.schemas import INDEX_COLUMNS, PROCESSED_COLUMNS, QUOTE_COLUMNS
from quotelens.session import materialize, run_concurrently, scratch_scope
from quotelens.sources.batch_tables import BatchLog, KeyedTable
from quotelens.sources.ledger import Ledger

_RECORD_KEY = ["origin", "source_no"]
_STORED_COLUMNS = [
    name for name in PROCESSED_COLUMNS if name != "price_ratio_vs_median"
]
_HAS_MISSING_INDEX = " OR ".join(f"{name} IS NULL" for name in INDEX_COLUMNS)

logger = logging.getLogger(__name__)


class IncrementalQuoteTable:
    """A processed quote table built from one historical load and any number of incremental uploads.

    Uploads must arrive in ``row_no`` order. Each batch records its ``row_no`` range and is
    committed once its final write, the upsert, completes. After an interruption, replay the uploads
    with any batch boundaries: committed rows are skipped and the rest are merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        components: DataFrame,
        contracts: DataFrame,
        ids_per_bucket: int = IDS_PER_BUCKET,
    ) -> None:
        self._spark = spark
        self._keep_valid = partial(
            keep_valid, components=components, contracts=contracts
        )
        self._ranges = BatchLog(spark, f"{root}/ranges")
        self._ids = Ledger(spark, f"{root}/quote_ids", QUOTE_ID_STEM, ids_per_bucket)
        self._borrowers = Ledger(
            spark, f"{root}/leading_gaps", "_period", ids_per_bucket
        )
        self._months = BatchLog(spark, f"{root}/month_readings")
        self._medians = RunningMedians(spark, root)
        self._table = KeyedTable(spark, f"{root}/table", _RECORD_KEY)

    def read(self) -> DataFrame:
        """Return the processed quotes, keyed by ``origin`` and ``source_no``."""
        stored = self._table.read()
        medians = self._medians.read(self._table.last_batch())
        return features.with_price_ratio(stored, medians).select(
            *_RECORD_KEY, *PROCESSED_COLUMNS
        )

    def loaded_through(self) -> int | None:
        """Return the ``row_no`` high-water mark of loaded uploads, or None if there are none."""
        batch_id = self._table.last_batch()
        return self._ranges.read([batch_id]).first().last_row_no if batch_id else None

    def load_history(self, quotes: DataFrame) -> bool:
        """Initialize the table from a raw log. If already initialized, skip and return False."""
        if self._table.last_batch() is not None:
            logger.info("The history is already loaded")
            return False
        self._load(0, quotes)
        return True

    def load_uploads(self, quotes: DataFrame) -> bool:
        """Merge the raw quotes after ``loaded_through``. Return False if there are none."""
        last_batch_id = self._table.last_batch()
        watermark = self.loaded_through()
        if last_batch_id is None:
            raise ValueError("The history must be loaded before any upload")
        new_quotes = (
            quotes if watermark is None else quotes.filter(f"row_no > {watermark}")
        )
        if new_quotes.isEmpty():
            logger.info("Nothing to load beyond row %s", watermark)
            return False
        self._load(last_batch_id + 1, new_quotes)
        return True

    def _load(self, batch_id: int, quotes: DataFrame) -> None:
        with scratch_scope(self._spark):
            new_quotes = self._prepare(
                batch_id, quotes.selectExpr("row_no", *QUOTE_COLUMNS)
            )
            valid = with_derived_columns(
                self._keep_valid(new_quotes), batch=str(batch_id)
            )
            row_range = aggregate(
                quotes, [], first_row_no="min(row_no)", last_row_no="max(row_no)"
            )
            writes = [
                partial(self._update_months, batch_id, new_quotes),
                partial(
                    self._medians.update, batch_id, with_derived_columns(valid, n="1")
                ),
                partial(self._ranges.write, batch_id, row_range),
                partial(self._ids.append, batch_id, new_quotes.select("quote_id")),
                partial(
                    self._borrowers.append, batch_id, valid.filter(_HAS_MISSING_INDEX)
                ),
            ]
            months, *_ = run_concurrently(self._spark, writes)
            complete = valid.filter(f"NOT ({_HAS_MISSING_INDEX})")
            filled = self._borrowing_rows(batch_id, valid, months).select(
                *complete.columns
            )
            self._table.upsert(batch_id, _to_storage_schema(complete.union(filled)))

    def _prepare(self, batch_id: int, quotes: DataFrame) -> DataFrame:
        """Keep the first row per new quote ID, clip values and fill index nulls within each month.

        Invalid quotes are retained because they suppress later duplicates and supply fill values.
        """
        new_quotes = first_copies(quotes)
        if batch_id:
            known_ids = self._ids.read(batch_id, like=quotes)
            duplicate_ids = materialize(
                semi_join(known_ids, quotes, ["quote_id"]), "resent-ids"
            )
            new_quotes = anti_join(new_quotes, duplicate_ids, ["quote_id"])
        new_quotes = materialize(clip_values(new_quotes), "unseen")
        filled = gap_fill.fill_within_periods(new_quotes, INDEX_COLUMNS, FILL_PERIOD)
        filled = with_derived_columns(
            filled, _period=gap_fill.nulls_last_key(FILL_PERIOD)
        )
        if batch_id:
            latest_expr = f"struct({', '.join(INDEX_COLUMNS)}) AS _latest"
            prev_state = self._months.read([batch_id - 1]).selectExpr(
                "_period", latest_expr
            )
            fill_exprs = {
                name: f"coalesce({name}, _latest.{name})" for name in INDEX_COLUMNS
            }
            filled = with_derived_columns(
                filled.join(broadcast_if_small(prev_state), "_period", "left"),
                **fill_exprs,
            ).drop("_latest")
        return materialize(filled, "added")

    def _update_months(self, batch_id: int, new_quotes: DataFrame) -> DataFrame:
        """Update each month's first and last index values, carried fill values and change flags."""
        months = aggregate(
            new_quotes,
            ["_period"],
            **gap_fill.boundary_aggregates(INDEX_COLUMNS, "row_no"),
        )
        prev_carry = {f"_was_{name}": "double(NULL)" for name in INDEX_COLUMNS}
        months = with_derived_columns(months, **prev_carry)
        if batch_id:
            combined = self._months.read([batch_id - 1]).unionByName(
                with_derived_columns(months, batch=str(batch_id)),
                allowMissingColumns=True,
            )
            prev_carry = {
                f"_was_{name}": f"max(_carry_{name})" for name in INDEX_COLUMNS
            }
            boundary_exprs = gap_fill.boundary_aggregates(
                INDEX_COLUMNS, "batch", "_first_"
            )
            months = aggregate(combined, ["_period"], **boundary_exprs, **prev_carry)
        months = materialize(months, "months")
        with_carry = gap_fill.with_carry_values(
            months, INDEX_COLUMNS, ["_period"], "_first_"
        )
        change_flags = {
            f"_moved_{name}": f"NOT _carry_{name} <=> _was_{name}"
            for name in INDEX_COLUMNS
        }
        return self._months.write(
            batch_id, with_derived_columns(with_carry, **change_flags).drop(*prev_carry)
        )

    def _borrowing_rows(
        self, batch_id: int, valid: DataFrame, months: DataFrame
    ) -> DataFrame:
        """Fill leading index nulls in this batch and in earlier rows whose fill value changed."""
        gap_rows = valid.filter(_HAS_MISSING_INDEX)
        if batch_id:
            changed_months = months.filter(
                " OR ".join(f"_moved_{name}" for name in INDEX_COLUMNS)
            )
            gap_rows = gap_rows.unionByName(
                self._borrowers.read(batch_id, like=changed_months)
            )
        joined = gap_rows.join(
            broadcast_if_small(months.drop(*INDEX_COLUMNS)), "_period"
        )
        is_stale = " OR ".join(
            f"({name} IS NULL AND _moved_{name})" for name in INDEX_COLUMNS
        )
        fill_exprs = {
            name: f"coalesce({name}, _carry_{name})" for name in INDEX_COLUMNS
        }
        return with_derived_columns(
            joined.filter(f"batch = {batch_id} OR {is_stale}"), **fill_exprs
        )


def _to_storage_schema(cleaned: DataFrame) -> DataFrame:
    enriched = features.with_geography(
        features.with_order_value(features.with_calendar(cleaned))
    )
    return enriched.selectExpr(
        "IF(batch = 0, 'history', 'upload') AS origin",
        "row_no AS source_no",
        *_STORED_COLUMNS,
    )
