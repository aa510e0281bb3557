"""Streaming monthly means of the market series, updated as observations and revisions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelens.functions.frames import aggregate, with_derived_columns
from quotelens.operators.series import SERIES_KEY, parse_observations
from quotelens.sources.batch_tables import KeyedTable
from quotelens.streaming.base import FileStreamJob

_MONTH_KEY = [*SERIES_KEY, "date"]


class MonthlyMeansJob(FileStreamJob):
    """Maintains one row per series, feed and month; a micro-batch upserts only affected months."""

    source_table = "market_series"
    arrival_column = "fetched_at"
    columns = (*SERIES_KEY, "obs_date", "obs_value")

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._months = KeyedTable(spark, f"{root}/months", _MONTH_KEY)

    def updates(self, stream: DataFrame) -> DataFrame:
        return aggregate(
            with_derived_columns(
                parse_observations(stream), day="date", date="trunc(date, 'month')"
            ),
            _MONTH_KEY,
            n_observations="count(*)",
            mean_value="avg(value)",
            last_observed="max(day)",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._months.upsert(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self._months.read()
