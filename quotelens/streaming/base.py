"""Base class for streaming jobs: file source, checkpointing and replay of historical data."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quotelens.operators.ordering import split_by_range
from quotelens.schemas import INPUT_TABLES
from quotelens.session import scratch_scope, temporary_settings
from quotelens.sizing import SHUFFLE_PARTITIONS_SETTING, choose_num_partitions

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

MAX_BATCH_BYTES = 8 << 30


class FileStreamJob(ABC):
    """Streams Parquet files from an input directory and updates a table under ``root``.

    Writes are keyed by batch ID, so a micro-batch retried after a failure overwrites its own
    output. Combined with the checkpoint, this gives exactly-once semantics. There is no
    watermark: corrections can arrive more than a year late, and none may be dropped.
    """

    source_table: ClassVar[str]
    arrival_column: ClassVar[str]
    columns: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @abstractmethod
    def updates(self, stream: DataFrame) -> DataFrame:
        """Build the streaming query that emits new or changed rows for each micro-batch."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``updates``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last completed micro-batch."""

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        partitions: int | None = None,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` or else with ``availableNow``.

        The first run fixes the number of state ``partitions``, which defaults to the session's.
        State is never evicted, so it is kept on disk in RocksDB unless the session configures
        another provider. A backlog is read in micro-batches of about ``max_batch_bytes`` of files.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.store(batch_df, batch_id)

        settings = {
            _STATE_STORE_SETTING: self.spark.conf.get(_STATE_STORE_SETTING, _ROCKSDB)
        }
        if partitions:
            settings[SHUFFLE_PARTITIONS_SETTING] = str(partitions)
        schema = StructType(
            [INPUT_TABLES[self.source_table][name] for name in self.columns]
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        reader = self.spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        writer = (
            self.updates(reader.parquet(input_dir))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with temporary_settings(self.spark, settings):
            return writer.start()

    def replay(self, history_df: DataFrame, n_batches: int = 3) -> DataFrame:
        """Replay historical data through the job in arrival order and return the final table.

        The query starts and stops once per batch, as it would under a scheduler. Replay is not
        idempotent: replaying the same table twice double-counts its rows.
        """
        input_dir = f"{self.root}/inbox"
        for batch_df in split_by_range(history_df, self.arrival_column, n_batches):
            batch_df.selectExpr(*self.columns).write.mode("append").parquet(input_dir)
            self.start(
                input_dir, partitions=choose_num_partitions(history_df)
            ).awaitTermination()
        return self.read()
