"""Store the token ids of a corpus in ORC files, sorted by document id.

``tokens/`` holds one file per shard (a range of document ids), with one row per document. ORC
stores token ids as run-length encoded integers in stripes, which are read in parallel. File, stripe
and row-group statistics, plus Bloom filters on ``doc_id``, enable data skipping for lookups.
``shards/`` records each shard's start offset in the global token stream; it is written last, so
its presence marks the store as complete.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, make_valid_utf8, octet_length, xxhash64

from quotelens.llm.arrays import build_list_column, list_column_to_numpy
from quotelens.llm.tables import ARROW_BATCH_SETTING, doc_id, text
from quotelens.llm.vocabularies import BpeVocabulary, CachingEncoder, Encoder
from quotelens.operators.joins import broadcast_if_small
from quotelens.session import with_settings

_TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARDS_SCHEMA = "shard int, n_documents long, n_tokens long, first_id long, last_id long, start long"

_TEXT_BYTES_PER_BATCH = "4m"


@dataclass(frozen=True)
class StoreLayout:
    """Sharding and ORC settings: about ``shard_text_bytes`` of text per shard, at least one per core."""

    shard_text_bytes: int = 256 << 20
    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01

    def orc_options(self) -> dict[str, str]:
        """Return the Spark ORC writer options for this layout."""
        return {
            "compression": "zstd",
            "orc.compression.zstd.level": "1",
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(min(self.rows_per_index_entry, 5000)),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.rows_per_index_entry),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    vocabulary: BpeVocabulary,
    end_id: int,
    layout: StoreLayout = StoreLayout(),
) -> None:
    """Encode every text, append ``end_id``, and write a new store at ``path``.

    A null or empty text encodes to just ``end_id``. Every row is written, even with a duplicate id;
    rows with the same id are ordered by a hash of their text, and null ids sort first. Raises if
    the store already exists. Texts are never truncated: each is stored as one row, and memory use
    is proportional to its length.
    """
    encoder_type = CachingEncoder if vocabulary.is_word_level() else Encoder

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_type(vocabulary)
        shard = TaskContext.get().partitionId()
        n_written = 0
        for batch in batches:
            ids, offsets = list_column_to_numpy(encoder.encode(batch["text"]))
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(batch.num_rows, shard, np.int32),
                    "offset": n_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": build_list_column(ids, offsets),
                }
            )
            n_written += len(ids)
            pa.default_memory_pool().release_unused()

    texts = docs.select(doc_id(), text())
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    spark = docs.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_shards = max(math.ceil(n_bytes / layout.shard_text_bytes), n_cores)
    sort_keys = ["doc_id", xxhash64("text")]
    ordered = texts.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    tokens = ordered.withColumn("text", make_valid_utf8("text")).mapInArrow(
        encode, _TOKENS_SCHEMA
    )
    tokens = with_settings(tokens, {ARROW_BATCH_SETTING: _TEXT_BYTES_PER_BATCH})
    tokens.write.options(**layout.orc_options()).orc(f"{path}/tokens")

    shards = (
        _read_token_table(spark, path)
        .groupBy("shard")
        .agg(
            count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
        )
    )
    start = expr("sum(n_tokens) OVER (ORDER BY shard) - n_tokens")
    shards.withColumn("start", start).write.orc(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)``, where ``start`` is the document's global token offset.

    Filters on ``doc_id`` are pushed down to the ORC indexes; tokens are read only if ``ids`` is used.
    """
    shards = (
        spark.read.schema(_SHARDS_SCHEMA).orc(f"{path}/shards").select("shard", "start")
    )
    joined = _read_token_table(spark, path).join(broadcast_if_small(shards), "shard")
    return joined.selectExpr("doc_id", "start + offset AS start", "n_tokens", "ids")


def _read_token_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
