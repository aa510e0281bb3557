"""Remove passages duplicated from earlier documents using a distributed suffix sort.

The anchored suffixes from ``suffixes`` are range-partitioned on their leading bytes using sampled
splitters. Each bucket sorts its suffixes with multikey quicksort and finds duplicate windows
locally. A very common passage can span many buckets, so each bucket also emits its earliest
occurrence of every boundary window, and these are compared across buckets.

Suffixes are shuffled as compressed messages. Each task partitions them into at most ``fan_out``
ranges, which keeps messages large and the broadcast small. A corpus that needs more buckets takes
additional shuffle rounds (hops), in which each range is split using its own sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    sha2,
    transform,
    xxhash64,
)

from quotelens.llm.arrays import (
    GOLDEN_GAMMA,
    release_memory,
    releasing_memory,
    run_offsets,
    hash_uint64,
)
from quotelens.llm.spans import replace_spans, merge_spans
from quotelens.llm.suffixes import SuffixLayout
from quotelens.llm.tables import (
    doc_id,
    freeing_scratch,
    packed_row,
    get_shuffle_partitions,
    stage,
    text,
    unpack_row,
    with_group_aggregates,
)
from quotelens.operators.joins import broadcast_if_small

# ``lower`` and ``upper`` delimit a key range; an empty value means unbounded.
_MESSAGE_SCHEMA = (
    "lower binary, upper binary, is_sample boolean, n_records int, records binary"
)

_SAMPLES_PER_RANGE = 64
_EXCERPT_BYTES = 128


@dataclass(frozen=True)
class SuffixSettings:
    """``min_bytes`` is the minimum match length; a task buffers about ``bucket_suffixes`` records."""

    min_bytes: int = 50
    bucket_suffixes: int = 250_000
    fan_out: int = 512

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")


@freeing_scratch
def remove_repeats(
    docs: DataFrame, settings: SuffixSettings = SuffixSettings()
) -> DataFrame:
    """Add ``removed`` (merged ``[start, end)`` duplicate byte ranges) and ``kept`` (the remainder).

    A byte of the UTF-8 text is removed if it lies in a ``min_bytes`` window that also occurs in a
    document with a smaller id. Matching always compares the original input bytes, not hashes.
    Repeats within a document are retained. ``kept`` is binary because a range may end
    mid-character. Null, empty and short texts have nothing removed.

    Rows with the same id count as one document. If their texts differ, the first in byte order is
    used; the others, like rows with a null id, are excluded from matching and have nothing removed.
    A text can be up to 2 GB and is loaded in full by a single task.
    """
    texts_df = docs.select(doc_id(), text()).dropna()
    duplicate_ids_df = stage(
        texts_df.groupBy("doc_id").count().filter("count > 1"), "repeated-ids"
    )
    rows_df = docs.select(packed_row(), doc_id(), text())
    if not duplicate_ids_df.isEmpty():
        duplicates_by_id = texts_df.join(
            broadcast_if_small(duplicate_ids_df), "doc_id", "left_semi"
        ).groupBy("doc_id")
        canonical_df = broadcast_if_small(
            stage(
                duplicates_by_id.agg(sha2(F.min("text"), 256).alias("chosen")), "chosen"
            )
        )
        id_if_canonical = expr("IF(chosen != sha2(text, 256), NULL, doc_id)")
        rows_df = rows_df.join(canonical_df, "doc_id", "left").withColumn(
            "doc_id", id_if_canonical
        )
        texts_df = rows_df.select("doc_id", "text").dropna()
    candidates_df = stage(_sort_buckets(texts_df, settings), "repeats")
    boundary_df = with_group_aggregates(
        candidates_df.filter("window IS NOT NULL"),
        "window",
        ["doc_id", "start"],
        first=(F.min, "doc_id"),
    )
    repeats_df = candidates_df.filter("window IS NULL").unionByName(
        boundary_df.filter("doc_id > first").drop("first")
    )
    spans_df = stage(merge_spans(repeats_df, ["doc_id"], lit("")), "cuts")
    joined_df = rows_df.select("row", "doc_id").join(
        broadcast_if_small(spans_df), "doc_id", "left"
    )
    original_text = coalesce(col("row.text").cast("string"), lit(""))
    return unpack_row(
        joined_df,
        removed=transform(
            expr("nvl(cuts, array())"), lambda span: span.dropFields("filler")
        ),
        kept=replace_spans(original_text, col("cuts")),
    )


def _sort_buckets(texts_df: DataFrame, settings: SuffixSettings) -> DataFrame:
    layout = SuffixLayout(settings.min_bytes)
    n_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_suffixes = max(n_bytes / layout.bytes_per_suffix, 1)
    n_buckets = max(
        n_suffixes / settings.bucket_suffixes, get_shuffle_partitions(texts_df), 2
    )
    n_hops = math.ceil(math.log(n_buckets, settings.fan_out))
    partitioner = _SuffixPartitioner(
        layout, math.ceil(n_buckets ** (1 / n_hops)), n_hops, n_suffixes, settings
    )

    splitters = partitioner.choose_splitters(_sample_keys(texts_df, partitioner))
    first_hop = releasing_memory(
        lambda batches: partitioner.first_hop(batches, splitters)
    )
    messages_df = texts_df.mapInArrow(first_hop, _MESSAGE_SCHEMA)
    for hop in range(2, n_hops + 1):
        shuffled_df = messages_df.repartition("lower").sortWithinPartitions(
            "lower", desc("is_sample")
        )
        messages_df = shuffled_df.mapInArrow(
            partial(partitioner.next_hop, hop=hop), _MESSAGE_SCHEMA
        )
    return messages_df.groupBy("lower").applyInArrow(
        lambda bucket: partitioner.sort_bucket(bucket),
        "doc_id long, start int, end int, window binary",
    )


def _sample_keys(texts_df: DataFrame, partitioner: _SuffixPartitioner) -> np.ndarray:
    """Collect a bounded key sample for the first hop from excerpts sampled uniformly by byte."""
    offsets_df = texts_df.selectExpr(
        "doc_id",
        "text",
        f"explode(sequence(0, octet_length(text), {_EXCERPT_BYTES})) AS start",
    )
    sampled_df = offsets_df.filter(
        pmod(xxhash64("doc_id", "start"), 2**53) / 2**53 < partitioner.sample_rate(1)
    )
    length_with_overlap = _EXCERPT_BYTES + partitioner.layout.length - 1
    excerpt = expr(f"substr(binary(text), start + 1, {length_with_overlap})")
    keys_df = sampled_df.select("doc_id", excerpt.alias("text")).mapInArrow(
        partitioner.keys, "key binary"
    )
    sample = (
        keys_df.orderBy(xxhash64("key"))
        .limit(_SAMPLES_PER_RANGE * partitioner.fan_out)
        .collect()
    )
    return np.array([bytes(row.key) for row in sample], partitioner.layout.dtype["key"])


@dataclass(frozen=True)
class _SuffixPartitioner:
    """Executor-side suffix partitioning and sorting. ``hop`` hops yield ``fan_out ** hop`` ranges."""

    layout: SuffixLayout
    fan_out: int
    n_hops: int
    n_suffixes: float
    settings: SuffixSettings

    def sample_rate(self, hop: int) -> float:
        """Return the fraction of suffixes sampled to choose a hop's splitters."""
        return (
            _SAMPLES_PER_RANGE * self.fan_out**hop / self.n_suffixes
            if hop <= self.n_hops
            else 0
        )

    def keys(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the suffix keys of the input texts."""
        for records in self._extract(batches):
            keys = [record[self.layout.reach :].tobytes() for record in records]
            yield pa.record_batch({"key": pa.array(keys, pa.binary())})

    def choose_splitters(self, keys: np.ndarray) -> np.ndarray:
        """Return distinct keys that split the sample evenly, never including the smallest key."""
        keys = np.unique(keys)
        indices = np.unique(len(keys) * np.arange(1, self.fan_out) // self.fan_out)
        return keys[indices[indices > 0]]

    def first_hop(
        self, batches: Iterable[pa.RecordBatch], splitters: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Extract suffixes from the input texts and range-partition them."""
        partition_records = partial(
            self._deal, lower=b"", splitters=splitters, upper=b"", hop=1
        )
        return map(partition_records, self._loads(self._extract(batches)))

    def next_hop(
        self, batches: Iterable[pa.RecordBatch], hop: int
    ) -> Iterator[pa.RecordBatch]:
        """Partition each range into subranges. A range's sample messages must come first."""
        messages = (msg for batch in batches for msg in batch.to_struct_array())
        empty_keys = np.array([], self.layout.dtype["key"])
        ranges = groupby(
            messages, lambda msg: (msg["lower"].as_py(), msg["upper"].as_py())
        )
        for (lower, upper), range_messages in ranges:
            splitters = empty_keys
            for is_sample, group in groupby(
                range_messages, lambda msg: msg["is_sample"].as_py()
            ):
                chunks = self._loads(map(self._unpack, group))
                if is_sample:
                    chunks = list(chunks)
                    keys = [self.layout.fields(records)["key"] for records in chunks]
                    splitters = self.choose_splitters(np.concatenate(keys))
                for records in chunks:
                    yield self._deal(records, lower, splitters, upper, hop)

    def sort_bucket(self, bucket: pa.Table) -> pa.Table:
        """Sort one bucket and return its duplicate ranges and boundary windows."""
        bounds = [
            bound for name in ("lower", "upper") if (bound := bucket[name][0].as_py())
        ]
        messages = bucket.to_struct_array()
        repeats = self.layout.find_repeats(
            np.concatenate([*map(self._unpack, messages)]), bounds
        )
        release_memory()
        return repeats

    def _extract(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield from self.layout.extract(batch["doc_id"].to_numpy(), batch["text"])

    def _loads(self, chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        buffer, n_buffered = [], 0
        for chunk in chunks:
            buffer.append(chunk)
            n_buffered += len(chunk)
            if n_buffered >= self.settings.bucket_suffixes:
                buffer, n_buffered = [np.concatenate(buffer)], 0
                yield buffer.pop()
        if n_buffered:
            yield np.concatenate(buffer)

    def _draws(self, records: np.ndarray) -> np.ndarray:
        """Hash each suffix's position to [0, 1] so sampling is deterministic across retries."""
        fields = self.layout.fields(records)
        ids, starts = (fields[name].astype(np.uint64) for name in ("doc_id", "start"))
        position_keys = hash_uint64(ids + GOLDEN_GAMMA) + starts
        return hash_uint64(position_keys) / 2.0**64

    def _deal(
        self,
        records: np.ndarray,
        lower: bytes,
        splitters: np.ndarray,
        upper: bytes,
        hop: int,
    ) -> pa.RecordBatch:
        """Partition records into one message per range, plus one for its next-hop sample."""
        range_ids = np.searchsorted(
            splitters, self.layout.fields(records)["key"], side="right"
        )
        message_ids = 2 * range_ids + (self._draws(records) < self.sample_rate(hop + 1))
        order = np.argsort(
            message_ids.astype(np.min_scalar_type(2 * self.fan_out)), kind="stable"
        )
        offsets = run_offsets(message_ids[order])
        range_ids, is_sample = np.divmod(message_ids[order[offsets[:-1]]], 2)
        inner_bounds = (splitters[i : i + 1].tobytes() for i in range(len(splitters)))
        bounds = pa.array([lower, *inner_bounds, upper], pa.binary())
        codec = pa.Codec("zstd", 1)
        packed = [
            self._pack(records[order[start:end]], codec)
            for start, end in pairwise(offsets)
        ]
        return pa.record_batch(
            {
                "lower": bounds.take(range_ids),
                "upper": bounds.take(range_ids + 1),
                "is_sample": is_sample.astype(bool),
                "n_records": np.diff(offsets).astype(np.int32),
                "records": pa.array(packed, pa.binary()),
            }
        )

    def _pack(self, records: np.ndarray, codec: pa.Codec) -> bytes:
        """Compress records. Row-major contexts and column-major metadata compress best."""
        contexts, metadata = np.hsplit(records, [self.layout.width])
        return codec.compress(contexts.tobytes() + metadata.T.tobytes(), asbytes=True)

    def _unpack(self, msg: pa.StructScalar) -> np.ndarray:
        n_records = msg["n_records"].as_py()
        size = n_records * self.layout.dtype.itemsize
        data = np.frombuffer(
            pa.decompress(msg["records"].as_buffer(), size, "zstd"), np.uint8
        )
        contexts, metadata = np.split(data, [n_records * self.layout.width])
        return np.hstack(
            [contexts.reshape(n_records, -1), metadata.reshape(-1, n_records).T]
        )
