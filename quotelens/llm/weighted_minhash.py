"""Detect near-duplicate documents using weighted MinHash over TF-IDF shingles.

1. Exact duplicates are removed, and the distinct texts are stored in blocks.
2. Each block sends its shingle counts to the tasks that own those shingles, and gets back the
   exact document frequency of the ones that occur in several texts.
3. A text with too much of its weight in shingles unique to it cannot reach the threshold and is
   pruned. All other texts are sampled and assigned to one LSH bucket per band.
4. Each member of a bucket is verified against the bucket's leader. If a bucket still spans
   several clusters after that, the members outside the leader's cluster are verified against all.

The cost of a group of near-duplicates is therefore linear in its size, without losing any
connection within a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    unhex,
)

from quotelens.llm.arrays import (
    build_list_column,
    list_column_to_numpy,
    lengths_to_offsets,
    broadcast_segment_reduce,
    offsets_to_segment_ids,
    concat_ranges,
    rebatch,
    releasing_memory,
    run_offsets,
)
from quotelens.llm.components import connected_components
from quotelens.llm.parcels import FAN_OUT, MESSAGE_SCHEMA, Route, merge_messages
from quotelens.llm.shingles import WeightedSampler, count_shingles
from quotelens.llm.tables import (
    doc_id,
    freeing_scratch,
    salted_join,
    packed_row,
    get_shuffle_partitions,
    stage,
    text,
    unpack_row,
    with_group_aggregates,
)
from quotelens.llm.tiles import TilePair, compare_tile_pairs, assign_tile_pairs
from quotelens.operators.joins import broadcast_if_small

_PROFILE_COLUMNS = ("total", "shingles", "weights")

# Lets a similarity that is exactly on the threshold pass despite rounding.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings. By default, a pair at the threshold collides with probability 0.9999.

    A task holds ``block_bytes`` of text or two tiles of ``tile_shingles`` shingles at a time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 24
    band_size: int = 5
    block_bytes: int = 4 << 20
    tile_shingles: int = 200_000
    fan_out: int = FAN_OUT
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")


def smoothed_idf(doc_freq: np.ndarray, n_texts: int) -> np.ndarray:
    """Return the smoothed IDF of a shingle found in ``doc_freq`` of ``n_texts`` distinct texts.

    A second logarithm damps it. The shingles of a heavily duplicated text are frequent only because
    of the duplicates, so with plain IDF a few edits would outweigh them in the largest clusters.
    """
    return 1 + np.log1p(np.log((1 + n_texts) / (1 + doc_freq)))


@freeing_scratch
def duplicate_classes(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster near-duplicate documents and return ``(doc_id, class_id, kept)`` per document.

    ``class_id`` is the smallest id in the cluster, and ``kept`` flags the document with that id.
    Two documents are linked if their texts are equal, or if the weighted Jaccard similarity of
    their shingles reaches the threshold; clusters are the connected components. A shingle's weight
    is its count in the text times its ``smoothed_idf`` over the whole corpus, where exact
    duplicates count once. Texts without words, such as null and empty ones, match only exact
    duplicates. Rows that share an id form one document, with the links of all its texts. Rows with
    a null id are ignored. Texts are never truncated, so memory use is proportional to text length.
    """
    clusters = _cluster_doc_ids(docs, settings)
    return clusters.selectExpr("doc_id", "class_id", "doc_id = class_id AS kept")


@freeing_scratch
def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``duplicate_classes`` cluster, keeping all null-id rows.

    If several rows share a retained id, keep one whose text sorts first in code point order.
    """
    clusters = _cluster_doc_ids(docs, settings)
    duplicates = stage(
        clusters.filter("class_id != doc_id OR n_rows > 1"), "duplicates"
    )
    rows = docs.select(doc_id(), packed_row())
    deduped = rows.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("class_id = doc_id").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_rows = rows.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        )
        first_row = min_by("row", struct("row.text")).alias("row")
        deduped = deduped.union(repeated_rows.groupBy("doc_id").agg(first_row))
    return unpack_row(deduped)


def _cluster_doc_ids(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return ``(doc_id, class_id, n_rows)``, merging clusters that share a document id."""
    rows = _cluster_rows(docs, settings)
    per_id = rows.groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"),
        F.max("class_id").alias("last_class"),
        count("*").alias("n_rows"),
    )
    clusters = stage(per_id, "classes")
    multi_cluster_ids = clusters.filter("class_id != last_class").selectExpr(
        "doc_id", "class_id AS root"
    )
    if multi_cluster_ids.isEmpty():
        return clusters.drop("last_class")
    roots = connected_components(
        rows.join(multi_cluster_ids, "doc_id").select("class_id", "root")
    )
    joined = salted_join(
        clusters, roots.toDF("class_id", "root"), "class_id", ["doc_id"], "left"
    )
    return joined.selectExpr("doc_id", "nvl(root, class_id) AS class_id", "n_rows")


def _cluster_rows(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    rows = docs.select(doc_id(), make_valid_utf8(text()).alias("text")).dropna()
    rows = rows.withColumn("digest", unhex(sha2("text", 256)))
    texts = stage(_deduplicate_texts(rows, settings), "texts")
    roots = _cluster_similar_texts(
        stage(_build_profiles(texts, settings), "profiles"), settings
    )
    clusters = texts.join(roots, "id", "left").selectExpr(
        "digest", "nvl(root, id) AS class_id"
    )
    digests = stage(rows.select("doc_id", "digest"), "digests")
    return salted_join(digests, clusters, "digest", ["doc_id"]).select(
        "doc_id", "class_id"
    )


def _deduplicate_texts(rows: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return distinct texts with their partition id (``task``) and block index in it (``place``)."""

    def assign_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, batch in enumerate(
            rebatch(batches, "text", settings.block_bytes)
        ):
            yield batch.append_column(
                "place", pa.array(np.full(batch.num_rows, block_index))
            )

    by_digest = rows.groupBy("digest")
    distinct = by_digest.agg(F.min("doc_id").alias("id"), first("text").alias("text"))
    with_sizes = distinct.withColumn("n_bytes", octet_length("text"))
    schema = "digest binary, id long, text string, n_bytes int, place long"
    return with_sizes.mapInArrow(assign_blocks, schema).withColumn(
        "task", spark_partition_id()
    )


def _count_shared_shingles(
    texts: DataFrame, to_owners: Route, to_blocks: Route, width: int
) -> DataFrame:
    """Return messages telling each block its shared shingles and their document frequencies."""

    @releasing_memory
    def count_per_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch["block"].to_numpy()
            for start, end in pairwise(run_offsets(blocks)):
                block_shingles = count_shingles(batch["text"][start:end], width)[0]
                shingles, counts = np.unique(block_shingles, return_counts=True)
                owner = ((shingles >> 32) + 2**31) * to_owners.n_addresses >> 32
                columns = [np.full(len(owner), blocks[start]), shingles, counts]
                yield from to_owners.send(blocks[start], owner, columns).to_batches()

    def sum_counts(messages: pa.Table) -> pa.Table:
        blocks, shingles, counts = merge_messages(messages)
        order = np.argsort(shingles)
        counts[order] = broadcast_segment_reduce(
            np.add, counts[order], run_offsets(shingles[order])
        )
        owner = messages["address"][0].as_py()
        is_shared = counts > 1
        return to_blocks.send(
            owner, blocks[is_shared], [shingles[is_shared], counts[is_shared]]
        )

    block_counts = texts.select("block", "text").mapInArrow(
        count_per_block, MESSAGE_SCHEMA
    )
    return to_owners.deliver(block_counts).applyInArrow(sum_counts, MESSAGE_SCHEMA)


def _build_profiles(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Compute the total weight, weighted shared shingles and LSH buckets of each candidate text."""
    stats = texts.selectExpr(
        "count(*)", "sum(n_bytes)", "max(task) + 1", "max(place) + 1"
    ).first()
    n_texts, n_bytes, n_tasks, blocks_per_task = (value or 1 for value in stats)
    texts = texts.withColumn("block", col("place") * n_tasks + col("task"))
    n_owners = max(
        get_shuffle_partitions(texts), math.ceil(n_bytes / (2 * settings.block_bytes))
    )
    to_owners, to_blocks = (
        Route(n, settings.fan_out) for n in (n_owners, n_tasks * blocks_per_task)
    )
    shared_counts = _count_shared_shingles(
        texts, to_owners, to_blocks, settings.shingle_words
    )
    builder = _ProfileBuilder(settings, n_texts)
    return (
        texts.select("block", "id", "text")
        .groupBy("block")
        .cogroup(to_blocks.deliver(stage(shared_counts, "frequencies")))
        .applyInArrow(
            lambda block, frequencies: builder.profile(block, frequencies),
            "id long, total double, own_share double, "
            "shingles array<long>, weights array<double>, buckets array<long>",
        )
    )


class _ProfileBuilder:
    """Weights and samples shingles one block at a time. Sampler tables are built lazily in the task."""

    def __init__(self, settings: MinHashSettings, n_texts: int) -> None:
        self.settings, self.n_texts = settings, n_texts
        self.sampler: WeightedSampler | None = None

    def profile(self, block: pa.Table, frequencies: pa.Table) -> pa.Table:
        """Compute one block's ``_build_profiles`` rows from its ``_count_shared_shingles`` messages."""
        shingles, counts, offsets = count_shingles(
            block["text"], self.settings.shingle_words
        )
        shared_shingles, shared_freqs = merge_messages(frequencies) or np.zeros(
            (2, 0), np.int64
        )
        order = np.argsort(shared_shingles)
        doc_freq = np.maximum(
            _look_up_or_zero(shared_shingles[order], shared_freqs[order], shingles), 1
        )
        weights = counts * smoothed_idf(doc_freq, self.n_texts)

        text_index = offsets_to_segment_ids(offsets)
        is_shared = doc_freq > 1
        total = np.bincount(text_index, weights, block.num_rows).astype(float)
        shared = np.bincount(text_index, weights * is_shared, block.num_rows)
        is_candidate = (shared > 0) & (
            shared >= (self.settings.threshold - _TOLERANCE) * total
        )
        mask = is_shared & is_candidate[text_index]
        shingles = shingles[mask]
        weights = weights[mask]
        offsets = run_offsets(text_index[mask])
        return pa.table(
            {
                "id": block["id"].to_numpy()[is_candidate],
                "total": total[is_candidate],
                "own_share": 1 - shared[is_candidate] / total[is_candidate],
                "shingles": build_list_column(shingles, offsets),
                "weights": build_list_column(weights, offsets),
                "buckets": self._buckets(shingles, weights, offsets),
            }
        )

    def _buckets(
        self, shingles: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        settings = self.settings
        if self.sampler is None and len(shingles):
            self.sampler = WeightedSampler(
                settings.n_bands, settings.band_size, settings.seed
            )
        text_spans = map(slice, offsets[:-1], offsets[1:])
        keys = [
            self.sampler.band_keys(shingles[span], weights[span]) for span in text_spans
        ]
        return pa.array(keys, pa.list_(pa.int64()))


def _cluster_similar_texts(profiles: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return the ``connected_components`` of all similar pairs that share a bucket."""
    members = profiles.selectExpr(
        "id", "own_share", "size(shingles) AS load", "explode(buckets) AS bucket"
    )
    # The leader has the lowest share of unique weight, so it is the likeliest to match all others.
    with_leaders = with_group_aggregates(
        members,
        "bucket",
        ["id"],
        having="n_members > 1",
        n_members=(F.sum, lit(1)),
        leader=(F.min, struct("own_share", "id")),
    )
    followers = with_leaders.selectExpr(
        "bucket", "id", "load", "leader.id AS leader"
    ).filter("id != leader")
    followers = stage(followers, "buckets")
    vectors = profiles.select("id", *_PROFILE_COLUMNS)
    roots = connected_components(
        _find_leader_edges(followers, vectors, settings.threshold)
    )
    return connected_components(
        roots.union(_find_cross_cluster_edges(followers, vectors, roots, settings))
    )


def _find_leader_edges(
    followers: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    @releasing_memory
    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            follower_vecs, leader_vecs = _SparseVectors(batch), _SparseVectors(
                batch, "leader_"
            )
            rows = np.arange(batch.num_rows)
            is_similar = [
                len(leader_vecs.similar(follower_vecs, row, rows[[row]], threshold)) > 0
                for row in rows
            ]
            yield batch.select(["id", "leader"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    leaders = vectors.toDF("leader", *(f"leader_{name}" for name in _PROFILE_COLUMNS))
    pairs = salted_join(
        followers.select("id", "leader").distinct(), leaders, "leader", ["id"]
    )
    return pairs.join(vectors, "id").mapInArrow(verify_pairs, "id long, leader long")


def _find_cross_cluster_edges(
    followers: DataFrame,
    vectors: DataFrame,
    roots: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Return edges between the current clusters, one for each merge found within a tile pair."""

    def compare(
        batch: pa.RecordBatch, tile_pairs: list[TilePair]
    ) -> Iterator[pa.RecordBatch]:
        batch_vecs = _SparseVectors(batch)
        clusters = batch["root"].to_numpy().copy()
        active = batch["active"].to_numpy(zero_copy_only=False)
        rows = np.arange(batch.num_rows)
        edges = []
        for low, high in tile_pairs:
            pair_clusters = clusters[low.start : high.stop]
            for tile, partner in {(low, high), (high, low)}:
                for row in rows[tile][active[tile]]:
                    needs_check = ~active[partner] | (rows[partner] > row)
                    candidates = rows[partner][
                        needs_check & (clusters[partner] != clusters[row])
                    ]
                    matches = batch_vecs.similar(
                        batch_vecs, row, candidates, settings.threshold
                    )
                    matched_clusters = np.unique(clusters[matches])
                    edges += [(other, clusters[row]) for other in matched_clusters]
                    pair_clusters[np.isin(pair_clusters, matched_clusters)] = clusters[
                        row
                    ]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["id", "root"]
        )

    with_roots = followers.join(roots, "id", "left")
    with_roots = salted_join(
        with_roots, roots.toDF("leader", "leader_root"), "leader", ["id"], "left"
    )
    members = with_roots.selectExpr(
        "bucket",
        "id",
        "load",
        "nvl(root, id) AS root",
        "nvl(root, id) != nvl(leader_root, leader) AS active",
    )
    assignments = assign_tile_pairs(stage(members, "members"), settings.tile_shingles)
    return compare_tile_pairs(
        assignments.join(vectors, "id"), compare, "id long, root long"
    )


class _SparseVectors:
    """The profiles in a batch, as sparse vectors."""

    def __init__(self, batch: pa.RecordBatch, prefix: str = "") -> None:
        self.totals = batch[f"{prefix}total"].to_numpy()
        self.shingles, self.offsets = list_column_to_numpy(batch[f"{prefix}shingles"])
        self.weights = list_column_to_numpy(batch[f"{prefix}weights"])[0]
        self.shared = np.add.reduceat(self.weights, self.offsets[:-1])

    def similar(
        self, other: _SparseVectors, row: int, rows: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return the ``rows`` with weighted Jaccard similarity >= ``threshold`` to ``row`` of ``other``."""

        def filter_by_threshold(rows: np.ndarray, overlap: np.ndarray) -> np.ndarray:
            union = self.totals[rows] + other.totals[row] - overlap
            return rows[overlap >= (threshold - _TOLERANCE) * union]

        rows = filter_by_threshold(
            rows, np.minimum(self.shared[rows], other.shared[row])
        )
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        span = slice(*other.offsets[row : row + 2])
        other_weights = _look_up_or_zero(
            other.shingles[span], other.weights[span], self.shingles[indices]
        )
        min_weights = np.minimum(other_weights, self.weights[indices])
        return filter_by_threshold(
            rows, np.add.reduceat(min_weights, lengths_to_offsets(lengths)[:-1])
        )


def _look_up_or_zero(
    sorted_keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Return the value for each of ``query_keys``, or zero if the key is missing."""
    if not len(sorted_keys):
        return np.zeros(len(query_keys), values.dtype)
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == query_keys, values[indices], 0)
