"""Detect near-duplicate vectors with E8 lattice LSH and verify them by cosine similarity.

Exact duplicates are collapsed first. In every hash table, each distinct vector is assigned to its
home cell and a few neighbouring cells, and is compared with the vectors whose home is one of those
cells. A pair that collides in several cells is counted only in the first, which a task can derive
from the two vectors alone. Tasks therefore emit a count and one edge per vector, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from quotelens.llm.arrays import build_list_column, list_column_to_numpy, concat_ranges
from quotelens.llm.components import connected_components, find_local_components
from quotelens.llm.lattice import LatticeHash
from quotelens.llm.tables import (
    freeing_scratch,
    salted_join,
    stage,
    vector_norm,
    with_group_aggregates,
)
from quotelens.llm.tiles import TilePair, compare_tile_pairs, assign_tile_pairs

_PAIRS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class CosineSettings:
    """Vectors match at cosine >= ``threshold``. Tasks compare two ``tile_rows`` tiles at a time."""

    threshold: float = 0.98
    hashing: LatticeHash = LatticeHash()
    tile_rows: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("threshold must lie strictly between 0 and 1")


@freeing_scratch
def duplicate_vectors(
    vectors: DataFrame,
    settings: CosineSettings = CosineSettings(),
    within: str | None = "label",
) -> DataFrame:
    """Cluster near-duplicates and return ``(vec_id, n_links, component_id, kept)`` per ``vec_id``.

    ``n_links`` counts the other vectors found whose double-precision cosine similarity meets the
    threshold. ``component_id`` is the minimum id in the connected component, and that vector is
    kept. Only rows with the same non-null value in the ``within`` column are compared; None
    compares all rows. Null vectors, zero vectors and vectors with a null or non-finite element
    never match, nor do vectors of different dimensions. Rows that share an id are deduplicated to
    one vector, and rows with a null id are dropped.
    """
    deduped_vectors = stage(_deduplicate_by_id(vectors, within), "vectors")
    exact_groups = with_group_aggregates(
        deduped_vectors.filter("norm IS NOT NULL").select("vec_id", "digest"),
        "digest",
        ["vec_id"],
        id=(F.min, "vec_id"),
        n_copies=(F.sum, lit(1)),
    )
    exact_groups = stage(exact_groups.drop("digest"), "copies")
    distinct_vectors = exact_groups.filter("vec_id = id").join(
        deduped_vectors, "vec_id"
    )
    distinct_vectors = distinct_vectors.select(
        "id", "n_copies", "scope", "embedding", "norm"
    )

    tile_assignments = assign_tile_pairs(
        _assign_lsh_buckets(distinct_vectors, settings), settings.tile_rows
    )
    edges = compare_tile_pairs(
        tile_assignments.join(distinct_vectors, "id"),
        lambda batch, tile_pairs: _count_edges(batch, tile_pairs, settings),
        "id long, root long, n_links long",
    )
    edges = stage(edges, "found")
    degrees = edges.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = degrees.join(
        connected_components(edges.select("id", "root")), "id", "left"
    )
    memberships = salted_join(exact_groups, components, "id", ["vec_id"], "left")
    result = (
        deduped_vectors.select("vec_id")
        .join(memberships, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "nvl(n_links, 0) + nvl(n_copies - 1, 0) AS n_links",
            "coalesce(root, id, vec_id) AS component_id",
        )
    )
    return result.withColumn("kept", expr("vec_id = component_id"))


def _deduplicate_by_id(vectors: DataFrame, within: str | None) -> DataFrame:
    """Return one row per id. Only rows with a non-null ``norm`` and equal ``scope`` can match."""
    group = lit(0) if within is None else vectors[within]
    content = struct(group.alias("group"), "embedding")
    vec_id = col("vec_id").cast("bigint").alias("vec_id")
    content_by_id = vectors.groupBy(vec_id).agg(F.max(content).alias("content"))
    deduped_vectors = content_by_id.filter("vec_id IS NOT NULL").select(
        "vec_id", "content.*"
    )
    hashes = [xxhash64(lit(seed), "group", "embedding") for seed in (1, 2)]
    return deduped_vectors.select(
        "vec_id",
        "embedding",
        xxhash64("group", size("embedding")).alias("scope"),
        when(col("group").isNotNull(), vector_norm()).alias("norm"),
        struct(*hashes).alias("digest"),
    )


def _assign_lsh_buckets(
    distinct_vectors: DataFrame, settings: CosineSettings
) -> DataFrame:
    cells_per_table = settings.hashing.n_probes + 1

    def hash_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices = np.arange(batch.num_rows)
            cells = _compute_lsh_cells(batch, row_indices, settings)
            offsets = (
                np.arange(batch.num_rows + 1)
                * settings.hashing.n_tables
                * cells_per_table
            )
            yield pa.record_batch(
                {"id": batch["id"], "cells": build_list_column(cells.ravel(), offsets)}
            )

    hashed = stage(
        distinct_vectors.mapInArrow(hash_rows, "id long, cells array<long>"), "cells"
    )
    return hashed.select("id", posexplode("cells").alias("place", "bucket")).selectExpr(
        "bucket",
        "id",
        "1 AS load",
        f"place % {cells_per_table} = 0 AS active",
        f"place div {cells_per_table} AS table_no",
    )


def _compute_lsh_cells(
    batch: pa.RecordBatch, row_indices: np.ndarray, settings: CosineSettings
) -> np.ndarray:
    hashing = settings.hashing
    max_distance = math.sqrt(2 - 2 * settings.threshold)
    values, offsets = list_column_to_numpy(batch["embedding"])
    dims = np.diff(offsets)[row_indices]
    cells = np.empty(
        (len(row_indices), hashing.n_tables, hashing.n_probes + 1), np.int64
    )
    for dim in np.unique(dims):
        dim_rows = row_indices[dims == dim]
        matrix = values[
            concat_ranges(offsets[dim_rows], np.full(len(dim_rows), dim))
        ].reshape(-1, dim)
        unit_vectors = matrix / batch["norm"].to_numpy()[dim_rows, None]
        cells[dims == dim] = hashing.cells(
            unit_vectors, batch["scope"].to_numpy()[dim_rows], max_distance
        )
    return cells


def _count_edges(
    batch: pa.RecordBatch, tile_pairs: list[TilePair], settings: CosineSettings
) -> Iterator[pa.RecordBatch]:
    ids = batch["id"].to_numpy()
    n_copies = batch["n_copies"].to_numpy()
    for pairs in _find_similar_pairs(batch, tile_pairs, settings.threshold):
        pairs = _deduplicate_pairs_across_cells(batch, pairs, settings)
        matched_ids, roots = find_local_components(*ids[pairs])
        endpoints = np.searchsorted(matched_ids, ids[pairs].ravel())
        degrees = np.bincount(endpoints, n_copies[pairs[::-1]].ravel()).astype(np.int64)
        yield pa.record_batch({"id": matched_ids, "root": roots, "n_links": degrees})


def _find_similar_pairs(
    batch: pa.RecordBatch, tile_pairs: list[TilePair], threshold: float
) -> Iterator[np.ndarray]:
    """Yield candidate row index pairs that meet the threshold, in bounded ``(2, n)`` arrays."""
    values, offsets = list_column_to_numpy(batch["embedding"])
    values, norms = values.astype(float), batch["norm"].to_numpy()

    def get_matrix(tile: slice) -> np.ndarray:
        return values[offsets[tile.start] : offsets[tile.stop]].reshape(
            tile.stop - tile.start, -1
        )

    pending, n_pending = [], 0
    for left, right in tile_pairs:
        is_similar = (
            get_matrix(left) @ get_matrix(right).T / (norms[left, None] * norms[right])
            >= threshold
        )
        pairs = np.argwhere(is_similar).T + [[left.start], [right.start]]
        pending.append(pairs[:, pairs[0] < pairs[1]])
        n_pending += pending[-1].shape[1]
        if n_pending >= _PAIRS_PER_BATCH:
            yield np.concatenate(pending, axis=1)
            pending, n_pending = [], 0
    if n_pending:
        yield np.concatenate(pending, axis=1)


def _deduplicate_pairs_across_cells(
    batch: pa.RecordBatch, pairs: np.ndarray, settings: CosineSettings
) -> np.ndarray:
    """Keep each pair only in the first shared cell that is the home cell of either vector.

    Cells are ordered by hash table. Within a table, the home cell of the smaller id comes first.
    """
    ids = batch["id"].to_numpy()
    tables = batch["table_no"].to_numpy()
    is_home_cell = batch["active"].to_numpy(zero_copy_only=False)
    pairs = np.where(ids[pairs[0]] < ids[pairs[1]], pairs, pairs[::-1])
    pairs = pairs[:, is_home_cell[pairs].any(axis=0)]
    row_indices = np.flatnonzero(np.bincount(pairs.ravel()))
    _, first_indices, inverse = np.unique(
        ids[row_indices], return_index=True, return_inverse=True
    )
    cells = _compute_lsh_cells(batch, row_indices[first_indices], settings)
    row_to_vector = np.zeros(batch.num_rows, np.int64)
    row_to_vector[row_indices] = inverse
    for table in range(settings.hashing.n_tables):
        left_cells, right_cells = cells[:, table][row_to_vector[pairs]]
        in_left_home = (right_cells == left_cells[:, :1]).any(axis=1)
        in_right_home = (left_cells == right_cells[:, :1]).any(axis=1)
        pair_tables = tables[pairs[0]]
        collided_earlier = np.where(
            table < pair_tables,
            in_left_home | in_right_home,
            (table == pair_tables) & in_left_home & ~is_home_cell[pairs[0]],
        )
        pairs = pairs[:, ~collided_earlier]
    return pairs
