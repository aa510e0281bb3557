"""Approximate nearest neighbour search by inner product, using stable projections and a kd-tree.

Implements the method of Sun et al. (2014). A Gaussian projection to ``m`` dimensions multiplies a
squared distance by a chi-square variable with ``m`` degrees of freedom. Candidates are therefore
fetched at increasing projected distance from the query and verified until the ratio of the squared
search radius to the squared distance of the current k-th best exceeds a chi-square quantile. By
then, a better vector would have been found with the corresponding probability.

The top levels of the kd-tree partition the vectors into cells, and each task builds the subtree for
one cell. A query searches its own cell first, then uses the resulting bound to search only the
cells within its chi-square radius. Vectors are never replicated; queries are streamed in batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from quotelens.llm.arrays import (
    build_list_column,
    list_column_to_numpy,
    concat_ranges,
    run_offsets,
    hash_uint64,
)
from quotelens.llm.kd_tree import KdCells, KdTree, find_cells_within_radius
from quotelens.llm.tables import get_shuffle_partitions, stage, vector_norm
from quotelens.operators.ordering import top_n_per_group
from quotelens.session import scratch_scope

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_SHARDED_VECTOR_SCHEMA = (
    "vec_id long, embedding array<double>, width int, point array<double>, shard long"
)

# Round projections to this grid so that squared distances are exact. A leaf on a ring boundary is
# then fetched exactly once, regardless of the summation order in the matrix product.
_GRID_STEP = 2.0**-16

_INITIAL_RADIUS = 1 / 16
_RADIUS_GROWTH = 4
_QUERIES_PER_BATCH = 2_048
_MAX_PENDING_PAIRS = 1 << 15
_PRODUCTS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class SearchSettings:
    """Settings for approximate nearest neighbour search.

    ``confidence`` is the minimum probability of finding a true neighbour, and thus the expected
    recall. Each task holds about ``shard_rows`` vectors. Cell boundaries are fitted on a sample of
    ``samples_per_cell`` vectors per cell, for up to ``max_cells`` cells; beyond that, each cell is
    split across multiple shards.
    """

    dimensions: int = 8
    confidence: float = 0.98
    leaf_size: int = 128
    shard_rows: int = 16_384
    max_cells: int = 16_384
    samples_per_cell: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.confidence < 1:
            raise ValueError("confidence must lie strictly between 0 and 1")


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
    n_verified: Accumulator[int] | None = None,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the approximate top ``k`` by inner product.

    Both inputs need ``vec_id`` and ``embedding`` columns. A query never matches its own id and
    only matches vectors of the same dimension; if there are at most ``k``, all are returned.
    Scores are exact in double precision, and ties are broken by the smaller id. Rows with a null
    id are ignored, as are vectors that are null, zero or have a null or non-finite component.
    Vectors are deduplicated by id, keeping the lexicographically smallest. ``n_verified`` counts
    the inner products computed during the search.
    """
    with scratch_scope(vectors.sparkSession) as scope:
        vectors = stage(_select_valid_vectors(vectors), "vectors")
        index = _ProjectionIndex.of(vectors, k, settings)
        vectors = stage(
            vectors.mapInArrow(index.place, _SHARDED_VECTOR_SCHEMA), "placed-vectors"
        )
        shard_queries = partial(index.place, as_queries=True)
        queries = stage(
            _select_valid_vectors(queries).mapInArrow(
                shard_queries, _SHARDED_VECTOR_SCHEMA
            ),
            "placed-queries",
        )
        search = partial(_search_shards, vectors, index, n_verified)

        local_matches = search(queries.withColumn("floor", lit(-math.inf)))
        kth_scores = local_matches.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        bounded = queries.join(kth_scores, "vec_id", "left").fillna(
            {"floor": -math.inf}
        )
        route = partial(index.route, *_bounding_boxes(vectors, index))
        routed = bounded.mapInArrow(
            route, f"{_SHARDED_VECTOR_SCHEMA}, floor double, shards array<long>"
        )
        cross_shard_matches = search(
            routed.withColumn("shard", explode("shards")).drop("shards")
        )
        top_k = _top_k_per_query(local_matches.union(cross_shard_matches), k)
        return scope.keep(
            top_k.selectExpr("query_id", "int(rank) AS rank", "vec_id", "score")
        )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at ``probability`` by bisection."""

    def cdf(x: float) -> float:
        shapes = [degrees_of_freedom / 2 + term for term in range(int(2 * x) + 50)]
        return sum(
            math.exp(a * math.log(x / 2) - x / 2 - math.lgamma(a + 1)) for a in shapes
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid = vectors.filter(col("vec_id").isNotNull() & vector_norm().isNotNull())
    deduplicated = valid.groupBy(expr("bigint(vec_id) AS vec_id")).agg(
        F.min("embedding").alias("own")
    )
    return deduplicated.selectExpr(
        "vec_id", "cast(own AS array<double>) AS embedding", "size(own) width"
    )


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(matches, ["query_id"], "score DESC, vec_id", k, "rank")


def _bounding_boxes(
    vectors: DataFrame, index: _ProjectionIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum coordinates of each cell. Empty cells get an empty box."""
    cell_expr = f"shard DIV {index.shards_per_cell} AS cell"
    by_cell_and_axis = vectors.selectExpr(cell_expr, "posexplode(point)").groupBy(
        "cell", "pos"
    )
    bounds = by_cell_and_axis.agg(F.min("col"), F.max("col")).toArrow()
    *indices, mins, maxs = map(np.asarray, bounds.columns)
    low = np.full((index.cells.n_cells, index.settings.dimensions), np.inf)
    high = -low
    low[*indices], high[*indices] = mins, maxs
    return low, high


def _search_shards(
    vectors: DataFrame,
    index: _ProjectionIndex,
    n_verified: Accumulator[int] | None,
    queries: DataFrame,
) -> DataFrame:
    """Return each query's top matches in its assigned shards that score at least its ``floor``."""
    combined = queries.unionByName(vectors, allowMissingColumns=True)
    partitioned = combined.repartition(
        get_shuffle_partitions(combined), "shard", "width"
    )
    sorted_rows = partitioned.sortWithinPartitions(
        "shard", "width", isnotnull("floor"), "vec_id"
    )
    search_partition = partial(index.search, n_verified)
    matches = sorted_rows.mapInArrow(
        search_partition, "query_id long, vec_id long, score double"
    )
    return stage(_top_k_per_query(matches, index.k), "neighbours")


@dataclass(frozen=True)
class _ProjectionIndex:
    """Index state shared by all tasks: the projection, its cells and the stopping criterion."""

    settings: SearchSettings
    k: int
    longest: float
    quantile: float
    cells: KdCells
    shards_per_cell: int

    @classmethod
    def of(
        cls, vectors: DataFrame, k: int, settings: SearchSettings
    ) -> _ProjectionIndex:
        """Build the index from the vector count and max norm, fitting cells on a seeded sample."""
        n_vectors, max_norm = vectors.agg(count("*"), F.max(vector_norm())).first()
        n_shards = max(n_vectors / settings.shard_rows, 1)
        depth = min(math.ceil(math.log2(n_shards)), int(math.log2(settings.max_cells)))
        quantile = chi_square_quantile(settings.confidence, settings.dimensions)
        unsharded_index = cls(
            settings, k, max_norm or 1.0, quantile, KdCells.fit(np.zeros((0, 1)), 0), 1
        )
        if n_shards == 1:
            return unsharded_index
        sample_fraction = settings.samples_per_cell * 2**depth / n_vectors
        sample_key = pmod(xxhash64(lit(settings.seed), "vec_id"), 2**53) / 2**53
        sampled_vectors = vectors.filter(sample_key < sample_fraction)
        sample = (
            sampled_vectors.mapInArrow(unsharded_index.place, _SHARDED_VECTOR_SCHEMA)
            .select("vec_id", "point")
            .toArrow()
        )
        points = list_column_to_numpy(sample["point"])[0].reshape(
            -1, settings.dimensions
        )
        cells = KdCells.fit(
            _jitter_points(points, sample["vec_id"].to_numpy())[0], depth
        )
        return cls(
            settings, k, max_norm, quantile, cells, math.ceil(n_shards / cells.n_cells)
        )

    def place(
        self, batches: Iterable[pa.RecordBatch], as_queries: bool = False
    ) -> Iterator[pa.RecordBatch]:
        """Add each row's projected ``point`` and assigned ``shard``.

        Embeddings are first mapped to a unit sphere, where the nearest neighbour has the largest
        inner product. Vectors are divided by the max norm and lifted onto the sphere along an
        extra axis, on which queries are zero. All low-norm vectors share that axis, so its
        projection is fixed at the mean length instead of depending on a single random draw.
        """
        for batch in batches:
            for width in batch["width"].unique().to_pylist():
                rows = batch.filter(pc.equal(batch["width"], width))
                vectors = _column_to_matrix(rows, "embedding")
                shape = (width, self.settings.dimensions)
                projection = np.random.default_rng(self.settings.seed).standard_normal(
                    shape
                )
                norms = np.linalg.norm(vectors, axis=1, keepdims=True)
                scales = norms if as_queries else np.maximum(norms, self.longest)
                points = vectors / scales @ projection
                points = (
                    np.rint((points + np.sqrt(1 - (norms / scales) ** 2)) / _GRID_STEP)
                    * _GRID_STEP
                )
                jittered, hashes = _jitter_points(points, rows["vec_id"].to_numpy())
                salts = hashes % self.shards_per_cell
                shards = self.cells.locate(jittered) * self.shards_per_cell + salts
                point_col = build_list_column(
                    points.ravel(), np.arange(len(rows) + 1) * points.shape[1]
                )
                yield rows.append_column("point", point_col).append_column(
                    "shard", pa.array(shards)
                )

    def route(
        self, low: np.ndarray, high: np.ndarray, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Add ``shards``: the other shards that may hold a match above the query's ``floor``."""
        salts = np.arange(self.shards_per_cell)
        chunk_size = max(_PRODUCTS_PER_BATCH // (len(low) * len(salts)), 1)
        for rows in (
            batch[i : i + chunk_size]
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        ):
            values, offsets = list_column_to_numpy(rows["embedding"])
            scales = np.sqrt(np.add.reduceat(values**2, offsets[:-1])) * self.longest
            radii = self._radii(rows["floor"].to_numpy() / scales)
            query_idx, cells = find_cells_within_radius(
                low, high, _column_to_matrix(rows, "point"), radii
            )
            shards = (cells[:, None] * len(salts) + salts).ravel()
            query_idx = np.repeat(query_idx, len(salts))
            is_other_shard = shards != rows["shard"].to_numpy()[query_idx]
            offsets = np.searchsorted(
                query_idx[is_other_shard], np.arange(len(rows) + 1)
            )
            yield rows.append_column(
                "shards", build_list_column(shards[is_other_shard], offsets)
            )

    def search(
        self, n_verified: Accumulator[int] | None, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Build a kd-tree over each shard's vectors and run the queries sorted after them."""
        indexed_shard = None
        for (*shard, is_query), group in groupby(
            _iter_shard_batches(batches), lambda item: item[0]
        ):
            if not is_query:
                rows = pa.Table.from_batches(batch for _, batch in group)
                rows = rows.take(
                    _first_copies(_column_to_matrix(rows, "embedding"), self.k + 1)
                )
                indexed_shard = shard
                ids = rows["vec_id"].to_numpy()
                vectors = _column_to_matrix(rows, "embedding")
                tree = KdTree(_column_to_matrix(rows, "point"), self.settings.leaf_size)
            for _, queries in group if is_query and shard == indexed_shard else ():
                top_k = _TopKAccumulator(queries, ids, vectors, self.k, self.longest)
                self._search_rings(tree, _column_to_matrix(queries, "point"), top_k)
                if n_verified is not None:
                    n_verified.add(top_k.n_verified)
                yield from top_k.table().to_batches()

    def _search_rings(
        self, tree: KdTree, centres: np.ndarray, top_k: _TopKAccumulator
    ) -> None:
        """Search expanding rings, verifying each leaf in full in the ring of its nearest point."""
        active = np.arange(len(centres))
        prev_radii = np.full(len(centres), -1.0)
        radii = np.full(len(centres), _INITIAL_RADIUS)
        max_radii = (np.maximum(centres - tree.low, tree.high - centres) ** 2).sum(
            axis=1
        )
        while len(active):
            for query_idx, row_idx, distances in tree.leaves_within(
                centres, radii, active
            ):
                min_dist = distances.min(axis=1)
                top_k.verify(
                    query_idx[
                        (min_dist > prev_radii[query_idx])
                        & (min_dist <= radii[query_idx])
                    ],
                    row_idx,
                )
            top_k.settle()
            stop_radii = np.minimum(self._radii(top_k.bars() / top_k.scale), max_radii)
            active = active[radii[active] < stop_radii[active]]
            prev_radii = radii
            radii = np.minimum(_RADIUS_GROWTH * radii, stop_radii)

    def _radii(self, cosines: np.ndarray) -> np.ndarray:
        """Return the squared radii that satisfy the chi-square test, padded for grid rounding."""
        distances = np.sqrt(self.quantile * np.maximum(2 - 2 * cosines, 0))
        return (distances + _GRID_STEP * math.sqrt(self.settings.dimensions)) ** 2


def _column_to_matrix(rows: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    return list_column_to_numpy(rows[column])[0].reshape(rows.num_rows, -1)


def _jitter_points(
    points: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Jitter points within a grid step by their id hash, so a split can separate duplicates."""
    hashes = (hash_uint64(ids.view(np.uint64)) >> 1).view(np.int64)
    return points + hashes[:, None] / 2**63 * _GRID_STEP, hashes


def _iter_shard_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield size-limited batches, each with a single ``(shard, width, is_query)`` key."""
    for batch in batches:
        keys = list(
            map(np.asarray, [batch["shard"], batch["width"], batch["floor"].is_valid()])
        )
        for start, end in pairwise(
            run_offsets(*keys, np.arange(len(batch)) // _QUERIES_PER_BATCH)
        ):
            yield tuple(key[start] for key in keys), batch[start:end]


def _first_copies(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the row indices of the first ``max_copies`` occurrences of each distinct vector.

    Earlier rows win ties, so later duplicates could never appear in a result.
    """
    row_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    _, group_ids, counts = np.unique(row_bytes, return_inverse=True, return_counts=True)
    return np.sort(
        np.argsort(group_ids, kind="stable")[concat_ranges(0, counts) < max_copies]
    )


class _TopKAccumulator:
    """Track each query's top ``k`` verified vectors that score at least its ``floor``."""

    def __init__(
        self,
        queries: pa.RecordBatch,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        max_norm: float,
    ) -> None:
        self.query_ids = queries["vec_id"].to_numpy()
        self.floors = queries["floor"].to_numpy()
        self.queries = _column_to_matrix(queries, "embedding")
        self.ids = ids
        self.vectors = vectors
        self.scale = np.linalg.norm(self.queries, axis=1) * max_norm
        self.scores = np.full((len(queries), k), -np.inf)
        self.rows = np.zeros((len(queries), k), np.int64)
        self.pending: list[np.ndarray] = []
        self.n_pending = self.n_verified = 0

    def bars(self) -> np.ndarray:
        """Return the minimum score needed to enter each query's top k."""
        return np.maximum(self.scores[:, -1], self.floors)

    def verify(self, query_idx: np.ndarray, row_idx: np.ndarray) -> None:
        """Score the given rows against the given queries and buffer the top-k candidate pairs."""
        thresholds = self.bars()[query_idx] - 1e-12 * self.scale[query_idx]
        query_hits, row_hits = np.nonzero(
            self.queries[query_idx] @ self.vectors[row_idx].T >= thresholds[:, None]
        )
        self.pending.append(np.stack([query_idx[query_hits], row_idx[row_hits]]))
        self.n_pending += len(query_hits)
        self.n_verified += len(query_idx) * len(row_idx)
        if self.n_pending > _MAX_PENDING_PAIRS:
            self.settle()

    def settle(self) -> None:
        """Merge the buffered candidate pairs into the top k."""
        if not self.n_pending:
            return
        pairs = np.concatenate(self.pending, axis=1)
        self.pending, self.n_pending = [], 0
        pairs = pairs[:, self.query_ids[pairs[0]] != self.ids[pairs[1]]]
        all_queries = np.arange(len(self.scores))
        k = self.scores.shape[1]
        query_idx = np.concatenate([np.repeat(all_queries, k), pairs[0]])
        row_idx = np.concatenate([self.rows.ravel(), pairs[1]])
        scores = np.concatenate([self.scores.ravel(), *self._exact_scores(pairs)])
        order = np.lexsort([row_idx, -scores, query_idx])
        top_k_idx = order[
            np.searchsorted(query_idx[order], all_queries)[:, None] + np.arange(k)
        ]
        self.scores, self.rows = scores[top_k_idx], row_idx[top_k_idx]

    def _exact_scores(self, pairs: np.ndarray) -> list[np.ndarray]:
        """Compute inner products, summing left to right so that identical vectors tie exactly."""
        n_chunks = pairs.shape[1] * self.vectors.shape[1] // _PRODUCTS_PER_BATCH + 1
        return [
            np.cumsum(self.queries[query_idx] * self.vectors[row_idx], axis=1)[
                :, -1
            ].copy()
            for query_idx, row_idx in np.array_split(pairs, n_chunks, axis=1)
        ]

    def table(self) -> pa.Table:
        """Return an Arrow table with one row per top-k match."""
        query_idx, rank = np.nonzero(self.scores > -np.inf)
        match_ids = self.ids[self.rows[query_idx, rank]]
        return pa.table(
            [self.query_ids[query_idx], match_ids, self.scores[query_idx, rank]],
            schema=_MATCH_SCHEMA,
        )
