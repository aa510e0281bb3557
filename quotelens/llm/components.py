"""Connected components of an edge DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from quotelens.llm.tables import stage, with_group_aggregates

_EDGES_PER_BATCH = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, root)`` for each non-root node, where the root is its component's minimum id.

    ``edges`` has two node id columns. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until the graph is a star forest. This takes a polylogarithmic number of steps, none
    of which increases the edge count or collects all neighbours of a node in one task. Before each
    iteration, every task contracts its local edges into stars, which avoids most iterations.
    """
    oriented_edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS id", "least(a, b) AS root"
    )
    edges = stage(oriented_edges.filter("id != root").distinct(), "links")
    while not _is_star_forest(
        edges := stage(
            edges.mapInArrow(_contract_local_components, edges.schema), "stars"
        )
    ):
        edges = stage(_small_star(_large_star(edges)).distinct(), "links")
    return edges


def _contract_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def contract_to_stars(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids, roots = find_local_components(
            *map(np.asarray, pa.concat_batches(buffer).columns)
        )
        return pa.record_batch({"id": ids, "root": roots}).filter(ids != roots)

    buffer = []
    for batch in batches:
        if sum(map(len, buffer)) >= _EDGES_PER_BATCH:
            yield contract_to_stars(buffer)
            buffer = []
        buffer.append(batch)
    if buffer:
        yield contract_to_stars(buffer)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id in its neighbourhood."""
    symmetric_edges = edges.selectExpr(
        "stack(2, id, root, root, id) AS (centre, other)"
    )
    neighbours = with_group_aggregates(
        symmetric_edges, "centre", ["other"], smallest=(F.min, "other")
    )
    larger_neighbours = neighbours.filter("other > centre")
    return larger_neighbours.selectExpr(
        "other AS id", "least(smallest, centre) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    neighbours = with_group_aggregates(edges, "id", ["root"], smallest=(F.min, "root"))
    return neighbours.selectExpr(
        "if(root = smallest, id, root) AS id", "smallest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, id, 1, root, 0) AS (node, up)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("up").alias("up"), count("*").alias("n")
    )
    return degrees.filter("up > 0 AND n > 1").count() == 0


def find_local_components(
    src_ids: np.ndarray, dst_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted node ids of an in-memory edge list and each node's minimum reachable id."""
    ids, endpoints = np.unique(np.concatenate([src_ids, dst_ids]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return ids, ids[parents]
