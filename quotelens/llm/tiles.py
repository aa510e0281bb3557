"""Compare the members of hash buckets in bounded-size tasks, without materialising every pair.

Each bucket is split into tiles, and each tile pair is compared in one task. Most buckets fit in a
single tile, which is compared with itself; the tile pairs of a hot bucket spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from quotelens.llm.arrays import releasing_memory, run_offsets
from quotelens.llm.tables import with_group_aggregates

_TILE_PAIR_KEYS = ("bucket", "low_tile", "high_tile")

# Row slices of the two tiles. They are identical when a tile is paired with itself.
TilePair = tuple[slice, slice]


def assign_tile_pairs(members: DataFrame, tile_load: int) -> DataFrame:
    """Replicate each member once for every tile pair it takes part in.

    ``members`` has ``bucket``, ``id``, a positive ``load`` and the flag ``active``. Any two members
    of a bucket, at least one of them active, are compared in exactly one tile pair. Active members
    are assigned to the first tiles, so a huge bucket with few of them needs few tile pairs.
    """
    with_loads = with_group_aggregates(
        members,
        "bucket",
        ["id"],
        having="n_members > 1 AND active_load > 0",
        n_members=(F.sum, lit(1)),
        total_load=(F.sum, "load"),
        active_load=(F.sum, expr("if(active, load, 0)")),
    )
    n_tiles = ceil(col("total_load") / tile_load)
    n_active_tiles = ceil(col("active_load") / tile_load)
    active = col("active")
    tile = pmod(
        xxhash64("id", "bucket"), when(active, n_active_tiles).otherwise(n_tiles)
    )
    partners = sequence(lit(0), when(active, n_tiles).otherwise(n_active_tiles) - 1)
    assignments = with_loads.select(
        *members.columns, tile.alias("tile"), explode(partners).alias("partner")
    )
    return assignments.selectExpr(
        *members.drop("load").columns,
        "least(tile, partner) AS low_tile",
        "greatest(tile, partner) AS high_tile",
        "tile > partner AS is_high",
    )


def compare_tile_pairs(
    assignments: DataFrame,
    compare: Callable[[pa.RecordBatch, list[TilePair]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to the output of ``assign_tile_pairs``, in batches of complete tile pairs."""

    @releasing_memory
    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile_pair(batches):
            yield from compare(batch, _tile_pair_slices(batch))

    partitioned = assignments.repartition(*_TILE_PAIR_KEYS).sortWithinPartitions(
        *_TILE_PAIR_KEYS, "is_high"
    )
    return partitioned.mapInArrow(compare_partition, schema)


def _tile_pair_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return run_offsets(*(batch[name].to_numpy() for name in _TILE_PAIR_KEYS))


def _rebatch_by_tile_pair(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    carryover = []
    for incoming in batches:
        batch = pa.concat_batches([*carryover, incoming])
        last_start = _tile_pair_offsets(batch)[-2]
        carryover = [batch.slice(last_start)]
        if last_start:
            yield batch.slice(0, last_start)
    yield from carryover


def _tile_pair_slices(batch: pa.RecordBatch) -> list[TilePair]:
    offsets = _tile_pair_offsets(batch)
    starts, ends = offsets[:-1], offsets[1:]
    is_high = batch["is_high"].to_numpy(zero_copy_only=False)
    splits = ends - np.add.reduceat(is_high, starts, dtype=np.int64)
    is_self_pair = (batch["low_tile"].to_numpy() == batch["high_tile"].to_numpy())[
        starts
    ]
    bounds = np.stack(
        [starts, splits, np.where(is_self_pair, starts, splits), ends], axis=1
    )
    return [
        (slice(a, b), slice(c, d)) for a, b, c, d in bounds.tolist() if a < b and c < d
    ]
