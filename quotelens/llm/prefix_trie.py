"""Build a trie of common conversation prefixes and count the words that prefix sharing would save.

Turns are dictionary-encoded as ids to avoid shuffling text. Conversations are range-partitioned
into shards by their id sequences, and each shard builds a ternary search tree. Most nodes belong
to a single shard. Nodes on a path that crosses a boundary appear in several, each of which computes
partial counts that are then summed. This avoids skew: a prefix or whole conversation shared by a
third of all rows is spread over a third of the shards.

Each conversation is a single record and takes about 300 bytes per turn in one task, regardless of
text length.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    expr,
    lag,
    lead,
    lit,
    min_by,
    size,
    sort_array,
    spark_partition_id,
    struct,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quotelens.llm.tables import (
    get_shuffle_partitions,
    stage,
    text,
    with_group_aggregates,
)
from quotelens.llm.ternary_tree import ROOT, TernaryTree, balanced_insertion_order
from quotelens.operators.joins import broadcast_if_small

TURNS_PER_SHARD = 250_000

_NODE_KEYS = ["conv_id", "depth"]
_TOTAL_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_PARTIAL_NODE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("shard", *_NODE_KEYS, "parent_conv_id", *_TOTAL_COLUMNS)
    ]
    + [("members", pa.list_(pa.int64())), ("path", pa.binary())]
)
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose nodes are keyed by their members' minimum ``conv_id`` and their ``depth``.

    ``nodes`` has one row per node, with ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, and the subtree totals ``n_leaves`` and ``saved_tokens``. Each node saves the
    word count of its last turn times ``n_convs - 1``.

    ``endings`` lists the conversations that end at each node in ascending ``members`` arrays. A
    large group is split across several rows with non-overlapping id ranges.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    turns_per_shard: int = TURNS_PER_SHARD,
) -> PrefixTrie:
    """Build the prefix trie from a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are equal if their role and text match, with nulls treated as empty. They are ordered by
    ``turn``, nulls first, with ties broken by role and then text. Duplicate rows count as separate
    turns, and rows with a null ``conv_id`` are ignored. ``conv_ids`` may list conversations with
    no turns, which end at the root. If there are no conversations, the trie has no nodes.
    """
    sequences = stage(
        _build_turn_sequences(_encode_turns(turns), conv_ids), "turn-sequences"
    )
    n_turns = sequences.agg(F.sum(size("ids") + 1)).first()[0] or 0
    n_shards = max(get_shuffle_partitions(turns), math.ceil(n_turns / turns_per_shard))
    partitioned = sequences.repartitionByRange(n_shards, "ids", "conv_id")
    shards = stage(
        partitioned.withColumn("shard", spark_partition_id()), "sequence-shards"
    )
    cogrouped = shards.groupBy("shard").cogroup(
        stage(_compute_shard_overlaps(shards), "overlaps").groupBy("shard")
    )
    return _merge_partial_nodes(
        stage(
            cogrouped.applyInArrow(
                _build_shard_nodes, from_arrow_schema(_PARTIAL_NODE_SCHEMA)
            ),
            "trie-parts",
        )
    )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a hash of the comma-joined ids that end at each node.

    Large groups are hashed incrementally, row by row, and are never concatenated in memory.
    """
    member_ids = trie.endings.selectExpr(
        *_NODE_KEYS, "members[0] AS first", "array_join(members, ',') ids"
    )
    sorted_ids = (
        member_ids.repartition(*_NODE_KEYS)
        .sortWithinPartitions(*_NODE_KEYS, "first")
        .drop("first")
    )
    digests = sorted_ids.mapInArrow(
        _hash_member_ids, "conv_id long, depth long, ends_sha256 string"
    )
    fill_values = {"ends_sha256": hashlib.sha256().hexdigest()}
    return trie.nodes.join(digests, _NODE_KEYS, "left").fillna(fill_values)


def _encode_turns(turns: DataFrame) -> DataFrame:
    """Dictionary-encode turns, using the minimum row id among equal turns as ``turn_id``.

    Text is retained only where it is needed to break ties on ``turn``.
    """
    role = coalesce(col("role").cast("string"), lit("")).alias("role")
    normalized = turns.select(col("conv_id").cast("bigint"), "turn", role, text())
    normalized = normalized.where("conv_id IS NOT NULL")
    tied = (
        normalized.groupBy("conv_id", "turn")
        .count()
        .where("count > 1")
        .toDF("tied_id", "tied", "n")
    )
    is_tied = expr("conv_id = tied_id AND turn <=> tied")
    hashed = normalized.join(
        broadcast_if_small(stage(tied, "tied-turns")), is_tied, "left"
    ).selectExpr(
        "conv_id",
        "turn",
        "IF(n IS NULL, NULL, struct(role, text)) AS tie_break",
        "unhex(sha2(concat(length(role), ':', role, text), 256)) AS digest",
        r"regexp_count(text, r'[^\x20\x09-\x0D]+') AS n_words",
        "monotonically_increasing_id() AS row_id",
    )
    hashed = stage(hashed, "turn-digests")
    return with_group_aggregates(
        hashed, "digest", ["row_id"], turn_id=(F.min, "row_id")
    )


def _build_turn_sequences(encoded: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    entries = encoded.selectExpr(
        "conv_id", "struct(turn, tie_break, turn_id, n_words) AS entry"
    )
    if conv_ids is not None:
        valid_conv_ids = conv_ids.select(col("conv_id").cast("bigint")).dropna()
        entries = entries.unionByName(valid_conv_ids, allowMissingColumns=True)
    grouped = entries.groupBy("conv_id").agg(
        sort_array(collect_list("entry")).alias("entries")
    )
    return grouped.selectExpr(
        "conv_id", "entries.turn_id AS ids", "entries.n_words AS words"
    )


def _compute_shard_overlaps(shards: DataFrame) -> DataFrame:
    """Count the nodes, from the root down, that each shard shares with the previous and next shard.

    The unpartitioned window processes only one row per shard.
    """

    def count_common_nodes(ids_column: str, neighbor_ids: Column) -> Column:
        is_same = array_append(
            zip_with(ids_column, neighbor_ids, lambda a, b: a.eqNullSafe(b)), False
        )
        return coalesce(array_position(is_same, False), lit(0))

    bounds = shards.groupBy("shard").agg(
        F.min("ids").alias("first"), F.max("ids").alias("last")
    )
    shard_window = Window.orderBy("shard")
    return bounds.select(
        "shard",
        count_common_nodes("first", lag("last").over(shard_window)).alias(
            "n_inherited"
        ),
        count_common_nodes("last", lead("first").over(shard_window)).alias(
            "n_continued"
        ),
    )


def _build_shard_nodes(sequences: pa.Table, overlap: pa.Table) -> pa.Table:
    """Build a shard's tree and return one row per node. Nodes shared across shards have a ``path``.

    Only the first shard containing a shared node counts it as a child and excludes one member from
    its savings. Only the last can count it as a leaf, as longer sequences sort after their prefix.
    """
    shard, n_inherited, n_continued = (column[0].as_py() for column in overlap.columns)
    input_columns = sequences.select(["ids", "words", "conv_id"]).to_pydict()
    rows = sorted(zip(*input_columns.values(), strict=True))
    distinct = [
        (*key, [row[2] for row in group])
        for key, group in groupby(rows, lambda r: r[:2])
    ]

    tree, word_counts, members = TernaryTree(), {}, {}
    for index in balanced_insertion_order(len(distinct)):
        ids, turn_word_counts, conv_ids = distinct[index]
        path = tree.insert(ids)
        word_counts.update(zip(path[1:], turn_word_counts, strict=True))
        members[path[-1]] = conv_ids
    inherited = _compute_path_keys(tree, distinct[0][0], n_inherited)
    continued = _compute_path_keys(tree, distinct[-1][0], n_continued)

    nodes, edges = range(len(tree)), list(tree.walk())
    depths = [0] * len(tree)
    parents = [ROOT] * len(tree)
    n_leaves = [int(node not in continued) for node in nodes]
    for node, parent in edges:
        depths[node], parents[node], n_leaves[parent] = depths[parent] + 1, parent, 0
    min_conv_ids = [members[node][0] if node in members else math.inf for node in nodes]
    n_convs = [len(members.get(node, ())) for node in nodes]
    n_children = [0] * len(tree)
    saved_tokens = [0] * len(tree)
    for node, parent in reversed(edges):
        is_new = node not in inherited
        saved_tokens[node] += (n_convs[node] - is_new) * word_counts[node]
        min_conv_ids[parent] = min(min_conv_ids[parent], min_conv_ids[node])
        n_children[parent] += is_new
        for total in (n_convs, n_leaves, saved_tokens):
            total[parent] += total[node]

    parent_ids = [None, *(min_conv_ids[parent] for parent in parents[1:])]
    columns = [
        [shard] * len(tree),
        min_conv_ids,
        depths,
        parent_ids,
        n_convs,
        n_children,
        n_leaves,
    ]
    columns += [
        saved_tokens,
        list(map(members.get, nodes)),
        list(map((inherited | continued).get, nodes)),
    ]
    return pa.table(columns, schema=_PARTIAL_NODE_SCHEMA)


def _compute_path_keys(
    tree: TernaryTree, ids: list[int], n_nodes: int
) -> dict[int, bytes]:
    """Map a sequence's first ``n_nodes`` nodes to path hashes that are consistent across shards."""
    digest, path_keys = hashlib.sha256(), {}
    for node, symbol in zip(tree.insert(ids)[:n_nodes], ["", *ids], strict=False):
        digest.update(f"{symbol}/".encode())
        path_keys[node] = digest.digest()
    return path_keys


def _merge_partial_nodes(partial_nodes: DataFrame) -> PrefixTrie:
    """Sum the partial counts of boundary nodes and remap all references to their merged ids."""
    boundary = partial_nodes.where("path IS NOT NULL")
    merged_id = F.min("conv_id").over(Window.partitionBy("path")).alias("merged_id")
    id_mapping = boundary.select(struct("shard", *_NODE_KEYS).alias("part"), merged_id)
    id_mapping = broadcast_if_small(stage(id_mapping, "boundary-nodes"))

    def remap_ids(df: DataFrame, column: str, depth_expr: str) -> DataFrame:
        join_key = expr(f"struct(shard, {column} AS conv_id, {depth_expr} AS depth)")
        joined = df.withColumn("part", join_key).join(id_mapping, "part", "left")
        return joined.withColumn(column, coalesce("merged_id", column))

    merged = boundary.groupBy("path", "depth").agg(
        F.min("shard").alias("shard"),
        F.min("conv_id").alias("conv_id"),
        min_by("parent_conv_id", "shard").alias("parent_conv_id"),
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
    )
    nodes = partial_nodes.where("path IS NULL").drop("members").unionByName(merged)
    return PrefixTrie(
        remap_ids(nodes, "parent_conv_id", "depth - 1").select(
            *_NODE_KEYS, "parent_conv_id", *_TOTAL_COLUMNS
        ),
        remap_ids(
            partial_nodes.where("members IS NOT NULL"), "conv_id", "depth"
        ).select(*_NODE_KEYS, "members"),
    )


def _hash_member_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for node, node_rows in groupby(rows, lambda row: row[:2]):
            digest = hashlib.sha256(next(node_rows)[2].encode())
            for *_, ids in node_rows:
                digest.update(f",{ids}".encode())
            yield *node, digest.hexdigest()

    for rows in batched(iter_digests(), _DIGESTS_PER_BATCH):
        yield pa.record_batch(
            list(zip(*rows, strict=True)), [*_NODE_KEYS, "ends_sha256"]
        )
