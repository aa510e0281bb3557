"""A random forest of any depth. Every tree bootstraps from all rows and may split on any feature.

Large nodes are split level by level for all trees at once: tasks build partial histograms, and
Spark aggregates them by node. Once a node has at most ``BRANCH_ROWS`` rows, they are shuffled to
one task, which grows the whole subtree, or branch (Panda et al., 2009). Both methods choose the
same splits, so the threshold affects execution but not the trees. A depth-limited forest on many
rows needs no branches: its histograms are smaller than the rows each tree would have to shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from quotelens.config import ModelSettings
from quotelens.functions.frames import aggregate, create_literal_table
from quotelens.functions.numeric import clip
from quotelens.models.ensembles import (
    Block,
    TreeData,
    TreeEnsemble,
    grid_unit,
    on_grid,
    read_blocks,
)
from quotelens.models.levels import (
    DRAW_BITS,
    TALLY_ROWS,
    TIMES_DRAWN,
    Family,
    split_level,
)
from quotelens.models.trees import Binning, Sample, Splits, Tree, grow_branch
from quotelens.session import materialize, scratch_scope
from quotelens.sizing import SHUFFLE_PARTITIONS_SETTING

BRANCH_ROWS = 131_072

# Maximum number of nodes in a forest kept as a model. Each node takes 40 bytes.
MAX_NODES = 1 << 23

# Trees without a depth limit are grown in batches (waves) that each shuffle about this many rows. A
# batch's rows and votes stay on disk until it ends, so this limits disk usage, not forest size.
WAVE_ROWS = 1 << 26

# Partition sizes vary, so target slightly fewer rows than a task can aggregate at once.
_ROWS_PER_PART = TALLY_ROWS * 15 // 16

_NODE_KEY = ["tree", "node"]
_NODE_SCHEMA = "tree long, node long"
_BRANCH_SCHEMA = f"""{_NODE_SCHEMA}, cells array<long>, left array<long>, gains array<double>,
    depths array<long>, values array<double>"""
_VOTE_SCHEMA = "row_no long, value double, depth long"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def fit_forest(
    data: TreeData,
    settings: ModelSettings = ModelSettings(),
    branch_rows: int = BRANCH_ROWS,
) -> TreeEnsemble:
    """Fit a forest limited to ``forest_depth``. Raises if it could exceed ``MAX_NODES`` nodes."""
    n_trees = settings.forest_trees
    depth = settings.forest_depth
    if n_trees * 2 * min(2**depth, data.n_train) > MAX_NODES:
        raise ValueError(
            f"These trees could have over {MAX_NODES} nodes; lower forest_depth"
        )
    histogram_size = (
        2 ** (depth - 1) * len(data.binning.features) * data.n_parts(_ROWS_PER_PART)
    )
    if data.n_train > max(branch_rows, histogram_size):
        branch_rows = 0
    upper_trees = _UpperTrees(
        data.binning, depth, settings.forest_min_leaf_rows, with_all_rows=False
    )
    upper_trees.grow(data, range(n_trees), branch_rows)
    trees = dict(upper_trees.trees)
    if upper_trees.branches:
        branches = upper_trees.grow_branches(
            data.columns(data.train), _branch_to_row, _BRANCH_SCHEMA
        ).toArrow()
        for tree_id, node, *columns in zip(
            *branches.sort_by("node").columns, strict=True
        ):
            branch = Tree(*(column.values.to_numpy() for column in columns))
            trees[tree_id.as_py()] = trees[tree_id.as_py()].graft(node.as_py(), branch)
    step = _vote_quantization_step(data, settings)
    quantized = [
        tree._replace(values=on_grid(tree.values, step)) for tree in trees.values()
    ]
    return TreeEnsemble(
        data.binning, quantized, len(quantized), (data.lowest, data.highest)
    )


def predict_with_deep_forest(
    data: TreeData,
    df: DataFrame,
    settings: ModelSettings = ModelSettings(),
    branch_rows: int = BRANCH_ROWS,
    wave_rows: int = WAVE_ROWS,
) -> DataFrame:
    """Return ``row_no``, ``price`` and maximum leaf ``depth`` per model row, with no depth limit.

    Such a forest is larger than its training data, so it is never assembled. The rows to score are
    shuffled with the training rows to each branch, which scores them and is then discarded. Only
    the splits above the branches reach the driver, a few per ``branch_rows`` rows and tree.
    """
    step = _vote_quantization_step(data, settings)
    features_df = data.columns(df)
    votes = create_literal_table(df.sparkSession, [], _VOTE_SCHEMA)
    with scratch_scope(df.sparkSession) as scope:
        for tree_ids in batched(
            range(settings.forest_trees), max(wave_rows // data.n_train, 1)
        ):
            upper_trees = _UpperTrees(
                data.binning,
                math.inf,
                settings.forest_min_leaf_rows,
                with_all_rows=True,
            )
            upper_trees.grow(data, tree_ids, branch_rows)
            new_votes = upper_trees.grow_branches(
                features_df, upper_trees.vote_in_branch, _VOTE_SCHEMA
            )
            new_votes = new_votes.union(
                features_df.mapInArrow(upper_trees.vote_above_branches, _VOTE_SCHEMA)
            )
            new_votes = new_votes.selectExpr(
                "row_no", f"rint(value / {step!r}D) AS value", "depth"
            )
            totals = aggregate(
                votes.union(new_votes),
                ["row_no"],
                value="sum(value)",
                depth="max(depth)",
            )
            previous_votes, votes = votes, materialize(
                totals, "votes", _SHUFFLE_CLEANUP_CONF
            )
            scope.free(previous_votes)
        price = clip(
            f"value * {step!r}D / {settings.forest_trees}", data.lowest, data.highest
        )
        return scope.keep(votes).selectExpr("row_no", f"{price} AS price", "depth")


def bootstrap_sample(block: Block, tree_id: int) -> Sample:
    """Return a block's rows weighted by their bootstrap counts for this tree, which may be zero."""
    counts = TIMES_DRAWN.astype(np.uint8).take(block.draws(tree_id, DRAW_BITS))
    return Sample(block.bins, counts * block.is_training, block.labels)


def _vote_quantization_step(data: TreeData, settings: ModelSettings) -> float:
    return grid_unit(2 * settings.forest_trees * max(-data.lowest, data.highest))


@dataclass(frozen=True)
class _UpperTrees:
    """The upper levels of a set of trees, and the leaves at which their ``branches`` are rooted.

    A branch receives only its tree's in-bag rows, unless ``with_all_rows`` is set.
    """

    binning: Binning
    max_depth: float
    min_leaf_rows: int
    with_all_rows: bool
    trees: dict[int, Tree] = field(default_factory=dict)
    branches: dict[int, list[int]] = field(default_factory=dict)

    def grow(self, data: TreeData, tree_ids: Sequence[int], branch_rows: int) -> None:
        """Split nodes, one pass per level, until every splittable node fits in a single task.

        A tree with an empty bootstrap sample, possible on tiny datasets, predicts the midrange price.
        """
        default_tree = Tree.of_one_leaf((data.lowest + data.highest) / 2)
        self.trees.update(dict.fromkeys(tree_ids, default_tree))
        if data.n_train <= branch_rows:
            self.branches.update({tree_id: [0] for tree_id in tree_ids})
            return
        families = [Family(tree_id, [0]) for tree_id in tree_ids]
        level = None
        with scratch_scope(data.train.sparkSession) as scope:
            blocks, depth = (
                materialize(data.packed(data.n_parts(_ROWS_PER_PART)), "blocks"),
                0,
            )
            while families:
                parent_level, depth = level, depth + 1
                state = self.trees, families, parent_level, self.min_leaf_rows
                level = split_level(self.binning, blocks, *state)
                if can_grow := depth < self.max_depth:
                    level = materialize(level, "histograms")
                node_rows, families = sorted(level.drop("sums").collect()), []
                for tree_id, rows in groupby(node_rows, lambda row: row.tree):
                    splits = self._split(tree_id, list(rows))
                    families += (
                        self._children(tree_id, splits, branch_rows) if can_grow else ()
                    )
                if parent_level is not None:
                    scope.free(parent_level)

    def grow_branches(
        self, features_df: DataFrame, output_fn: Callable, schema: str
    ) -> DataFrame:
        """Grow each branch and return the rows produced by ``output_fn(key, records, branch)``.

        Branches are compute-heavy for their byte size, so Spark must not coalesce their partitions.
        """

        def grow(key: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
            upper_tree = self.trees[key[0].as_py()]
            node = key[1].as_py()
            records = np.frombuffer(
                b"".join(messages["rows"].to_pylist()), self._record_type()
            )
            in_bag = records.take(np.flatnonzero(records["weights"]))
            if not len(in_bag):
                return output_fn(
                    key, records, Tree.of_one_leaf(upper_tree.values[node])
                )
            sample = Sample(
                *(np.ascontiguousarray(in_bag[name].T) for name in Sample._fields)
            )
            limits = upper_tree.depths[node], self.max_depth, self.min_leaf_rows
            return output_fn(key, records, grow_branch(self.binning, sample, *limits))

        n_partitions = int(
            features_df.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING)
        )
        messages = features_df.mapInArrow(self._send, f"{_NODE_SCHEMA}, rows binary")
        return (
            messages.repartition(n_partitions, *_NODE_KEY)
            .groupBy(*_NODE_KEY)
            .applyInArrow(grow, schema)
        )

    def vote_in_branch(self, _: tuple, records: np.ndarray, branch: Tree) -> pa.Table:
        """Return a branch's prediction for each of its rows."""
        leaves = branch.leaves(self.binning, np.ascontiguousarray(records["bins"].T))
        return pa.table(_get_leaf_votes(records["row_no"], branch, leaves))

    def vote_above_branches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield predictions for rows in large, unsplittable leaves, which have no branch."""
        for block in read_blocks(batches, self.binning):
            for tree_id, tree in self.trees.items():
                leaves = tree.leaves(self.binning, block.bins)
                if (is_final := ~np.isin(leaves, self.branches.get(tree_id, []))).any():
                    yield pa.record_batch(
                        _get_leaf_votes(block.row_nos[is_final], tree, leaves[is_final])
                    )

    def _split(self, tree_id: int, node_rows: list[Row]) -> list[Row]:
        """Apply ``split_level`` results to a tree and return the rows that contain a split."""
        tree = (
            self.trees[tree_id]
            if node_rows[0].node
            else Tree.of_one_leaf(node_rows[0].mean)
        )
        if splits := [row for row in node_rows if row.cell is not None]:
            _, nodes, _, *columns = zip(*splits, strict=True)
            tree = tree.split(Splits(*map(np.array, (nodes, *columns))))
        self.trees[tree_id] = tree
        return splits

    def _children(
        self, tree_id: int, splits: list[Row], branch_rows: int
    ) -> list[Family]:
        """Return the new child nodes too large for one task, and register the rest as branches."""
        families = []
        for row in splits:
            sizes = dict(
                enumerate(row.rows, start=int(self.trees[tree_id].left[row.node]))
            )
            if small_nodes := [node for node in sizes if sizes[node] <= branch_rows]:
                self.branches.setdefault(tree_id, []).extend(small_nodes)
            if large_nodes := [node for node in sizes if node not in small_nodes]:
                families.append(
                    Family(
                        tree_id, large_nodes, *sorted(sizes, key=sizes.get), row.node
                    )
                )
        return families

    def _rows_in(
        self, block: Block, tree_id: int, nodes: list[int], include_unsampled: bool
    ) -> tuple[Sample, np.ndarray, np.ndarray]:
        """Return a block's bootstrap sample, its rows in ``nodes``, and their indices into ``nodes``."""
        tree = self.trees[tree_id]
        sample = bootstrap_sample(block, tree_id)
        node_indices = np.full(len(tree.cells), -1)
        node_indices[nodes] = np.arange(len(nodes))
        node_indices = node_indices.take(tree.leaves(self.binning, block.bins))
        rows = np.flatnonzero(
            (node_indices >= 0) & (include_unsampled | (sample.weights > 0))
        )
        return sample, rows, node_indices.take(rows)

    def _record_type(self) -> np.dtype:
        n_bins = np.diff(self.binning.first_cells)
        fields = [
            ("bins", np.min_scalar_type(n_bins.max()), len(n_bins)),
            ("weights", "u1"),
        ]
        return np.dtype(
            [*fields, ("labels", "f8")] + [("row_no", "i8")] * self.with_all_rows
        )

    def _send(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches, self.binning):
            records = np.zeros(len(block.labels), self._record_type())
            records["bins"], records["labels"] = block.bins.T, block.labels
            if self.with_all_rows:
                records["row_no"] = block.row_nos
            for tree_id, nodes in self.branches.items():
                sample, rows, node_indices = self._rows_in(
                    block, tree_id, nodes, self.with_all_rows
                )
                records["weights"] = sample.weights
                order = np.argsort(
                    node_indices.astype(np.min_scalar_type(len(nodes))), kind="stable"
                )
                end_offsets = np.cumsum(np.bincount(node_indices, minlength=len(nodes)))
                payloads = [
                    chunk.tobytes()
                    for chunk in np.split(records.take(rows[order]), end_offsets[:-1])
                ]
                messages = pa.record_batch(
                    [[tree_id] * len(nodes), nodes, payloads], [*_NODE_KEY, "rows"]
                )
                yield messages.filter([bool(payload) for payload in payloads])


def _branch_to_row(key: tuple, _: np.ndarray, branch: Tree) -> pa.Table:
    return pa.table([[value] for value in (*key, *branch)], [*_NODE_KEY, *Tree._fields])


def _get_leaf_votes(
    row_nos: np.ndarray, tree: Tree, leaves: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "row_no": row_nos.copy(),
        "value": tree.values[leaves],
        "depth": tree.depths[leaves],
    }
