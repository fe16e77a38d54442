"""Distributed training and scoring of a random forest too large to fit on the driver.

The node count of a fully grown tree scales with its row count, and Spark ML keeps all nodes on the
driver. Here the driver stores only the nodes with too many rows for a single task. Those are split
level by level, using histograms aggregated over blocks of rows. The rows of each smaller node are
then shuffled to one task, which grows the subtree, scores its rows and discards the subtree.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.execution import register_module_by_value
from courtcast.functions.metrics import MODEL_FEATURES
from courtcast.models.bins import compute_bin_edges
from courtcast.models.forest import (
    FULLY_GROWN_SETTINGS,
    ForestSettings,
    require_contrast,
)
from courtcast.models.growth import (
    N_CANDIDATE_FEATURES,
    TreeGrower,
    unpack_class_counts,
    average_tree_probabilities,
    weighted_positive_fraction,
)
from courtcast.operators.skew import MAX_GROUP_ROWS, repartition_deterministically

register_module_by_value(__name__)

_BLOCK_ROWS = 50_000
# A visit is one (row, tree) pair.
_VISITS_PER_TASK = 4_000_000
_HISTOGRAM_SCHEMA = "tree long, node long, counts binary"
_NODE_SCHEMA = (
    "tree long, node long, share double, feature long, last_bin long, sizes array<long>"
)
_FRAGMENT_SCHEMA = "tree long, node long, part long, block long, places binary, bins binary, drawn binary"
_PROBABILITY_SCHEMA = "block long, tree long, places binary, shares binary"
_SCORE_SCHEMA = "row_no long, predicted_probability double"


@dataclass
class _UpperTreeLevels:
    """Splits and leaf probabilities of the nodes too large for one task, keyed by (tree, node)."""

    grower: TreeGrower
    cuts: list[list[float]]
    balance: float
    splits: dict[tuple[int, int], tuple[int, int]] = field(default_factory=dict)
    leaves: dict[tuple[int, int], float] = field(default_factory=dict)


def _pieces(
    top: _UpperTreeLevels, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Route a block's rows through the known splits, yielding one fragment per (tree, node) reached.

    A block is one partition, identified by its first row number. ``offsets`` are relative to that row.
    """
    if not (batches := list(filter(len, batches))):
        return
    block = pa.Table.from_batches(batches)
    feature_values = (block[name].to_numpy() for name in MODEL_FEATURES)
    bins = np.column_stack(list(map(np.searchsorted, top.cuts, feature_values)))
    bins = bins.astype(np.min_scalar_type(top.grower.max_bins - 1))
    row_no, labels, row_hashes, is_training = (
        block[name].to_numpy() for name in ("row_no", "actual", "identity", "trains")
    )
    for tree in range(1, top.grower.num_trees + 1):
        sample_counts = top.grower.draw([tree], labels, row_hashes)[0] * is_training
        stack = [(1, np.arange(len(block), dtype=np.int32))]
        while stack:
            node, offsets = stack.pop()
            if (tree, node) not in top.splits:
                yield tree, node, int(row_no[0]), offsets, bins.take(
                    offsets, 0
                ), sample_counts.take(offsets)
                continue
            feature, last_bin = top.splits[tree, node]
            goes_right = bins[:, feature][offsets] > last_bin
            children = enumerate(
                [offsets.compress(~goes_right), offsets.compress(goes_right)]
            )
            stack += [
                (2 * node + side, subset) for side, subset in children if len(subset)
            ]


def _compute_histograms(
    top: _UpperTreeLevels,
    level: set[tuple[int, int]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count negative samples, positive samples and rows by candidate feature and bin in ``level``."""
    for tree, node, _, _, bins, sample_counts in _pieces(top, batches):
        if (tree, node) in level:
            candidate_bins = bins.T[top.grower.candidates([tree], [node])[0]]
            counts = [
                np.bincount(column, weights, top.grower.max_bins)
                for weights in (*unpack_class_counts(sample_counts), None)
                for column in candidate_bins
            ]
            histogram = dict(tree=tree, node=node, counts=np.int32(counts).tobytes())
            yield pa.RecordBatch.from_pylist([histogram])


def _split_node(top: _UpperTreeLevels, histograms: pa.Table) -> pa.Table:
    """Return a node's best split and the ``sizes`` of its children. ``feature`` is -1 for a leaf."""
    grower = top.grower
    tree = histograms["tree"][0].as_py()
    node = histograms["node"][0].as_py()
    counts = np.frombuffer(b"".join(histograms["counts"].to_pylist()), np.int32)
    *class_counts, n_rows = counts.reshape(
        -1, 3, N_CANDIDATE_FEATURES, grower.max_bins
    ).sum(axis=0)
    probability = weighted_positive_fraction(
        *(n[0].sum() for n in class_counts), top.balance
    )
    result = dict(
        tree=tree, node=node, share=probability, feature=-1, last_bin=-1, sizes=[0, 0]
    )
    if 0 < probability < 1 and node.bit_length() <= grower.max_depth:
        nonempty_bins = np.flatnonzero(sum(class_counts))
        splits, _ = grower.best_cuts(
            nonempty_bins,
            [np.cumsum(n)[nonempty_bins] for n in class_counts],
            top.balance,
        )
        if len(splits):
            candidate, last_bin = divmod(splits[0], grower.max_bins)
            child_sizes = [
                side.sum() for side in np.split(n_rows[candidate], [last_bin + 1])
            ]
            feature = grower.candidates([tree], [node])[0, candidate]
            result |= dict(feature=feature, last_bin=last_bin, sizes=child_sizes)
    return pa.Table.from_pylist([result])


def _route_to_subtrees(
    top: _UpperTreeLevels, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize a block's fragments. Large leaves use one ``part`` per block to avoid a huge group."""
    for tree, node, block, *arrays in _pieces(top, batches):
        key = dict(
            tree=tree, node=node, part=block if (tree, node) in top.leaves else 0
        )
        serialized = dict(
            zip(("places", "bins", "drawn"), (array.tobytes() for array in arrays))
        )
        yield pa.RecordBatch.from_pylist([{**key, "block": block, **serialized}])


def _grow_subtree(top: _UpperTreeLevels, pieces: pa.Table) -> pa.Table:
    tree = pieces["tree"][0].as_py()
    node = pieces["node"][0].as_py()
    count_buffers = pieces["drawn"].to_pylist()
    sample_counts = np.frombuffer(b"".join(count_buffers), np.uint8)
    if (tree, node) in top.leaves:
        probabilities = np.full(len(sample_counts), top.leaves[tree, node])
    else:
        bin_dtype = np.min_scalar_type(top.grower.max_bins - 1)
        bins = np.frombuffer(b"".join(pieces["bins"].to_pylist()), bin_dtype).reshape(
            len(sample_counts), -1
        )
        (probabilities,) = top.grower.leaf_shares(
            bins, sample_counts[None], [tree], node, top.balance
        )
    chunks = np.split(
        np.float32(probabilities), np.cumsum(list(map(len, count_buffers)))[:-1]
    )
    serialized = pa.array([chunk.tobytes() for chunk in chunks])
    return pieces.select(["block", "tree", "places"]).append_column(
        "shares", serialized
    )


def _average_block_scores(pieces: pa.Table) -> pa.Table:
    """Average a block's probabilities in tree order, so identical rows get identical scores."""
    trees = pieces["tree"].to_numpy()

    def get_tree_probabilities(tree: int) -> np.ndarray:
        fragment_indices = np.flatnonzero(trees == tree)
        offsets, probabilities = (
            np.concatenate(
                [
                    np.frombuffer(pieces[name][i].as_buffer(), dtype)
                    for i in fragment_indices
                ]
            )
            for name, dtype in (("places", np.int32), ("shares", np.float32))
        )
        ordered = np.empty((1, len(offsets)))
        ordered[0, offsets] = probabilities
        return ordered

    means = average_tree_probabilities(map(get_tree_probabilities, np.unique(trees)))
    row_no = pieces["block"][0].as_py() + np.arange(len(means))
    return pa.table({"row_no": row_no, "predicted_probability": means})


def fit_and_score_forest(
    examples: DataFrame,
    train_condition: Column,
    settings: ForestSettings = FULLY_GROWN_SETTINGS,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Fit a forest on rows matching ``train_condition`` and add ``predicted_probability`` to all rows.

    The forest is class-balanced, and the call fails if the training rows lack either class. Subtrees
    grown within a task have at most ``max_group_rows`` rows; this limit does not affect the scores.
    """
    flagged = examples.withColumn("trains", train_condition)
    sizes = flagged.groupBy("trains", "actual").count().collect()
    class_counts = {label: n for is_training, label, n in sizes if is_training}
    require_contrast(class_counts)
    n_rows = sum(n for _, _, n in sizes)
    n_cores = examples.sparkSession.sparkContext.defaultParallelism
    partitioned = repartition_deterministically(
        flagged, max(n_cores, math.ceil(n_rows / _BLOCK_ROWS))
    )
    indexed = partitioned.withColumn("row_no", F.monotonically_increasing_id())
    row_hash = F.xxhash64(*partitioned.columns).alias("identity")
    blocks = indexed.select("row_no", "actual", row_hash, "trains", *MODEL_FEATURES)

    def repartition_and_group(pieces: DataFrame, key: Sequence[str], n_partitions: int):
        return pieces.repartition(n_partitions, *key).groupBy(*key)

    bin_edges = compute_bin_edges(
        partitioned.filter("trains"), [], settings.max_bins
    ).first()["cuts"]
    top = _UpperTreeLevels(
        TreeGrower(**asdict(settings)), bin_edges, class_counts[0] / class_counts[1]
    )
    level = {
        (tree + 1, 1) for tree in range(settings.num_trees) if n_rows > max_group_rows
    }
    while level:
        histograms = blocks.mapInArrow(
            partial(_compute_histograms, top, level), _HISTOGRAM_SCHEMA
        )
        by_node = repartition_and_group(
            histograms, ["tree", "node"], n_cores + len(level) // settings.num_trees
        )
        node_splits = by_node.applyInArrow(
            lambda table: _split_node(top, table), _NODE_SCHEMA
        ).collect()
        level = set()
        for tree, node, probability, feature, last_bin, sizes in node_splits:
            if feature < 0:
                top.leaves[tree, node] = probability
            else:
                top.splits[tree, node] = feature, last_bin
                level |= {
                    (tree, 2 * node + side)
                    for side in (0, 1)
                    if sizes[side] > max_group_rows
                }

    n_tasks = n_cores * math.ceil(
        1 + n_rows * settings.num_trees / (_VISITS_PER_TASK * n_cores)
    )
    fragments = blocks.mapInArrow(partial(_route_to_subtrees, top), _FRAGMENT_SCHEMA)
    subtrees = repartition_and_group(fragments, ["tree", "node", "part"], n_tasks)
    probabilities = subtrees.applyInArrow(
        lambda subtree: _grow_subtree(top, subtree), _PROBABILITY_SCHEMA
    )
    scores = repartition_and_group(probabilities, ["block"], n_tasks).applyInArrow(
        _average_block_scores, _SCORE_SCHEMA
    )
    scored = indexed.join(scores.hint("merge"), "row_no")
    return scored.select(*examples.columns, "predicted_probability")
