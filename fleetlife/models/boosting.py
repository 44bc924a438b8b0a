"""Histogram-based gradient boosting for large datasets, cached in Spark as blocks with one byte per feature value.

MLlib keeps several objects per row and reallocates most of them for each tree. A split only needs the count and the
sum of residuals per bin, so tasks aggregate those over packed blocks, level by level. Binning and the split criterion
are the same as in MLlib, so the model matches ``GBTRegressor.fit`` up to floating-point rounding.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from fleetlife.models.trees import Node, Tree, as_model, candidate_thresholds
from fleetlife.workers import freeze_imports

# Maximum depth at which node ids fit in one byte.
MAX_DEPTH = 7

# Sized so that a block fits in the CPU cache and a task has enough blocks to amortise its startup cost.
BLOCK_ROWS, TASK_ROWS = 50_000, 1_500_000

# Refresh the cached residuals after this many trees. In between, tasks apply the newer trees on the fly.
RENEW_AFTER = 6

# Approximate maximum number of task results merged by one reducer in treeReduce.
FAN_IN = 8

# Approximate sample size for predicting a root split. A prediction can save a pass but never affects the chosen split.
GUESS_ROWS = 20_000


@dataclass(frozen=True)
class _Block:
    """Feature-major ``bins`` and ``residuals``. ``squares`` sums the squared residuals per node of the latest trees."""

    bins: np.ndarray
    residuals: np.ndarray
    squares: np.ndarray | None = None

    def after(self, trees: Sequence[Tree]) -> "_Block":
        residuals, sum_squares = self.residuals, []
        for tree in trees:
            leaves = tree.leaves(self.bins)
            sum_squares.append(
                np.bincount(leaves, residuals * residuals, len(tree.nodes))
            )
            residuals = residuals - _take_unchecked(tree.steps, leaves)
        return _Block(self.bins, residuals, np.concatenate(sum_squares))


def fit_packed(
    estimator: GBTRegressor, train: DataFrame, n_rows: int
) -> GBTRegressionModel:
    """Fit a GBT model with squared loss on the output of ``prepare_training_rows``.

    Uses the estimator's label column, depth, iteration count, bins, step size and seed.
    """
    thresholds = candidate_thresholds(estimator, train, n_rows)
    n_bins = max(map(len, thresholds)) + 1
    blocks = _pack_blocks(
        train.coalesce(math.ceil(n_rows / TASK_ROWS)),
        estimator.getLabelCol(),
        thresholds,
    )
    cached_rdds = [blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
    trees = []
    try:
        stride, predicted_split = math.ceil(n_rows / GUESS_ROWS), None
        sample_bins = np.hstack(
            blocks.map(lambda block: block.bins[:, ::stride]).collect()
        )
        while n_new := min(estimator.getMaxIter() - len(trees), RENEW_AFTER):
            recent = []
            for _ in range(n_new):
                # The first tree fits the label; later trees fit the negative gradient, which is twice the residual.
                tree = (
                    Tree(2.0, estimator.getStepSize())
                    if trees or recent
                    else Tree(1.0, 1.0)
                )
                root_histogram = _grow_tree(
                    tree,
                    cached_rdds[-1],
                    recent,
                    estimator.getMaxDepth(),
                    n_bins,
                    predicted_split,
                )
                predicted_split = _predict_next_root_split(
                    tree, root_histogram, sample_bins
                )
                recent.append(tree)
            updated_blocks = cached_rdds[-1].map(partial(_Block.after, trees=recent))
            cached_rdds.append(
                updated_blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            )
            sum_squares = _total(
                updated_blocks,
                lambda partition: sum(block.squares for block in partition),
            )
            for tree, tree_squares in zip(
                recent,
                np.split(sum_squares, np.cumsum([len(tree.nodes) for tree in recent])),
            ):
                tree.note_squares(tree_squares)
            trees += recent
            cached_rdds.pop(0).unpersist()
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return as_model(train.sparkSession, estimator, trees, thresholds)


def _pack_blocks(df: DataFrame, label: str, thresholds: Sequence[np.ndarray]) -> RDD:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            values = (
                table["features"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(table), -1)
            )
            bins = np.array(
                [
                    edges.searchsorted(column)
                    for edges, column in zip(thresholds, values.T)
                ],
                np.uint8,
            )
            yield pa.record_batch(
                {
                    "bins": [bins.tobytes()],
                    "labels": [table["label"].to_numpy().tobytes()],
                }
            )

    def to_block(row: Row) -> _Block:
        return _Block(
            np.frombuffer(row.bins, np.uint8).reshape(len(thresholds), -1),
            np.frombuffer(row.labels),
        )

    array_df = df.select(
        vector_to_array("features").alias("features"),
        col(label).cast("double").alias("label"),
    )
    return array_df.mapInArrow(pack_partition, "bins binary, labels binary").rdd.map(
        to_block
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into tables of about ``BLOCK_ROWS`` rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _total(blocks: RDD, work: Callable[[Iterator[_Block]], np.ndarray]) -> np.ndarray:
    def aggregate_partition(partition: Iterator[_Block]) -> list[np.ndarray]:
        freeze_imports()
        return [work(partition)]

    reduce_depth = max(math.ceil(math.log(blocks.getNumPartitions(), FAN_IN)), 1)
    return blocks.mapPartitions(aggregate_partition).treeReduce(np.add, reduce_depth)


def _predict_next_root_split(
    tree: Tree, root: np.ndarray, sample_bins: np.ndarray
) -> Tree | None:
    """Predict the next tree's root split from this tree's root histogram and its residual updates on a sample."""
    (counts, sums), steps, n_bins = (
        root,
        tree.steps.take(tree.leaves(sample_bins)),
        root.shape[-1],
    )
    means = [
        np.bincount(bins, steps, n_bins) / np.bincount(bins, minlength=n_bins).clip(1)
        for bins in sample_bins
    ]
    expected_histogram = np.stack([counts, sums - counts * means])
    stump = Tree(1.0, 1.0, [Node.of(expected_histogram)])
    return stump if stump.split(0, expected_histogram) else None


def _grow_tree(
    tree: Tree,
    blocks: RDD,
    recent: Sequence[Tree],
    depth: int,
    n_bins: int,
    predicted_split: Tree | None,
) -> np.ndarray:
    """Grow the tree in place and return its root histogram.

    The root histogram is summed from the two children of ``predicted_split``, which are reused as the next level if
    the prediction is correct. Other splits use histogram subtraction: only the smaller child is computed, and its
    sibling is derived from the parent.
    """

    def aggregate_histograms(
        wanted: list[int], source_tree: Tree = tree
    ) -> dict[int, np.ndarray]:
        histogram_fn = partial(
            _compute_histograms,
            recent=recent,
            tree=source_tree,
            wanted=wanted,
            n_bins=n_bins,
        )
        return dict(zip(wanted, _total(blocks, histogram_fn)))

    initial_histograms = (
        aggregate_histograms([1, 2], predicted_split)
        if predicted_split
        else aggregate_histograms([0])
    )
    root_histogram = sum(initial_histograms.values())
    histograms, root_node = {0: root_histogram}, Node.of(root_histogram)
    tree.nodes.append(root_node)
    for levels_left in reversed(range(depth)):
        children = {
            node_id: pair
            for node_id, histogram in histograms.items()
            if (pair := tree.split(node_id, histogram))
        }
        if not (children and levels_left):
            break
        if (
            predicted_split
            and 0 in children
            and (root_node.feature, root_node.bin)
            == (predicted_split.nodes[0].feature, predicted_split.nodes[0].bin)
        ):
            histograms = {child: initial_histograms[child] for child in children[0]}
            continue
        small_histograms = aggregate_histograms(
            [small for small, _ in children.values()]
        )
        histograms = small_histograms | {
            large: histograms[parent] - small_histograms[small]
            for parent, (small, large) in children.items()
        }
    return root_histogram


def _compute_histograms(
    blocks: Iterator[_Block],
    recent: Sequence[Tree],
    tree: Tree,
    wanted: list[int],
    n_bins: int,
) -> np.ndarray:
    """Compute row counts and residual sums by feature and bin for each node id in ``wanted``.

    Features are processed in pairs, which halves the number of passes over the rows.
    """
    node_slots = np.full(max(len(tree.nodes), 1), -1, np.int8)
    node_slots[wanted] = range(len(wanted))
    histograms = None
    index_type = np.min_scalar_type(len(wanted) * n_bins**2).type
    for block in blocks:
        bins = block.bins
        residuals = block.residuals
        offsets = index_type(0)
        if histograms is None:
            histograms = np.zeros(
                (math.ceil(len(bins) / 2), len(wanted) * n_bins**2), complex
            )
        if tree.nodes:
            row_slots = _take_unchecked(node_slots, tree.leaves(bins))
            if row_slots.min() < 0:
                indices = np.flatnonzero(row_slots >= 0)
                bins = _take_unchecked(bins, indices)
                residuals = _take_unchecked(residuals, indices)
                row_slots = _take_unchecked(row_slots, indices)
            offsets = row_slots.astype(index_type) * index_type(n_bins**2)
        for prior_tree in recent:
            residuals = residuals - _take_unchecked(
                prior_tree.steps, prior_tree.leaves(bins)
            )
        # A single complex addition updates both the count (real part) and the residual sum (imaginary part).
        increments = np.ones(len(residuals), complex)
        increments.imag = residuals
        for histogram, bins_a, bins_b in zip(
            histograms, bins, bins[-len(histograms) :]
        ):
            np.add.at(
                histogram,
                (bins_a * index_type(n_bins) + bins_b + offsets).astype(np.intp),
                increments,
            )
    if histograms is None:
        return np.zeros(1)
    joint = histograms.reshape(len(histograms), len(wanted), n_bins, n_bins)
    marginals = np.concatenate(
        [joint.sum(axis=3)[: len(bins) // 2], joint.sum(axis=2)]
    ).swapaxes(0, 1)
    return np.stack([marginals.real, marginals.imag], axis=1)


def _take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Take values along the last axis. Indices must be in range; bounds checking would double the runtime."""
    return values.take(places, axis=-1, mode="wrap")
