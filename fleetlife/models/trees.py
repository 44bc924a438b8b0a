"""Regression trees over binned features, using MLlib's split thresholds and model persistence format."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from fleetlife.sources import files
from fleetlife.sources.workspace import Workspace

_NODE_FIELDS = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)

# Constructor arguments of MLlib's DecisionTreeMetadata that follow the feature and row counts.
_METADATA_FIELDS = (
    *(
        "numClasses",
        "maxBins",
        "featureArity",
        "unorderedFeatures",
        "numBins",
        "impurity",
        "quantileStrategy",
    ),
    *(
        "maxDepth",
        "minInstancesPerNode",
        "minWeightFractionPerNode",
        "minInfoGain",
        "numTrees",
        "numFeaturesPerNode",
    ),
)


@dataclass
class Node:
    """A tree node with the count, sum and sum of squares of its residuals.

    Rows in bins up to and including ``bin`` go to node ``left``; the rest go to node ``left + 1``.
    """

    count: float
    total: float
    squares: float = 0.0
    gain: float = -1.0
    feature: int = -1
    bin: int = -1
    left: int | None = None

    @classmethod
    def of(cls, histogram: np.ndarray) -> "Node":
        """Create a leaf from a histogram's row count and residual sum."""
        return cls(*histogram[:, 0].sum(axis=1).tolist())


@dataclass
class Tree:
    """A tree fitted to ``scale`` times the residuals, with its ensemble ``weight``. Parent nodes precede children."""

    scale: float
    weight: float
    nodes: list[Node] = field(default_factory=list)

    @cached_property
    def steps(self) -> np.ndarray:
        """Each node's contribution to the ensemble prediction. Only valid once the tree is fully grown."""
        return np.array(
            [self.weight * self.scale * node.total / node.count for node in self.nodes]
        )

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf ID, given ``bins`` of shape (n_features, n_rows)."""
        if not self.nodes or not self.nodes[0].left:
            return np.zeros(bins.shape[1], np.uint8)
        return self._leaves_below(0, bins)

    def _leaves_below(self, node_id: int, bins: np.ndarray) -> np.ndarray | np.uint8:
        """Return each row's leaf ID in a subtree. Sibling leaves have consecutive IDs, which saves a multiplication."""
        node = self.nodes[node_id]
        if not node.left:
            return np.uint8(node_id)
        left = self._leaves_below(node.left, bins)
        right = self._leaves_below(node.left + 1, bins)
        leaf_ids = (bins[node.feature] > np.uint8(node.bin)).view(np.uint8)
        if left.ndim or right.ndim:
            right -= left
            leaf_ids *= right
        leaf_ids += left
        return leaf_ids

    def split(self, node_id: int, histogram: np.ndarray) -> list[int]:
        """Split a node on the first feature and bin with the highest variance reduction.

        Return the child IDs in ascending order of row count, or an empty list if no split has positive gain.
        """
        counts, sums = histogram
        left = np.cumsum([counts, np.where(counts > 0, sums, 0)], axis=2)
        right = left[:, :, -1:] - left
        node = self.nodes[node_id]
        mean_diffs = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(
            right[0], 1
        )
        gains = left[0] * right[0] * (mean_diffs / node.count) ** 2
        if gains.max() <= 0:
            return []
        node.feature, node.bin = divmod(int(gains.argmax()), gains.shape[1])
        node.gain, node.left = float(gains.max()), len(self.nodes)
        self.nodes += [
            Node(*side[:, node.feature, node.bin].tolist()) for side in (left, right)
        ]
        return sorted(
            [node.left, node.left + 1], key=lambda child_id: self.nodes[child_id].count
        )

    def note_squares(self, leaf_squares: np.ndarray) -> None:
        """Propagate sums of squares from the leaves to the root. ``leaf_squares`` is indexed by node ID."""
        for node, sum_sq in reversed(list(zip(self.nodes, leaf_squares.tolist()))):
            node.squares = (
                self.nodes[node.left].squares + self.nodes[node.left + 1].squares
                if node.left
                else sum_sq
            )


def candidate_thresholds(
    estimator: GBTRegressor, train: DataFrame, n_rows: int
) -> list[np.ndarray]:
    """Return the estimator's candidate split thresholds per feature. MLlib only exposes them on the JVM side.

    MLlib would deserialise every row just to count them, so the metadata is built from the first few rows
    and given ``n_rows`` as the row count.
    """
    jvm = train.sparkSession.sparkContext._jvm

    def get_scala_object(name: str):
        return getattr(getattr(jvm, f"org.apache.spark.ml.{name}$"), "MODULE$")

    def extract_instances(df: DataFrame):
        return get_scala_object("util.DatasetUtils").extractInstances(
            estimator._java_obj, df._jdf, jvm.scala.Option.empty()
        )

    estimator._transfer_params_to_java()
    strategy = jvm.org.apache.spark.mllib.tree.configuration.Strategy.defaultStrategy(
        "Regression"
    )
    strategy.setMaxBins(estimator.getMaxBins())
    sample = extract_instances(train.limit(estimator.getMaxBins()))
    sample_meta = get_scala_object("tree.impl.DecisionTreeMetadata").buildMetadata(
        sample, strategy, 1, "all"
    )
    metadata = jvm.org.apache.spark.ml.tree.impl.DecisionTreeMetadata(
        sample_meta.numFeatures(),
        n_rows,
        float(n_rows),
        *(getattr(sample_meta, name)() for name in _METADATA_FIELDS),
    )
    splits = get_scala_object("tree.impl.RandomForest").findSplits(
        extract_instances(train), metadata, estimator.getSeed()
    )
    return [
        np.array([split.threshold() for split in feature_splits])
        for feature_splits in splits
    ]


def as_model(
    spark: SparkSession,
    estimator: GBTRegressor,
    trees: Sequence[Tree],
    thresholds: Sequence[np.ndarray],
) -> GBTRegressionModel:
    """Build an MLlib model with the estimator's params by writing the trees in MLlib's format and loading them."""
    model_params = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }
    tree_params = {
        name: model_params[name] for name in ("impurity", "maxDepth", "maxBins", "seed")
    }

    def build_metadata(class_name: str, uid: str, params: dict, **extra: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            header | {"uid": uid, "paramMap": params, "defaultParamMap": {}} | extra
        )

    def serialise_node(node_id: int, node: Node, scale: float) -> tuple:
        count, total, squares = impurity_stats = [
            node.count,
            scale * node.total,
            scale**2 * node.squares,
        ]
        base_fields = (
            node_id,
            total / count,
            (squares - total * total / count) / count,
            impurity_stats,
            int(count),
        )
        if not node.left:
            return *base_fields, -1.0, -1, -1, (-1, [], -1)
        split = (node.feature, [float(thresholds[node.feature][node.bin])], -1)
        return *base_fields, scale**2 * node.gain, node.left, node.left + 1, split

    nodes = [
        (i, serialise_node(*entry, tree.scale))
        for i, tree in enumerate(trees)
        for entry in enumerate(tree.nodes)
    ]
    tree_metadata = [
        (
            i,
            build_metadata(
                "DecisionTreeRegressionModel", f"{estimator.uid}_{i}", tree_params
            ),
            tree.weight,
        )
        for i, tree in enumerate(trees)
    ]
    workspace = Workspace(spark)
    tables = {
        "data": (nodes, _NODE_FIELDS),
        "treesMetadata": (tree_metadata, "treeID int, metadata string, weights double"),
    }
    for name, (rows, schema) in tables.items():
        workspace.write(
            spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema), name
        )
    model_metadata = build_metadata(
        "GBTRegressionModel",
        estimator.uid,
        model_params,
        numFeatures=len(thresholds),
        numTrees=len(trees),
    )
    files.write_bytes(
        spark, workspace.path("metadata/part-00000"), model_metadata.encode()
    )
    return GBTRegressionModel.load(workspace.folder)
