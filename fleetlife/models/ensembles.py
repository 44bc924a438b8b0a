"""Vectorised batch scoring for MLlib tree ensembles, avoiding a feature vector and tree traversal per row."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

ENSEMBLE_TYPES = (GBTRegressionModel, RandomForestRegressionModel)

# MLlib's debug string lists nodes in pre-order and prints numbers at full precision.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")

# Either a leaf index or a (feature, threshold, left, right) split.
type _Branch = np.unsignedinteger | tuple[int, float, _Branch, _Branch]


@dataclass(frozen=True)
class _Ensemble:
    """Trees on continuous features with weighted leaf values. The prediction is their sum divided by ``divisor``."""

    trees: list[tuple[_Branch, np.ndarray]]
    divisor: int

    @classmethod
    def of(cls, model: GBTRegressionModel | RandomForestRegressionModel) -> "_Ensemble":
        trees = []
        for text, weight in zip(
            model.toDebugString.split("\n  Tree ")[1:], model.treeWeights, strict=True
        ):
            nodes = _NODE_PATTERN.findall(text)
            leaf_values = np.array(
                [weight * float(value) for _, _, value in nodes if value]
            )
            leaf_ids = np.arange(
                len(leaf_values), dtype=np.min_scalar_type(len(leaf_values))
            )
            trees.append((_parse_branch(iter(nodes), iter(leaf_ids)), leaf_values))
        return cls(
            trees, len(trees) if isinstance(model, RandomForestRegressionModel) else 1
        )

    def predict(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        total = np.zeros(len(columns[0]))
        for root, leaf_values in self.trees:
            total += leaf_values.take(_find_leaf_indices(root, columns))
        return total / self.divisor


def ensemble_predictions(
    models: dict[str, GBTRegressionModel | RandomForestRegressionModel],
    features: Sequence[str],
) -> Column:
    """Return a column that scores each row with the model for its ``dataset``.

    The result is null if the dataset has no model or any feature is null. A NaN feature raises an error.
    """
    ensembles = {dataset: _Ensemble.of(model) for dataset, model in models.items()}

    def predict(datasets: pa.Array, *columns: pa.Array) -> pa.Array:
        is_complete = np.all(
            [np.asarray(column.is_valid()) for column in columns], axis=0
        )
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in columns], np.float64
        )
        predictions = np.zeros(len(datasets))
        null_mask = np.ones(len(datasets), bool)
        for dataset in ensembles.keys() & datasets.unique().to_pylist():
            indices = np.flatnonzero(
                is_complete & np.asarray(pc.equal(datasets, dataset).fill_null(False))
            )
            if np.isnan(fleet_values := values.take(indices, axis=1)).any():
                raise ValueError(f"a feature of {dataset} is NaN")
            predictions[indices], null_mask[indices] = (
                ensembles[dataset].predict(list(fleet_values)),
                False,
            )
        return pa.array(predictions, mask=null_mask)

    return arrow_udf(predict, "double")(
        "dataset", *(col(feature).cast("double") for feature in features)
    )


def _parse_branch(
    nodes: Iterator[tuple[str, str, str]], leaf_ids: Iterator[np.unsignedinteger]
) -> _Branch:
    feature, threshold, value = next(nodes)
    return (
        next(leaf_ids)
        if value
        else (
            int(feature),
            float(threshold),
            _parse_branch(nodes, leaf_ids),
            _parse_branch(nodes, leaf_ids),
        )
    )


def _find_leaf_indices(
    branch: _Branch, columns: Sequence[np.ndarray]
) -> np.ndarray | np.unsignedinteger:
    if not isinstance(branch, tuple):
        return branch
    feature, threshold, *children = branch
    left, right = (_find_leaf_indices(child, columns) for child in children)
    return left + (columns[feature] > threshold).view(np.uint8) * (right - left)
