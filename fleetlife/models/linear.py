"""Ordinary least squares with an intercept and no regularisation, fitted for all fleets in one pass.

Sensors are nearly collinear in fleets with multiple operating conditions, where the normal equations
lose half the significant digits. Instead, each task reduces its rows to the small triangular R factor of
a QR decomposition, and the factors are merged the same way (tall-skinny QR; Demmel et al., 2012).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from fleetlife.functions.scalar import all_not_null, array_of
from fleetlife.operators.joins import Lookup

# Singular values of the scaled features below this fraction of the largest are treated as rounding noise.
RANK_TOLERANCE = 1e-9

# Number of intermediate groups per model in the two-stage merge of R factors.
MERGE_GROUPS = 256

_FACTOR_FIELDS = (
    "n_rows bigint, lows array<double>, highs array<double>, factor array<double>"
)
_MODEL_FIELDS = "n_rows bigint, lows array<double>, highs array<double>, intercept double, coefficients array<double>"


@dataclass(frozen=True)
class LinearModels:
    """One fitted model per group. Coefficients apply to features min-max scaled with ``lows`` and ``highs``."""

    features: tuple[str, ...]
    fits: Lookup

    def score(self, df: DataFrame) -> DataFrame:
        """Add an unclipped ``prediction`` column, which is null if any feature is null or the group has no model."""
        indices = range(len(self.features))
        slopes = [
            f"coalesce(try_divide(coefficients[{i}], highs[{i}] - lows[{i}]), 0D)"
            for i in indices
        ]
        intercept = " - ".join(
            ["intercept", *(f"{slopes[i]} * lows[{i}]" for i in indices)]
        )
        unscaled = self.fits.select(
            f"{intercept} AS _origin", *(f"{slopes[i]} AS _slope{i}" for i in indices)
        )
        prediction_expr = " + ".join(
            ["_origin", *(f"_slope{i} * {self.features[i]}" for i in indices)]
        )
        return unscaled.join(df).selectExpr(
            *df.columns, f"{prediction_expr} AS prediction"
        )

    def terms(self) -> DataFrame:
        """Return one row per group and ``term``, with its ``coefficient`` and the range used for scaling."""
        template = "struct('{}' AS term, {} AS coefficient, n_rows, {} AS min_value, {} AS max_value)"
        structs = [
            template.format("intercept", "intercept", "double(NULL)", "double(NULL)")
        ]
        for i, feature in enumerate(self.features):
            structs.append(
                template.format(
                    feature, f"coefficients[{i}]", f"lows[{i}]", f"highs[{i}]"
                )
            )
        return self.fits.table.selectExpr(*self.fits.on, f"inline({array_of(structs)})")


def fit_linear(
    train: DataFrame, features: Sequence[str], label: str = "rul"
) -> LinearModels:
    """Fit one model per fleet, skipping rows with a null feature or label."""
    return _solve_least_squares(
        _compute_partial_factors(train, features, label, ["dataset"]),
        features,
        ["dataset"],
    )


def fit_linear_without_fold(
    train: DataFrame, features: Sequence[str], n_folds: int, label: str = "rul"
) -> LinearModels:
    """Fit one model per fleet and held-out ``fold`` in ``range(n_folds)``, training on the remaining folds.

    The data is scanned once: each fold's R factor is reused by every model that trains on that fold.
    """
    group_cols = ["dataset", "fold"]
    other_folds = expr(f"explode(array_remove(sequence(0, {n_folds - 1}), fold))")
    return _solve_least_squares(
        _compute_partial_factors(train, features, label, group_cols).withColumn(
            "fold", other_folds
        ),
        features,
        group_cols,
    )


def _compute_partial_factors(
    train: DataFrame, features: Sequence[str], label: str, group_cols: list[str]
) -> DataFrame:
    """Compute at most ``MERGE_GROUPS`` partial R factors of the matrix [1, features, label] per group."""
    value_cols = [*features, label]
    valid_df = train.where(all_not_null(value_cols)).select(*group_cols, *value_cols)
    schema = f"{valid_df.select(*group_cols).schema.toDDL()}, {_FACTOR_FIELDS}"

    def factorise_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partials = {}
        for batch in batches:
            for key, group in batch.groupby(group_cols):
                matrix = np.column_stack(
                    [np.ones(len(group)), group[value_cols].to_numpy(float)]
                )
                inputs = matrix[:, 1:-1]
                new = {
                    "n_rows": len(group),
                    "lows": inputs.min(axis=0),
                    "highs": inputs.max(axis=0),
                    "factor": matrix,
                }
                partials[key] = _merge_factors(
                    [partials[key], new] if key in partials else [new]
                )
        if partials:
            yield pd.DataFrame(
                [
                    dict(zip(group_cols, key)) | partial
                    for key, partial in partials.items()
                ]
            )

    def merge_group(key: tuple, partials: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [dict(zip(group_cols, key)) | _merge_factors(partials.to_dict("records"))]
        )

    task_factors = valid_df.mapInPandas(factorise_partition, schema).withColumn(
        "_group", spark_partition_id() % MERGE_GROUPS
    )
    return task_factors.groupBy(*group_cols, "_group").applyInPandas(
        merge_group, schema
    )


def _merge_factors(partials: list[dict]) -> dict:
    n_cols = len(partials[0]["lows"]) + 2
    stacked = np.vstack(
        [np.reshape(partial["factor"], (-1, n_cols)) for partial in partials]
    )
    return {
        "n_rows": sum(partial["n_rows"] for partial in partials),
        "lows": np.min([partial["lows"] for partial in partials], axis=0),
        "highs": np.max([partial["highs"] for partial in partials], axis=0),
        "factor": np.linalg.qr(stacked, mode="r").ravel(),
    }


def _solve_least_squares(
    factors: DataFrame, features: Sequence[str], group_cols: list[str]
) -> LinearModels:
    def solve_group(key: tuple, partials: pd.DataFrame) -> pd.DataFrame:
        merged = _merge_factors(partials.to_dict("records"))
        mins = merged["lows"]
        ranges = merged["highs"] - merged["lows"]
        r_factor = merged.pop("factor").reshape(-1, len(mins) + 2)
        # The first row of R gives the column means; the remaining rows are the R factor of the centred data.
        means = r_factor[0, 1:] / r_factor[0, 0]
        centred = r_factor[1:, 1:]
        varying = np.flatnonzero(ranges)
        coefficients = np.zeros(len(mins))
        coefficients[varying] = np.linalg.lstsq(
            centred[:, varying] / ranges[varying], centred[:, -1], RANK_TOLERANCE
        )[0]
        intercept = means[-1] - coefficients[varying] @ (
            (means[varying] - mins[varying]) / ranges[varying]
        )
        return pd.DataFrame(
            [
                dict(zip(group_cols, key))
                | merged
                | {"intercept": intercept, "coefficients": coefficients}
            ]
        )

    models_df = factors.groupBy(*group_cols).applyInPandas(
        solve_group, f"{factors.select(*group_cols).schema.toDDL()}, {_MODEL_FIELDS}"
    )
    return LinearModels(tuple(features), Lookup(models_df, group_cols))
