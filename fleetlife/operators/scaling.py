"""Min-max scaling per fleet or per operating regime.

Ranges are aggregated and joined back. A window partitioned by fleet or regime would give the same
result, but would shuffle all rows into a few tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetlife.functions.scalar import array_of
from fleetlife.operators.joins import Lookup
from fleetlife.panel import FLEET, Panel

# Added to the range to avoid division by zero when a sensor is constant within a regime.
EPSILON = 1e-8

# Value of a constant feature in a scaled vector, matching MLlib's MinMaxScaler.
MIDPOINT = 0.5

# Means of identical values can differ by floating-point error. Relative ranges up to this count as constant.
RELATIVE_TOLERANCE = 1e-14


def min_max_scale_expr(
    value: str, min_value: str, max_value: str, epsilon: float = EPSILON
) -> str:
    """Build a SQL expression that min-max scales a value within its regime's range."""
    return f"({value} - {min_value}) / ({max_value} - {min_value} + {epsilon}D)"


class Ranges:
    """A fitted min-max scaler holding each column's minimum and maximum non-null value per group.

    A column is treated as constant if its range is at most ``noise`` times the absolute value of its maximum.
    """

    def __init__(
        self,
        fit_on: DataFrame,
        columns: Sequence[str],
        by: Sequence[str] = ("dataset",),
        noise: float = 0.0,
    ):
        self.columns = tuple(columns)
        self.by = tuple(by)
        self.noise = noise
        bound_exprs = [
            expr(f"{stat}({column}) AS {column}_{stat}")
            for column in columns
            for stat in ("min", "max")
        ]
        self.bounds = Lookup(fit_on.groupBy(*by).agg(*bound_exprs), by)

    @classmethod
    def from_rows(
        cls, range_rows: DataFrame, columns: Sequence[str], noise: float = 0.0
    ) -> "Ranges":
        """Rebuild a per-fleet scaler from the output of ``as_rows``."""
        long_bounds = range_rows.selectExpr(
            "dataset", "sensor", "explode(array(min_value, max_value)) AS value"
        )
        wide_bounds = long_bounds.selectExpr(
            "dataset", *(f"if(sensor = '{c}', value, NULL) AS {c}" for c in columns)
        )
        return cls(wide_bounds, columns, noise=noise)

    def scale(
        self,
        df: DataFrame,
        constant: float | None = None,
        suffix: str = "",
        panel: Panel = FLEET,
    ) -> DataFrame:
        """Scale each column's fitted range to [0, 1], without clipping out-of-range values.

        A column that was constant during fitting is set to ``constant`` if given; otherwise only its minimum is subtracted.
        """
        constant_span = "1D" if constant is None else "double('inf')"
        param_exprs, scale_exprs = [], {}
        for c in self.columns:
            base_expr = f"if({self._varies(c)}, 0D, {constant or 0}D)"
            param_exprs += [
                f"{c}_min",
                f"{self._span(c, constant_span)} AS {c}_span",
                f"{base_expr} AS {c}_base",
            ]
            scale_exprs[c + suffix] = f"({c} - {c}_min) / {c}_span" + (
                f" + {c}_base" if constant else ""
            )
        return _join_and_apply_exprs(
            df, self.bounds.select(*param_exprs), scale_exprs, panel
        )

    def normalise(
        self, df: DataFrame, epsilon: float = EPSILON, panel: Panel = FLEET
    ) -> DataFrame:
        """Add min-max scaled ``<column>_norm`` columns, using the range plus ``epsilon`` as the denominator."""
        scale_exprs = {
            f"{c}_norm": min_max_scale_expr(c, f"{c}_min", f"{c}_max", epsilon)
            for c in self.columns
        }
        return _join_and_apply_exprs(df, self.bounds, scale_exprs, panel)

    def as_rows(self, name_col: str = "sensor") -> DataFrame:
        """Return one row per group and column, with ``min_value`` and ``max_value``."""
        structs = array_of(
            f"struct('{c}' AS {name_col}, {c}_min AS min_value, {c}_max AS max_value)"
            for c in self.columns
        )
        return self.bounds.table.selectExpr(*self.by, f"inline({structs})")

    def as_vectors(self) -> DataFrame:
        """Return one row per group, with the arrays needed to compute ``(x - feature_offset) / feature_span``."""
        offsets = array_of(f"{column}_min" for column in self.columns)
        spans = array_of(self._span(column, "1D") for column in self.columns)
        return self.bounds.table.selectExpr(
            *self.by, f"{offsets} AS feature_offset", f"{spans} AS feature_span"
        )

    def _varies(self, column: str) -> str:
        return f"{column}_max - {column}_min > {self.noise}D * abs({column}_max)"

    def _span(self, column: str, fallback: str) -> str:
        return f"if({self._varies(column)}, {column}_max - {column}_min, {fallback})"


def scale_vector(
    df: DataFrame,
    columns: Sequence[str],
    fit_on: DataFrame | None = None,
    noise: float = 0.0,
) -> DataFrame:
    """Replace the columns with a single ``features`` array, scaled per fleet. Constant features become 0.5."""
    scaled = Ranges(df if fit_on is None else fit_on, columns, noise=noise).scale(
        df, MIDPOINT
    )
    return scaled.withColumn("features", expr(array_of(columns))).drop(*columns)


def scale_by_regime(
    df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Add ``<column>_norm`` columns, min-max scaled per fleet and ``regime``."""
    return Ranges(
        df if fit_on is None else fit_on, columns, by=("dataset", "regime")
    ).normalise(df)


def _join_and_apply_exprs(
    df: DataFrame, params: Lookup, exprs: dict[str, str], panel: Panel
) -> DataFrame:
    projection = {column: column for column in df.columns} | exprs
    return params.join(df, "left", panel).selectExpr(
        *(f"{sql} AS {name}" for name, sql in projection.items())
    )
