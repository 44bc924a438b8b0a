"""Per-sensor statistics for feature selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetlife.functions.scalar import array_of, nominal_regime
from fleetlife.operators.trajectories import reading_count_expr, aggregate_cycle_blocks

# Quantile sketches have a rank error of 1 / QUANTILE_ACCURACY; HyperLogLog uses 2 ** CARDINALITY_BITS registers.
QUANTILE_ACCURACY = 4000
CARDINALITY_BITS = 14


def column_stats(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    name_col: str,
    **stats: str,
) -> DataFrame:
    """Return one row per group and column, with the column name in ``name_col``. ``stats`` are SQL aggregates of ``value``.

    Values are unpivoted and aggregated in the same task, so the long format is never shuffled. A wide
    aggregation of a hundred expressions would exceed code generation limits and run three times slower.
    """
    unpivoted = df.selectExpr(
        "*", f"posexplode({array_of(columns)}) AS (_column, value)"
    )
    aggregated = unpivoted.groupBy(*by, "_column").agg(
        *(expr(f"{sql} AS {alias}") for alias, sql in stats.items())
    )
    return aggregated.selectExpr(
        *by, f"{array_of(map(repr, columns))}[_column] AS {name_col}", *stats
    )


def with_nominal_regime(readings: DataFrame) -> DataFrame:
    """Add ``regime``, the operating condition derived from the first setting, or null if that setting is null."""
    return readings.withColumn("regime", expr(nominal_regime()))


def screen_channels(
    readings: DataFrame, channels: Sequence[str], tolerance: float = 0.0
) -> DataFrame:
    """Compute each channel's counts and range per fleet, flagging it ``flat`` if the range is within ``tolerance``."""
    block_aggs = [
        f"struct({reading_count_expr(f'{c} IS NOT NULL')} AS n, min({c}) AS low, max({c}) AS high) AS {c}"
        for c in channels
    ]
    ranges = column_stats(
        aggregate_cycle_blocks(readings, *block_aggs),
        channels,
        ["dataset"],
        "channel",
        n_values="sum(value.n)",
        n_null="sum(n_readings) - sum(value.n)",
        min_value="min(value.low)",
        max_value="max(value.high)",
    )
    return ranges.withColumn("flat", expr(f"max_value - min_value <= {tolerance}D"))


def screen_by_regime(readings: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Classify each fleet's sensors by their overall range and their widest range within a single ``regime``."""
    regime_stats = column_stats(
        readings,
        sensors,
        ["dataset", "regime"],
        "sensor",
        low="min(value)",
        high="max(value)",
    )
    verdict = """CASE WHEN n_regimes = 0 THEN 'empty'
                      WHEN overall_range = 0 THEN 'flat'
                      WHEN widest_range = 0 THEN 'regime_only'
                      ELSE 'varies' END"""
    return (
        regime_stats.filter("regime IS NOT NULL")
        .groupBy("dataset", "sensor")
        .agg(
            expr("count(low) AS n_regimes"),
            expr("max(high) - min(low) AS overall_range"),
            expr("max(high - low) AS widest_range"),
        )
        .withColumn("verdict", expr(verdict))
    )


def rank_sensors_by_rul_correlation(
    labelled: DataFrame, sensors: Sequence[str]
) -> DataFrame:
    """Rank each fleet's sensors by the absolute correlation of ``rul`` with their deviation from the regime mean.

    Deviations have zero mean within each regime, so their moments can be pooled from the per-regime
    moments in a single pass.
    """
    regime_stats = column_stats(
        labelled.selectExpr(
            "dataset",
            "regime",
            "rul",
            *(f"if(regime IS NULL, NULL, {s}) AS {s}" for s in sensors),
        ),
        sensors,
        ["dataset", "regime"],
        "sensor",
        n="count(value)",
        variance="if(min(value) < max(value), var_pop(value), 0D)",
        covariance="covar_pop(value, rul)",
        rul_sum="sum(if(value IS NULL, 0, rul))",
        rul_squares="sum(if(value IS NULL, 0, rul * rul))",
    )
    pooled_stats = regime_stats.groupBy("dataset", "sensor").agg(
        expr("sum(n) AS n_values"),
        expr("sum(n * variance) AS sensor_spread"),
        expr("sum(n * covariance) AS joint_spread"),
        expr("cast(sum(rul_sum) AS decimal(19)) AS rul_sum"),
        expr("cast(sum(rul_squares) AS decimal(19)) AS rul_squares"),
    )
    rul_centred_sum_sq = (
        "try_divide(double(n_values * rul_squares - rul_sum * rul_sum), n_values)"
    )
    correlations = pooled_stats.selectExpr(
        "dataset",
        "sensor",
        "n_values",
        f"try_divide(joint_spread, sqrt(sensor_spread * {rul_centred_sum_sq})) AS correlation",
    )
    sensor_position = f"array_position({array_of(map(repr, sensors))}, sensor)"
    rank_expr = f"row_number() OVER (PARTITION BY dataset ORDER BY round(abs(correlation), 6) DESC NULLS LAST, {sensor_position})"
    return correlations.withColumn(
        "place", expr(f"if(correlation IS NULL, NULL, {rank_expr})")
    )


def approx_bin_edges(
    readings: DataFrame, sensors: Sequence[str], n_bins: int = 32
) -> DataFrame:
    """Approximate the inner edges of equal-frequency bins per fleet and sensor. Expects deduplicated readings."""
    probabilities = array_of(f"{edge / n_bins}D" for edge in range(1, n_bins))
    quantiles_expr = f"percentile_approx(value, {probabilities}, {QUANTILE_ACCURACY})"
    quantiles = column_stats(
        readings,
        sensors,
        ["dataset"],
        "sensor",
        n_values="count(value)",
        edges=quantiles_expr,
    )
    edges = quantiles.selectExpr(
        "dataset", "sensor", "n_values", "posexplode(edges) AS (edge, value)"
    )
    return edges.selectExpr(
        "dataset", "sensor", "edge + 1 AS edge", "n_values", "value"
    )


def approx_cardinalities(readings: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Estimate the distinct count per fleet and sensor, with an exact ``varies`` flag for non-constant sensors."""
    sketch = (
        f"hll_sketch_agg(if(value IS NULL, NULL, xxhash64(value)), {CARDINALITY_BITS})"
    )
    return column_stats(
        readings,
        sensors,
        ["dataset"],
        "sensor",
        n_distinct=f"hll_sketch_estimate({sketch})",
        varies="coalesce(min(value) < max(value), false)",
    )
