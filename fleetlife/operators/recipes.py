"""Feature pipelines that turn raw readings into labelled model inputs, one row per reading."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc, expr

from fleetlife.functions.life import (
    deltas,
    home,
    remaining_life,
    rolling_mean,
    rolling_std,
)
from fleetlife.functions.scalar import all_not_null, capped
from fleetlife.operators.census import last_cycles
from fleetlife.operators.joins import Lookup
from fleetlife.operators.ranking import top_rows
from fleetlife.operators.scaling import RELATIVE_TOLERANCE, Ranges, scale_by_regime
from fleetlife.operators.trajectories import with_lifecycle_columns, with_rul
from fleetlife.panel import HOME_SEGMENT_COL
from fleetlife.schema import (
    SELECTED_SENSORS,
    READING_KEY,
    RUL_CAP,
    SETTINGS,
    UNIT_KEY,
    WINDOW_SIZE,
    add_suffixes,
)
from fleetlife.sources.workspace import materialise, materialise_in_place

# Feature columns of each pipeline, in the order the models expect.
SMOOTHED_FEATURES = add_suffixes(SELECTED_SENSORS, "mean")
FEATURES_WITH_SETTINGS = add_suffixes(SETTINGS + SELECTED_SENSORS, "mean")
REGIME_NORMALISED_FEATURES = add_suffixes(SELECTED_SENSORS, "norm_mean")
ENRICHED = add_suffixes(SELECTED_SENSORS, "mean", "std", "delta")


def unsmoothed(
    readings: DataFrame, channels: Sequence[str] = SELECTED_SENSORS
) -> DataFrame:
    """Return the keys, channels and ``rul`` of readings with no null channel. Labels are computed before filtering."""
    return with_rul(readings.select(*READING_KEY, *channels)).filter(
        all_not_null(channels)
    )


def smoothed(
    readings: DataFrame,
    channels: Sequence[str] = SELECTED_SENSORS,
    size: int = WINDOW_SIZE,
    cap: int | None = RUL_CAP,
    keep: Sequence[str] = (),
    placed: bool = False,
) -> DataFrame:
    """Return the keys, ``rul``, the columns in ``keep`` and the rolling mean of each channel.

    If ``placed`` is set, include the ``functions.life.home`` column so that building sequences avoids a second shuffle.
    """
    features = with_lifecycle_columns(
        readings, remaining_life(cap), rolling_mean(channels, size), home()
    )
    return features.select(
        *READING_KEY,
        "rul",
        *keep,
        *add_suffixes(channels, "mean"),
        *([HOME_SEGMENT_COL] if placed else []),
    )


def enriched(
    readings: DataFrame,
    channels: Sequence[str] = SELECTED_SENSORS,
    size: int = WINDOW_SIZE,
    cap: int | None = RUL_CAP,
) -> DataFrame:
    """Return the keys, ``rul``, rolling means, rolling standard deviations and deltas.

    Undefined standard deviations and deltas are filled with 0.
    """
    features = with_lifecycle_columns(
        readings.select(*READING_KEY, *channels),
        remaining_life(cap),
        rolling_mean(channels, size),
        rolling_std(channels, size),
        deltas(channels),
    )
    return features.drop(*channels).fillna(
        0.0, subset=list(add_suffixes(channels, "std", "delta"))
    )


def regime_smoothed(
    readings: DataFrame,
    channels: Sequence[str] = SELECTED_SENSORS,
    size: int = WINDOW_SIZE,
) -> DataFrame:
    """Return the keys, ``rul``, ``regime`` and rolling means of the regime-normalised channels.

    Normalisation runs first because averaging raw values would mix flights from different operating conditions.
    """
    return smoothed(
        scale_by_regime(readings, channels),
        add_suffixes(channels, "norm"),
        size,
        keep=["regime"],
    )


def latest_means(
    readings: DataFrame,
    channels: Sequence[str] = SELECTED_SENSORS,
    size: int = WINDOW_SIZE,
) -> DataFrame:
    """Return each unit's ``last_cycle`` and the rolling means at that cycle. Expects deduplicated readings."""
    latest_readings = top_rows(readings, UNIT_KEY, [desc("cycle")], size)
    mean_exprs = [expr(f"avg({channel}) AS {channel}_mean") for channel in channels]
    return latest_readings.groupBy(*UNIT_KEY).agg(
        F.max("cycle").alias("last_cycle"), *mean_exprs
    )


def end_of_life_signatures(
    readings: DataFrame,
    channels: Sequence[str] = SELECTED_SENSORS,
    n_cycles: int = WINDOW_SIZE,
) -> DataFrame:
    """Average each channel, normalised within its ``regime``, over each unit's last ``n_cycles`` cycles.

    Units with any null mean are dropped. Only the readings from those final cycles are shuffled.
    """
    final_readings = (
        Lookup(last_cycles(readings), UNIT_KEY)
        .join(readings)
        .filter(f"last_cycle - cycle < {n_cycles}")
    )
    deduplicated = final_readings.select(*READING_KEY, "regime", *channels).distinct()
    mean_exprs = [avg(f"{channel}_norm").alias(channel) for channel in channels]
    return (
        scale_by_regime(deduplicated, channels, fit_on=readings)
        .groupBy(*UNIT_KEY)
        .agg(*mean_exprs)
        .filter(all_not_null(channels))
    )


def relabel_features(
    features: DataFrame, readings: DataFrame, cap: int | None = RUL_CAP
) -> DataFrame:
    """Recompute ``rul`` from all ``readings`` for features that were built from a subset of them."""
    last_cycle_lookup = Lookup(last_cycles(readings), UNIT_KEY)
    return (
        last_cycle_lookup.join(features)
        .withColumn("rul", expr(capped("last_cycle - cycle", cap)))
        .drop("last_cycle")
    )


def filter_complete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Drop rows with a null feature and materialise the result so that later passes do not recompute the windows."""
    materialise_fn = (
        materialise_in_place if HOME_SEGMENT_COL in df.columns else materialise
    )
    return materialise_fn(df.filter(all_not_null(features)))


def scale_complete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Drop rows with a null feature and min-max scale the features per fleet. Constant features become 0."""
    complete_rows = filter_complete_rows(df, features)
    return Ranges(complete_rows, features, noise=RELATIVE_TOLERANCE).scale(
        complete_rows, constant=0.0
    )
