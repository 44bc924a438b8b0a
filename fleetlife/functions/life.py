"""Window columns over a unit's lifecycle: labels, rolling statistics and lag features.

Each function returns column definitions. ``operators.trajectories.with_lifecycle_columns`` computes any
combination of them in a single shuffle. Window frames count rows, not cycles, so gaps in a log are ignored.
"""

from collections.abc import Iterable
from typing import NamedTuple

from fleetlife.functions.scalar import capped
from fleetlife.panel import HOME_SEGMENT_COL
from fleetlife.schema import RUL_CAP, WINDOW_SIZE


class WindowColumn(NamedTuple):
    """A named expression that looks back at most ``reach`` rows within its unit.

    In ``sql``, ``{life}`` is a placeholder for the unit's time-ordered window spec and ``{time}`` for the time
    column. ``_last_cycle``, ``_position`` and ``_n_readings`` are computed over the unit's full lifecycle.
    """

    name: str
    sql: str
    reach: int = 0


def last_cycle(name: str = "last_cycle") -> list[WindowColumn]:
    """Define a column for the unit's maximum cycle, which is its last flight before failure."""
    return [WindowColumn(name, "_last_cycle")]


def remaining_life(cap: int | None = RUL_CAP, name: str = "rul") -> list[WindowColumn]:
    """Define the RUL label: cycles until failure, 0 on the last. It is capped because early cycles show no wear."""
    return [WindowColumn(name, capped("_last_cycle - {time}", cap))]


def position(name: str = "position") -> list[WindowColumn]:
    """Define a column for the reading's 1-based row number within its unit."""
    return [WindowColumn(name, "_position")]


def reading_count(name: str = "n_readings") -> list[WindowColumn]:
    """Define a column for the unit's total number of readings."""
    return [WindowColumn(name, "_n_readings")]


def home() -> list[WindowColumn]:
    """Define a column for the segment a row was computed in, so a second window pass keeps it in that segment."""
    return [WindowColumn(HOME_SEGMENT_COL, "_segment")]


def rolling_mean(columns: Iterable[str], size: int = WINDOW_SIZE) -> list[WindowColumn]:
    """Define ``<column>_mean``: the mean of the non-null values in the last ``size`` rows."""
    return _rolling_aggregate("avg", columns, "mean", size)


def rolling_std(columns: Iterable[str], size: int = WINDOW_SIZE) -> list[WindowColumn]:
    """Define ``<column>_std``: the sample standard deviation of the last ``size`` rows, null with under two values."""
    return _rolling_aggregate("stddev_samp", columns, "std", size)


def deltas(columns: Iterable[str], lag: int = 1) -> list[WindowColumn]:
    """Define ``<column>_delta``: the difference from the value ``lag`` rows earlier."""
    return [
        WindowColumn(
            f"{column}_delta", f"{column} - lag({column}, {lag}) OVER ({{life}})", lag
        )
        for column in columns
    ]


def mean_deltas(columns: Iterable[str], size: int = WINDOW_SIZE) -> list[WindowColumn]:
    """Define ``<column>_mean_delta``: the change in the rolling mean since the previous row."""
    return [
        WindowColumn(
            f"{c}_mean_delta",
            f"avg({c}) {_window_frame(size - 1, 0)} - avg({c}) {_window_frame(size, 1)}",
            size,
        )
        for c in columns
    ]


def preceding_values(column: str, length: int, name: str) -> list[WindowColumn]:
    """Define an array of the column's values from up to ``length`` preceding rows, oldest first."""
    return [
        WindowColumn(name, f"collect_list({column}) {_window_frame(length, 1)}", length)
    ]


def _rolling_aggregate(
    aggregate: str, columns: Iterable[str], suffix: str, size: int
) -> list[WindowColumn]:
    if size < 1:
        raise ValueError(f"a rolling window needs at least one row, got {size}")
    lookback = size - 1
    return [
        WindowColumn(
            f"{column}_{suffix}",
            f"{aggregate}({column}) {_window_frame(lookback, 0)}",
            lookback,
        )
        for column in columns
    ]


def _window_frame(start_offset: int, end_offset: int) -> str:
    return f"OVER ({{life}} ROWS BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING)"
