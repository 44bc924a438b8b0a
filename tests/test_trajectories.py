"""Tests that labels and window features over a unit's trajectory are correct regardless of segmentation."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from fleetlife import FLEET, Panel
from fleetlife.functions import life
from fleetlife.operators import trajectories
from fleetlife.operators.recipes import filter_complete_rows
from fleetlife.operators.splits import assign_validation_split
from fleetlife.operators.trajectories import (
    with_lifecycle_columns,
    partition_into_segments,
    summarise_units,
    with_rul,
)
from tests.helpers import get_query_plan, rows

SCHEMA = "dataset string, unit_id bigint, cycle bigint, x double"


@pytest.fixture
def small(spark):
    readings = [
        ("a", 1, 1, 10.0),
        ("a", 1, 2, 12.0),
        ("a", 1, 3, 17.0),
        ("a", 1, 5, 13.0),
        ("a", 2, 1, 7.0),
    ]
    return spark.createDataFrame(readings + readings[:2], SCHEMA)


def make_irregular_trajectories(seed):
    """Generate dense, sparse and mixed trajectories that span negative and positive cycles."""
    rng = random.Random(seed)
    series_by_unit = {}
    for unit, gaps in enumerate([[1], [1, 1, 1, 2, 70], [1, 500, 10**9], [3000]]):
        cycle, series_by_unit[unit] = rng.randrange(-150, 10), []
        for _ in range(rng.randrange(90, 200)):
            cycle += rng.choice(gaps)
            series_by_unit[unit].append(
                (cycle, None if rng.random() < 0.2 else float(rng.randrange(1000)))
            )
    return series_by_unit


def make_readings_df(spark, series_by_unit):
    readings = [
        ("a", unit, cycle, x)
        for unit, series in series_by_unit.items()
        for cycle, x in series
    ]
    return spark.createDataFrame(
        random.Random(0).sample(readings * 2, 2 * len(readings)), SCHEMA
    )


def test_windows_count_rows_but_labels_count_cycles(small):
    columns = [
        life.remaining_life(None, "plain"),
        life.remaining_life(3),
        life.rolling_mean(["x"], 3),
    ]
    result = with_lifecycle_columns(
        small, *columns, life.rolling_std(["x"], 3), life.deltas(["x"])
    )
    assert rows(
        result,
        "unit_id",
        "cycle",
        "plain",
        "rul",
        "x_mean",
        F.round("x_std", 6),
        "x_delta",
    ) == [
        (1, 1, 4, 3, 10.0, None, None),
        (1, 2, 3, 3, 11.0, 1.414214, 2.0),
        (1, 3, 2, 2, 13.0, 3.605551, 5.0),
        (1, 5, 0, 0, 14.0, 2.645751, -4.0),
        (2, 1, 0, 0, 7.0, None, None),
    ]


def test_same_unit_id_in_different_fleets_is_labelled_separately(spark):
    readings = spark.createDataFrame(
        [("a", 1, 1, 0.0), ("a", 1, 9, 0.0), ("b", 1, 1, 0.0), ("b", 1, 3, 0.0)], SCHEMA
    )
    assert rows(with_rul(readings).filter("cycle = 1"), "dataset", "rul") == [
        ("a", 8),
        ("b", 2),
    ]


def test_null_cycle_yields_null_rul(spark):
    readings = spark.createDataFrame(
        [("a", 1, None, 0.0), ("a", 1, 1, 0.0), ("a", 1, 5000, 0.0)], SCHEMA
    )
    assert rows(with_rul(readings), "cycle", "rul") == [
        (None, None),
        (1, 125),
        (5000, 0),
    ]


def test_rolling_mean_rejects_zero_window_size():
    with pytest.raises(ValueError, match="at least one row"):
        life.rolling_mean(["x"], 0)


@pytest.mark.parametrize(("width", "size"), [(1, 2), (2, 10), (7, 70), (1024, 10)])
def test_windows_are_exact_across_segments(spark, width, size):
    series_by_unit = make_irregular_trajectories(width)
    expected = []
    for unit, series in series_by_unit.items():
        for i, (cycle, _) in enumerate(series):
            window = [
                x for _, x in series[max(i - size + 1, 0) : i + 1] if x is not None
            ]
            mean = statistics.fmean(window) if window else None
            expected.append((unit, cycle, i + 1, len(series), series[-1][0], mean))
    columns = [
        life.position(),
        life.reading_count(),
        life.last_cycle(),
        life.rolling_mean(["x"], size),
    ]
    result = with_lifecycle_columns(
        make_readings_df(spark, series_by_unit),
        *columns,
        panel=Panel(segment_width=width),
    )
    assert rows(result.drop("dataset", "x")) == expected


def test_unit_summary_reports_total_and_deduplicated_counts(spark):
    series_by_unit = make_irregular_trajectories(5)
    expected = [
        ("a", unit, 2 * len(series), len(series), series[0][0], series[-1][0])
        for unit, series in series_by_unit.items()
    ]
    assert rows(summarise_units(make_readings_df(spark, series_by_unit))) == expected


def test_long_trajectory_is_partitioned_into_small_segments(spark):
    readings = spark.range(300_000).selectExpr(
        "'a' AS dataset", "1L AS unit_id", "id AS cycle"
    )
    sizes = [
        size
        for _, size in partition_into_segments(readings, 30)
        .groupBy("_segment")
        .count()
        .collect()
    ]
    assert max(sizes) < 300_000 / 8
    assert sum(sizes) < 300_000 * 1.01


def test_segments_are_monotonic_and_bounded_in_width(spark):
    cycles = sorted(
        {
            sign * (2**power + offset)
            for power in range(63)
            for offset in (-1, 0, 1)
            for sign in (-1, 1)
        }
    )
    df = spark.createDataFrame([(cycle,) for cycle in cycles], "cycle bigint")
    segments = [segment for _, segment in rows(df, "cycle", FLEET.segment)]
    shifted_segments = [
        segment
        for _, segment in rows(
            df.selectExpr(f"cycle + {2**21} AS cycle"), "cycle", FLEET.segment
        )
    ]
    assert segments == sorted(segments)
    assert all(after > before for before, after in zip(segments, shifted_segments))


def test_heavily_duplicated_readings_are_deduplicated_before_shuffle(spark):
    n_rows = trajectories.MAX_COPIES + 10
    readings = spark.range(n_rows).selectExpr(
        "'a' AS dataset", "1L AS unit_id", "least(id, 2) AS cycle"
    )
    labelled = with_rul(readings)
    assert rows(labelled, "cycle", "rul") == [(0, 2), (1, 1), (2, 0)]
    assert "HashAggregate" in get_query_plan(labelled)
