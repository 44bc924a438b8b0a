"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from fleetlife.operators import recipes
from fleetlife.operators.joins import filter_to_units
from fleetlife.operators.screening import with_nominal_regime
from fleetlife.plans import evaluation, explore
from fleetlife.sources.tables import read_table
from tests.helpers import get_query_plan


@pytest.fixture
def readings(spark, data_dir):
    return read_table(spark, data_dir, "telemetry")


def extract_shuffle_keys(plan):
    return re.findall(
        r"Arguments: (?:hashpartitioning|rangepartitioning|SinglePartition)(.*)", plan
    )


@pytest.mark.parametrize(
    "recipe",
    [recipes.unsmoothed, recipes.smoothed, recipes.enriched, recipes.regime_smoothed],
)
def test_recipe_has_one_shuffle_one_sort_and_no_python_udfs(readings, recipe):
    plan = get_query_plan(recipe(with_nominal_regime(readings)))
    [shuffle_keys] = extract_shuffle_keys(plan)
    assert "unit_id" in shuffle_keys and "_segment" in shuffle_keys
    assert len(re.findall(r"^\(\d+\) Sort", plan, re.MULTILINE)) == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_unused_sensor_columns_are_pruned(readings):
    [schema] = re.findall(
        r"ReadSchema: (.*)", get_query_plan(recipes.smoothed(readings))
    )
    assert (
        "sensor_2:" in schema
        and "sensor_1:" not in schema
        and "setting_1:" not in schema
    )


def test_unit_filter_is_pushed_down_to_scan(spark, data_dir):
    assert "EqualTo(dataset,FD001), EqualTo(unit_id,1)" in get_query_plan(
        explore.unit_sensor_trace(spark, data_dir)
    )


def test_top_n_uses_partial_window_group_limit(spark, data_dir):
    assert (
        get_query_plan(evaluation.worst_predicted_units(spark, data_dir)).count(
            "row_number(), 10, Partial"
        )
        == 1
    )


def test_lookup_too_large_to_broadcast_is_joined_by_segment(
    spark, data_dir, readings, no_broadcasts
):
    plan = get_query_plan(
        filter_to_units(readings, read_table(spark, data_dir, "reserved_units"))
    )
    assert "Broadcast" not in plan
    assert "_spread" in extract_shuffle_keys(plan)[0]
