"""Skew-resistant joins between readings and unit, fleet or regime lookup tables."""

from collections.abc import Sequence
from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fleetlife.operators.selection import distinct_units
from fleetlife.panel import FLEET, Panel
from fleetlife.sources.workspace import materialise

# Spark config key for the broadcast threshold, in values (rows times columns). Only smaller tables are broadcast.
BROADCAST_SETTING = "spark.fleetlife.broadcastValues"
MAX_BROADCAST_VALUES = 4_000_000


class Lookup:
    """A lookup table with at most one row per key, materialised once and counted to choose a join strategy.

    Tables below the threshold are broadcast to avoid shuffling the readings. Larger tables use a
    shuffle join with the key salted by unit and segment, so that no hot key overloads a task.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]):
        broadcast_threshold = int(
            table.sparkSession.conf.get(BROADCAST_SETTING, str(MAX_BROADCAST_VALUES))
        )
        self.table, self.on = materialise(table), list(on)
        self.is_small = self.table.count() * len(table.columns) < broadcast_threshold

    def select(self, *expressions: str) -> "Lookup":
        """Return a lookup of the join keys and ``expressions``, so they are evaluated per key, not per reading."""
        projected = copy(self)
        projected.table = self.table.selectExpr(*self.on, *expressions)
        return projected

    def join(
        self, readings: DataFrame, how: str = "left", panel: Panel = FLEET
    ) -> DataFrame:
        """Join ``readings`` to the table; ``how`` is left, inner, semi or anti."""
        if self.is_small:
            return readings.join(broadcast(self.table), self.on, how)
        if readings.isStreaming or panel.time in self.on:
            return readings.join(self.table, self.on, how)
        salted_key = list(dict.fromkeys([*self.on, *panel.unit, "_spread"]))
        salted_readings = readings.withColumn("_spread", panel.segment)
        salted_lookup = (
            salted_readings.select(*salted_key).distinct().join(self.table, self.on)
        )
        return salted_readings.join(salted_lookup, salted_key, how).drop("_spread")


def filter_to_units(
    readings: DataFrame, units: DataFrame, panel: Panel = FLEET
) -> DataFrame:
    """Keep the readings of ``units`` with a semi join. Duplicate units add no rows, and null keys never match."""
    return Lookup(distinct_units(units, panel), panel.unit).join(
        readings, "semi", panel
    )


def exclude_units(
    readings: DataFrame, units: DataFrame, panel: Panel = FLEET
) -> DataFrame:
    """Drop the readings of ``units`` with an anti join."""
    return Lookup(distinct_units(units, panel), panel.unit).join(
        readings, "anti", panel
    )
