"""Archive profiling: fleet summaries, unit lifetimes and data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fleetlife.functions.scalar import all_not_null, capped
from fleetlife.operators.joins import Lookup
from fleetlife.operators.ranking import top_rows
from fleetlife.operators.selection import deduplicate_readings
from fleetlife.operators.trajectories import (
    reading_count_expr,
    aggregate_cycle_blocks,
    merge_block_summaries,
    with_rul,
)
from fleetlife.schema import READING_KEY, RUL_CAP, UNIT_KEY


def last_cycles(readings: DataFrame) -> DataFrame:
    """Return the ``last_cycle`` of each unit."""
    return readings.groupBy(*UNIT_KEY).agg(F.max("cycle").alias("last_cycle"))


def summarise_fleets(readings: DataFrame, cap: int = RUL_CAP) -> DataFrame:
    """Compute unit and reading counts, lifetime statistics and the fraction of capped labels per fleet."""
    unit_stats = (
        with_rul(readings.select(*READING_KEY), cap=None)
        .groupBy(*UNIT_KEY)
        .agg(
            expr("count(*) AS n"),
            expr("max(cycle) AS life"),
            expr(f"count_if(rul > {cap}) AS n_capped"),
        )
    )
    return unit_stats.groupBy("dataset").agg(
        expr("count(*) AS n_units"),
        expr("sum(n) AS n_readings"),
        expr("min(life) AS min_life"),
        expr("max(life) AS max_life"),
        expr("avg(life) AS mean_life"),
        expr("median(life) AS median_life"),
        expr("sum(n_capped) / sum(n) AS capped_share"),
    )


def audit_units(readings: DataFrame, required_channels: Sequence[str]) -> DataFrame:
    """Report duplicates, missing cycles and readings with nulls in ``required_channels`` for each unit."""
    # Within a block, a gap is a run of zeros between set bits in the cycle bitmask.
    zero_runs = "split(trim(TRAILING '0' FROM bin(bit_or(shiftleft(1L, int(cycle & 63))))), '1')"
    block_stats = aggregate_cycle_blocks(
        readings,
        f"{reading_count_expr(f'NOT {all_not_null(required_channels)}')} AS n_incomplete",
        f"bigint(length(array_max({zero_runs}))) AS longest_gap",
    )
    unit_stats = _merge_with_gaps(
        _merge_with_gaps(block_stats, [*UNIT_KEY, "_segment"]), UNIT_KEY
    )
    return unit_stats.selectExpr(
        *UNIT_KEY,
        "n_rows",
        "n_readings",
        "first_cycle",
        "last_cycle",
        "last_cycle - first_cycle + 1 - n_readings AS n_missing",
        "longest_gap",
        "n_incomplete",
        "first_cycle = 1 AND n_rows = n_readings AND longest_gap = 0 AND n_incomplete = 0 AS clean",
    )


def preview_readings(
    readings: DataFrame, n: int = 10, cap: int | None = RUL_CAP
) -> DataFrame:
    """Return the first ``n`` labelled readings per fleet. These can only come from its first ``n`` units."""
    first_units = top_rows(last_cycles(readings), ["dataset"], ["unit_id"], n).drop(
        "place"
    )
    candidates = deduplicate_readings(
        Lookup(first_units, UNIT_KEY).join(readings, "inner")
    )
    preview = top_rows(candidates, ["dataset"], ["unit_id", "cycle"], n, "position")
    channels = [column for column in readings.columns if column not in READING_KEY]
    rul_expr = f"{capped('last_cycle - cycle', cap)} AS rul"
    return preview.selectExpr(
        "dataset", "position", "unit_id", "cycle", rul_expr, *channels
    )


def _merge_with_gaps(summaries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    gap_expr = f"first_cycle - lag(last_cycle) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY first_cycle) - 1"
    return merge_block_summaries(
        summaries.withColumn("gap_before", expr(gap_expr)),
        group_cols,
        "sum(n_incomplete) AS n_incomplete",
        "max(greatest(longest_gap, gap_before)) AS longest_gap",
    )
