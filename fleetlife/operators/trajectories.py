"""Window functions over unit trajectories, segmented so that no task handles a whole long trajectory.

The data is skewed: a test-bed engine can hold a third of all readings, so windows are partitioned
by unit *and segment*. To keep results exact, each segment includes the preceding rows as lookback.
A first pass over the key columns identifies those rows; the readings themselves are shuffled once.
"""

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetlife.functions.life import WindowColumn, remaining_life
from fleetlife.operators.joins import Lookup
from fleetlife.panel import FLEET, HOME_SEGMENT_COL, Panel
from fleetlife.schema import RUL_CAP

# Segments with more duplicate rows than this are deduplicated before the shuffle by segment.
MAX_COPIES = 20_000


def with_lifecycle_columns(
    readings: DataFrame, *columns: Iterable[WindowColumn], panel: Panel = FLEET
) -> DataFrame:
    """Return one row per reading, with the given window columns from ``functions.life`` added."""
    window_cols = list(chain.from_iterable(columns))
    segments = partition_into_segments(
        readings, max(column.reach for column in window_cols), panel
    )
    window_exprs = [
        f"{column.sql.format(life=segment_window(panel), time=panel.time)} AS {column.name}"
        for column in window_cols
    ]
    input_cols = readings.drop(HOME_SEGMENT_COL).columns
    return (
        segments.selectExpr(*input_cols, *window_exprs, "_borrowed")
        .filter("NOT _borrowed")
        .drop("_borrowed")
    )


def with_rul(
    readings: DataFrame, cap: int | None = RUL_CAP, panel: Panel = FLEET
) -> DataFrame:
    """Return one row per reading, labelled with its remaining useful life ``rul``."""
    return with_lifecycle_columns(readings, remaining_life(cap), panel=panel)


def summarise_units(readings: DataFrame, panel: Panel = FLEET) -> DataFrame:
    """Return ``n_rows``, ``n_readings`` (distinct count), ``first_cycle`` and ``last_cycle`` for each unit."""
    return merge_block_summaries(
        aggregate_cycle_blocks(readings, panel=panel), panel.unit
    )


def reading_count_expr(condition: str = "true", panel: Panel = FLEET) -> str:
    """Return SQL for ``aggregate_cycle_blocks`` that counts a block's distinct cycles matching the condition."""
    return f"bigint(bit_count(bit_or(if({condition}, shiftleft(1L, int({panel.time} & 63)), 0L))))"


def aggregate_cycle_blocks(
    readings: DataFrame, *aggregates: str, panel: Panel = FLEET
) -> DataFrame:
    """Aggregate each unit into blocks of 64 cycles, with the columns of ``summarise_units`` and ``aggregates``.

    A block's cycles fit in a bitmask, which gives an exact distinct count while shuffling one
    row per block rather than one per reading.
    """
    block = expr(f"shiftright({panel.time}, 6) AS _block")
    summary_exprs = [
        "count(*) AS n_rows",
        f"{reading_count_expr(panel=panel)} AS n_readings",
        f"min({panel.time}) AS first_cycle",
        f"max({panel.time}) AS last_cycle",
    ]
    blocks = readings.groupBy(*panel.unit, panel.segment.alias("_segment"), block)
    return blocks.agg(*map(expr, [*summary_exprs, *aggregates]))


def merge_block_summaries(
    summaries: DataFrame, group_cols: Iterable[str], *aggregates: str
) -> DataFrame:
    """Merge summaries of disjoint cycle ranges, such as blocks, into one row per group."""
    summary_exprs = [
        "sum(n_rows) AS n_rows",
        "sum(n_readings) AS n_readings",
        "min(first_cycle) AS first_cycle",
        "max(last_cycle) AS last_cycle",
    ]
    return summaries.groupBy(*group_cols).agg(*map(expr, [*summary_exprs, *aggregates]))


def segment_window(panel: Panel) -> str:
    """Return the SQL window spec for one segment from ``partition_into_segments``, ordered by time."""
    return f"PARTITION BY {', '.join(panel.unit)}, _segment ORDER BY {panel.time}"


def partition_into_segments(
    readings: DataFrame, reach: int, panel: Panel = FLEET
) -> DataFrame:
    """Return deduplicated readings, partitioned by unit and ``_segment`` and sorted by time.

    Each segment starts with at least ``reach`` preceding readings, where available, as lookback rows
    flagged ``_borrowed``. Its own rows carry ``_position``, ``_n_readings`` and ``_last_cycle``,
    which refer to the whole trajectory. Readings that already have ``HOME_SEGMENT_COL`` are not reshuffled.
    """
    directory = Lookup(
        _build_segment_index(readings, reach, panel), [*panel.unit, HOME_SEGMENT_COL]
    )
    segment_fn = (
        _add_lookback_rows if HOME_SEGMENT_COL in readings.columns else _assign_segments
    )
    segmented = segment_fn(readings, directory, reach, panel)
    input_cols = readings.drop(HOME_SEGMENT_COL).columns

    window = segment_window(panel)
    unbounded_window = (
        f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    deduplicated = segmented.selectExpr(
        *input_cols,
        "_segment",
        "_life",
        "_borrowed",
        f"coalesce(lag({panel.time}) OVER ({window}) = {panel.time}, false) AS _repeat",
    ).filter("NOT _repeat")
    return deduplicated.selectExpr(
        *input_cols,
        "_segment",
        "_borrowed",
        f"coalesce(_life.before, 0) + count_if(NOT _borrowed) OVER ({window} ROWS UNBOUNDED PRECEDING) AS _position",
        f"coalesce(_life.n_readings, count(*) OVER ({unbounded_window})) AS _n_readings",
        f"coalesce(_life.last_cycle, max({panel.time}) OVER ({unbounded_window})) AS _last_cycle",
    )


def _assign_segments(
    readings: DataFrame, directory: Lookup, reach: int, panel: Panel
) -> DataFrame:
    """Assign each reading to its ``_segment``, with a ``_borrowed`` copy for each segment using it as lookback."""
    with_home_segment = readings.withColumn(HOME_SEGMENT_COL, panel.segment)
    skewed_segments = directory.table.filter("_crowded")
    if not skewed_segments.isEmpty():
        skewed_segments = Lookup(skewed_segments.select(*directory.on), directory.on)
        deduplicated = skewed_segments.join(
            with_home_segment, "semi", panel
        ).dropDuplicates(list(panel.key))
        with_home_segment = skewed_segments.join(
            with_home_segment, "anti", panel
        ).unionByName(deduplicated)

    target_segments = f"if({panel.time} >= _lend_from, concat(array({HOME_SEGMENT_COL}), _borrowers), array({HOME_SEGMENT_COL}))"
    segmented = directory.join(with_home_segment, "left", panel).selectExpr(
        "*",
        (
            f"explode({target_segments}) AS _segment"
            if reach
            else f"{HOME_SEGMENT_COL} AS _segment"
        ),
    )
    return segmented.selectExpr(
        "*", f"NOT (_segment <=> {HOME_SEGMENT_COL}) AS _borrowed"
    )


def _add_lookback_rows(
    readings: DataFrame, directory: Lookup, reach: int, panel: Panel
) -> DataFrame:
    """Like ``_assign_segments``, for readings already partitioned by segment. Only lookback rows are shuffled.

    They are repartitioned to match the input, so the union preserves the partitioning. If the two
    partitionings differ, Spark shuffles both sides.
    """
    indexed = directory.join(readings, "left", panel)
    output_cols = [*readings.drop(HOME_SEGMENT_COL).columns, "_life"]
    segment_rows = indexed.selectExpr(
        *output_cols, f"{HOME_SEGMENT_COL} AS _segment", "false AS _borrowed"
    )
    if not reach:
        return segment_rows
    lookback_rows = indexed.filter(f"{panel.time} >= _lend_from")
    lookback_rows = lookback_rows.selectExpr(
        *output_cols, "explode(_borrowers) AS _segment", "true AS _borrowed"
    )
    n_partitions = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return segment_rows.unionByName(
        lookback_rows.repartition(n_partitions, *panel.unit, "_segment")
    )


def _build_segment_index(readings: DataFrame, reach: int, panel: Panel) -> DataFrame:
    """Return one row per segment that is part of a multi-segment trajectory or has too many duplicates.

    Other segments need no entry. Rows from ``_lend_from`` onwards are copied as lookback to the
    ``_borrowers``: every later segment that starts within ``reach`` readings. There can be more than
    one when readings are sparse.
    """
    unit_cols = ", ".join(panel.unit)
    blocks = aggregate_cycle_blocks(readings, panel=panel).selectExpr(
        "*",
        f"sum(n_readings) OVER (PARTITION BY {unit_cols}, _segment ORDER BY _block DESC) - n_readings AS later",
    )
    segments = merge_block_summaries(
        blocks,
        [*panel.unit, "_segment"],
        f"min(if(later < {reach}, first_cycle, NULL)) AS _lend_from",
    )

    unit_window = f"PARTITION BY {unit_cols}"
    segment_stats = segments.selectExpr(
        "*",
        f"n_rows - n_readings > {MAX_COPIES} AS _crowded",
        f"sum(n_readings) OVER ({unit_window} ORDER BY _segment) AS passed",
        f"lead(_segment) OVER ({unit_window} ORDER BY _segment) AS successor",
        f"sum(n_readings) OVER ({unit_window}) AS life_readings",
        f"max(last_cycle) OVER ({unit_window}) AS life_end",
    ).filter("n_readings < life_readings OR _crowded")

    reach_window = f"{unit_window} ORDER BY passed RANGE BETWEEN CURRENT ROW AND {reach - 1} FOLLOWING"
    lookback_exprs = (
        ["_lend_from", f"collect_list(successor) OVER ({reach_window}) AS _borrowers"]
        if reach
        else []
    )
    return segment_stats.selectExpr(
        *panel.unit,
        f"_segment AS {HOME_SEGMENT_COL}",
        "_crowded",
        "struct(passed - n_readings AS before, life_readings AS n_readings, life_end AS last_cycle) AS _life",
        *lookback_exprs,
    )
