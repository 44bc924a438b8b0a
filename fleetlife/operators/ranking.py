"""Ranking and running totals that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, spark_partition_id

from fleetlife.sources.workspace import materialise


def top_rows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered from 1. Each task applies the limit before the shuffle."""
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(f"{rank_col} <= {n}")


def latest(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key, comparing ``version_cols`` in order."""
    return top_rows(
        df, key_cols, [desc(column) for column in version_cols], 1, "_age"
    ).drop("_age")


def with_running_total(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    weight: str = "1",
    slice_by: Column | None = None,
) -> DataFrame:
    """Add ``before``, the sum of ``weight`` over the group's preceding rows, and ``total``, the group's sum.

    A window over the whole group would run in a single task. Instead, the ordered rows are split into
    slices that are summed independently, and only one subtotal per slice is combined across the group.
    ``slice_by`` assigns the slices and must be non-decreasing in ``order``; by default, range partitioning is used.
    """
    if slice_by is None:
        sliced = materialise(
            df.repartitionByRange(*by, *order).withColumn(
                "_slice", spark_partition_id()
            )
        )
    else:
        sliced = df.withColumn("_slice", slice_by)
    sliced = sliced.withColumn("_weight", expr(weight))

    group_window = Window.partitionBy(*by)
    subtotals = sliced.groupBy(*by, "_slice").agg(F.sum("_weight").alias("_weight"))
    offsets = subtotals.select(
        *by,
        "_slice",
        (F.sum("_weight").over(group_window.orderBy("_slice")) - col("_weight")).alias(
            "_offset"
        ),
        F.sum("_weight").over(group_window).alias("total"),
    )
    running_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.join(offsets, [*by, "_slice"])
        .withColumn(
            "before",
            col("_offset") + F.sum("_weight").over(running_window) - col("_weight"),
        )
        .drop("_slice", "_offset", "_weight")
    )
