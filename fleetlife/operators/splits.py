"""Deterministic train, validation and test splits.

Random values are seeded hashes of the keys, so they do not depend on row order, partitioning
or duplicates, and are stable across task retries.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, shiftright

from fleetlife.functions.life import position
from fleetlife.functions.scalar import random_fraction, seeded_hash
from fleetlife.operators.joins import Lookup
from fleetlife.operators.ranking import with_running_total
from fleetlife.operators.selection import distinct_units
from fleetlife.operators.trajectories import with_lifecycle_columns, summarise_units
from fleetlife.schema import READING_KEY, SEED, SEQUENCE_LENGTH, UNIT_KEY

TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.1


def with_row_split(
    df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    split_col: str = "split",
) -> DataFrame:
    """Add a split column that assigns each reading to ``test`` with probability ``test_fraction``, else ``train``."""
    return df.withColumn(
        split_col,
        expr(
            f"if({random_fraction(READING_KEY, seed)} < {test_fraction}D, 'test', 'train')"
        ),
    )


def assign_unit_splits(
    units: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split`` to a table with one row per unit. Exactly ``ceil(test_fraction * n)`` of a fleet's n units are ``test``."""
    test_ratio = Fraction(str(test_fraction))
    ranked = with_running_total(
        units.withColumn("_rank", expr(seeded_hash(UNIT_KEY, seed))),
        by=["dataset"],
        order=["_rank", "unit_id"],
        slice_by=shiftright("_rank", 52),
    )
    is_test = f"before * {test_ratio.denominator} < total * {test_ratio.numerator}"
    return ranked.selectExpr(*units.columns, f"if({is_test}, 'test', 'train') AS split")


def with_predefined_split(
    df: DataFrame, test_units: DataFrame, split_col: str = "split"
) -> DataFrame:
    """Add a split column that is ``test`` for the readings of ``test_units``, else ``train``."""
    test_lookup = Lookup(
        distinct_units(test_units).withColumn("_listed", lit(True)), UNIT_KEY
    )
    return test_lookup.join(df).selectExpr(
        *df.columns, f"if(_listed, 'test', 'train') AS {split_col}"
    )


def with_unit_split(
    df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    split_col: str = "split",
) -> DataFrame:
    """Add a split column that holds out a random fraction of each fleet's units with all their readings."""
    return with_predefined_split(
        df,
        assign_unit_splits(distinct_units(df), test_fraction, seed).filter(
            "split = 'test'"
        ),
        split_col,
    )


def count_samples_per_unit(
    readings: DataFrame, seq_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Count each unit's readings after the first ``seq_length`` as ``n_samples``, dropping units with no samples."""
    return (
        summarise_units(readings)
        .selectExpr(*UNIT_KEY, f"n_readings - {seq_length} AS n_samples")
        .filter("n_samples > 0")
    )


def compute_validation_offsets(
    sample_counts: DataFrame, val_fraction: float = VALIDATION_FRACTION
) -> DataFrame:
    """Order each fleet's samples by unit and compute the offset at which its validation split starts.

    For each unit from ``count_samples_per_unit``, return ``before``, the number of preceding samples,
    and ``n_train``, the number of training samples in its fleet.
    """
    train_ratio = 1 - Fraction(str(val_fraction))
    running_totals = with_running_total(
        sample_counts, by=["dataset"], order=["unit_id"], weight="n_samples"
    )
    return running_totals.selectExpr(
        *UNIT_KEY,
        "before",
        f"total * {train_ratio.numerator} div {train_ratio.denominator} AS n_train",
    )


def assign_validation_split(
    readings: DataFrame,
    val_fraction: float = VALIDATION_FRACTION,
    seq_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Return the readings that end a sequence, with their ``position`` in the fleet and their ``split``.

    The last ``val_fraction`` of each fleet, ordered by unit and cycle, is ``validation``. The boundary may fall within a unit.
    """
    offsets = Lookup(
        compute_validation_offsets(
            count_samples_per_unit(readings, seq_length), val_fraction
        ),
        UNIT_KEY,
    )
    samples = offsets.join(
        with_lifecycle_columns(readings, position()).filter(f"position > {seq_length}"),
        "inner",
    )
    fleet_position = f"before + position - {seq_length}"
    return samples.selectExpr(
        *readings.columns,
        f"{fleet_position} AS position",
        f"if({fleet_position} <= n_train, 'train', 'validation') AS split",
    )


def split_samples(
    strips: DataFrame,
    training_units: DataFrame,
    val_fraction: float = VALIDATION_FRACTION,
) -> DataFrame:
    """Add a ``split`` field to every element of each strip's ``samples`` array.

    Samples of ``training_units`` (rows from ``count_samples_per_unit``) are split as in
    ``assign_validation_split``. All other samples are ``test``.
    """
    offsets = Lookup(compute_validation_offsets(training_units, val_fraction), UNIT_KEY)
    split_expr = "CASE WHEN before IS NULL THEN 'test' WHEN before + start + i < n_train THEN 'train' ELSE 'validation' END"
    samples_expr = f"transform(samples, (sample, i) -> struct(sample.cycle AS cycle, sample.rul AS rul, {split_expr} AS split))"
    joined = offsets.join(strips.withColumn("cycle", expr("samples[0].cycle")))
    return joined.withColumn("samples", expr(samples_expr)).select(*strips.columns)


def split_sizes(df: DataFrame) -> DataFrame:
    """Return the row count ``n_rows`` per fleet and split."""
    return df.groupBy("dataset", "split").agg(count("*").alias("n_rows"))


def count_by_split(df: DataFrame, *aggregates: str) -> DataFrame:
    """Compute ``n_train``, ``n_test`` and any additional ``aggregates`` per fleet."""
    count_exprs = [
        f"count_if(split = '{split}') AS n_{split}" for split in ("train", "test")
    ]
    return df.groupBy("dataset").agg(*map(expr, [*count_exprs, *aggregates]))


def count_unit_overlap(df: DataFrame, split_col: str = "split") -> DataFrame:
    """Count each fleet's total units, units with test rows, and units with both train and test rows."""
    unit_flags = df.groupBy(*UNIT_KEY).agg(
        expr(f"bool_or({split_col} = 'test') AS tested"),
        expr(f"bool_or({split_col} = 'train') AS trained"),
    )
    return unit_flags.groupBy("dataset").agg(
        expr("count(*) AS n_units"),
        expr("count_if(tested) AS n_test_units"),
        expr("count_if(tested AND trained) AS n_shared_units"),
    )


def describe_split(labelled: DataFrame, seq_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Summarise size and label distribution per fleet and split. Expects deduplicated readings with ``rul`` and ``split``."""
    unit_stats = labelled.groupBy(*UNIT_KEY, "split").agg(
        expr("count(*) AS n"),
        expr("sum(rul) AS total"),
        expr("sum(rul * rul) AS squares"),
    )
    split_stats = unit_stats.groupBy("dataset", "split").agg(
        expr("count(*) AS n_units"),
        expr("sum(n) AS n_readings"),
        expr(f"sum(greatest(n - {seq_length}, 0)) AS n_samples"),
        expr("cast(sum(total) AS decimal(19)) AS total"),
        expr("cast(sum(squares) AS decimal(19)) AS squares"),
    )
    return split_stats.selectExpr(
        "dataset",
        "split",
        "n_units",
        "n_readings",
        "n_readings / sum(n_readings) OVER (PARTITION BY dataset) AS share",
        "n_samples",
        "double(total) / n_readings AS mean_rul",
        "sqrt(n_readings * squares - total * total) / n_readings AS std_rul",
    )
