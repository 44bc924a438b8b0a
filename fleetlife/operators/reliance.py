"""Permutation feature importance: permute one feature at a time to measure how much a model relies on it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright, struct

from fleetlife.functions.scalar import array_of, seeded_hash
from fleetlife.operators.ranking import with_running_total
from fleetlife.schema import READING_KEY, SEED


def build_permutation_variants(
    df: DataFrame, features: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Return each reading unchanged (``scrambled`` is null), plus one copy per feature with that feature permuted.

    Values are permuted within each fleet by joining two random orderings of its readings on row index.
    """

    def with_random_index(salt: int) -> DataFrame:
        ranked = df.withColumn(
            "_rank", expr(seeded_hash([*READING_KEY, str(salt)], seed))
        )
        return with_running_total(
            ranked,
            ["dataset"],
            ["_rank", *READING_KEY],
            slice_by=shiftright("_rank", 52),
        )

    donors = with_random_index(1).select(
        "dataset", "before", struct(*features).alias("_donor")
    )
    explode_expr = f"explode({array_of(['NULL', *map(repr, features)])}) AS scrambled"
    variants = (
        with_random_index(0)
        .join(donors, ["dataset", "before"])
        .selectExpr("*", explode_expr)
    )
    permuted_cols = {
        feature: expr(f"if(scrambled = '{feature}', _donor.{feature}, {feature})")
        for feature in features
    }
    return variants.withColumns(permuted_cols).select(*df.columns, "scrambled")
