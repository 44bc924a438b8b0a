"""Expressions over the values of one row."""

from collections.abc import Iterable

from fleetlife.schema import SEED


def is_finite(column: str) -> str:
    """True for a number; false for null, NaN and the infinities."""
    return f"coalesce(abs({column}) < double('inf'), false)"


def finite_or_null(column: str) -> str:
    """The value, with NaN and the infinities turned into null."""
    return f"if({is_finite(column)}, {column}, NULL)"


def all_not_null(columns: Iterable[str]) -> str:
    """True when none of the columns is null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def all_finite(columns: Iterable[str]) -> str:
    """True when every column holds a finite number."""
    return "(" + " AND ".join(map(is_finite, columns)) + ")"


def array_of(expressions: Iterable[str]) -> str:
    """An array of the expressions, in their order."""
    return f"array({', '.join(expressions)})"


def capped(value: str, cap: int | str | None) -> str:
    """The value, at most ``cap``. A null value stays null, and a missing cap changes nothing."""
    return value if cap is None else f"if({value} > {cap}, {cap}, {value})"


def nominal_regime(setting: str = "setting_1") -> str:
    """The operating condition of a flight: the whole number nearest to its first setting."""
    return f"floor({finite_or_null(setting)} + 0.5D)"


def seeded_hash(columns: Iterable[str], seed: int = SEED) -> str:
    """A pseudo-random 64-bit number that depends on the seed and the columns' values alone."""
    return f"xxhash64(bigint({seed}), {', '.join(columns)})"


def random_fraction(columns: Iterable[str], seed: int = SEED) -> str:
    """``random_rank`` spread evenly from 0 up to 1."""
    return f"shiftrightunsigned({seeded_hash(columns, seed)}, 11) / {2.0**53}D"
