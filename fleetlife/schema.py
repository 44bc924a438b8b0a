"""Column names for sensor readings and constants shared by all studies."""

from dataclasses import dataclass

UNIT_KEY = ("dataset", "unit_id")
READING_KEY = (*UNIT_KEY, "cycle")

SETTINGS = tuple(f"setting_{number}" for number in range(1, 4))
SENSORS = tuple(f"sensor_{number}" for number in range(1, 22))
CHANNELS = SETTINGS + SENSORS

# Sensors that respond to wear. The other seven are constant within an operating condition.
SELECTED_SENSORS = tuple(
    f"sensor_{number}" for number in (2, 3, 4, 7, 8, 9, 11, 12, 13, 14, 15, 17, 20, 21)
)

# Study defaults: label cap, rolling window and sequence length in flights; regimes per fleet; random seed.
RUL_CAP = 125
WINDOW_SIZE = 10
SEQUENCE_LENGTH = 30
NUM_REGIMES = 6
SEED = 42

CHANNEL_FIELDS = ", ".join(f"{channel} double" for channel in CHANNELS)
READING_FIELDS = "dataset string, unit_id bigint, cycle bigint"


@dataclass(frozen=True)
class Constants:
    """Study hyperparameters: RUL label ``cap``, rolling ``window`` size, sequence ``length`` and random ``seed``."""

    cap: int = RUL_CAP
    window: int = WINDOW_SIZE
    length: int = SEQUENCE_LENGTH
    seed: int = SEED


def add_suffixes(columns: tuple[str, ...], *suffixes: str) -> tuple[str, ...]:
    """Return ``<column>_<suffix>`` for every column and suffix, grouped by suffix."""
    return tuple(f"{column}_{suffix}" for suffix in suffixes for column in columns)
