"""Panel data layout: multiple units, each with a series of rows ordered by an integer time index."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from fleetlife.schema import UNIT_KEY

# Segment ID column. Its presence indicates that the rows are still partitioned by unit and segment.
HOME_SEGMENT_COL = "_home"


@dataclass(frozen=True)
class Panel:
    """Defines the unit key columns and the integer time column that orders each unit's rows.

    Rows with the same unit and time are treated as duplicates of one reading.
    """

    unit: tuple[str, ...] = UNIT_KEY
    time: str = "cycle"
    segment_width: int = 1024

    @property
    def key(self) -> tuple[str, ...]:
        """The columns that identify a reading."""
        return (*self.unit, self.time)

    @property
    def segment(self) -> Column:
        """The ID of the time segment that contains a row. Work is partitioned by unit and segment.

        The first segment spans ``segment_width`` cycles, enough for a typical trajectory. Later
        segments widen with the square root of time, up to ``segment_width`` squared. For any
        trajectory length, segments therefore stay small enough for one task and few enough to index.
        """
        time, width = self.time, self.segment_width
        return expr(
            f"bigint(signum({time}) * sqrt(abs(double({time})) / {width})) + {time} div {width * width}"
        )


FLEET = Panel()
