"""Cleaning of telemetry messages from in-service engines and failure notices from workshops."""

from pyspark.sql import DataFrame

from fleetlife.functions.scalar import all_not_null, finite_or_null
from fleetlife.operators.ranking import latest
from fleetlife.schema import CHANNELS, READING_KEY, UNIT_KEY

# Version columns for deduplicating messages per reading and notices per unit. The highest version is kept.
MESSAGE_VERSION = ("received_at", "message_id")
NOTICE_VERSION = ("reported_at", "notice_id")


def current_readings(messages: DataFrame) -> DataFrame:
    """Return the latest message for each reading, replacing NaN and infinite values with null.

    A correction replaces the whole row, including with nulls. Messages with a null in the reading key are dropped.
    """
    channel_exprs = [f"{finite_or_null(channel)} AS {channel}" for channel in CHANNELS]
    latest_messages = latest(
        messages.filter(all_not_null(READING_KEY)), READING_KEY, MESSAGE_VERSION
    )
    return latest_messages.selectExpr(
        *READING_KEY, "message_id", "received_at", "flown_at", *channel_exprs
    )


def clean_notices(notices: DataFrame) -> DataFrame:
    """Return the notices with a non-null unit key and ``failed_cycle``."""
    return notices.filter(all_not_null([*UNIT_KEY, "failed_cycle"])).select(
        *UNIT_KEY, "notice_id", "reported_at", "failed_cycle"
    )
