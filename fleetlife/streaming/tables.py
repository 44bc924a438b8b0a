"""Streaming tables for in-service engines, updated incrementally as messages and corrections arrive."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import dense_rank, desc, expr
from pyspark.sql.streaming import DataStreamWriter

from fleetlife.functions.life import (
    deltas,
    position,
    reading_count,
    rolling_mean,
    rolling_std,
)
from fleetlife.functions.scalar import all_not_null, array_of, capped
from fleetlife.models.lstm import Architecture
from fleetlife.models.networks import FleetNetworks, network_inputs
from fleetlife.operators import feed
from fleetlife.operators.feed import MESSAGE_VERSION, NOTICE_VERSION
from fleetlife.operators.joins import Lookup, filter_to_units
from fleetlife.operators.metrics import union_by_name
from fleetlife.operators.ranking import top_rows
from fleetlife.operators.recipes import SMOOTHED_FEATURES
from fleetlife.operators.trajectories import with_lifecycle_columns
from fleetlife.schema import (
    CHANNEL_FIELDS,
    SELECTED_SENSORS,
    READING_KEY,
    READING_FIELDS,
    RUL_CAP,
    SEQUENCE_LENGTH,
    UNIT_KEY,
    WINDOW_SIZE,
)
from fleetlife.sources.tables import SCHEMAS, read_table
from fleetlife.sources.workspace import Workspace, materialise
from fleetlife.streaming.changelog import BATCH_COL, ChangeLog
from fleetlife.streaming.replay import (
    catch_up,
    build_checkpointed_writer,
    replay_feed,
    replay_table,
)


class LiveTable(ABC):
    """Base class for a persisted ``table`` updated by micro-batches. Applying a batch is idempotent."""

    table: ChangeLog

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the table."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build a ``foreachBatch`` writer over the union of the streams, so their offsets are committed together."""
        return build_checkpointed_writer(
            union_by_name(streams), self.table.workspace, self.table.name
        ).foreachBatch(self.apply)

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data currently available in the streams and return the updated table."""
        catch_up(self.table.workspace.spark, self.writer(*streams))
        return self.table.read()


class LiveReadings(LiveTable):
    """Maintains the latest version of each reading in ``table``; messages with a null key go to ``quarantine``."""

    def __init__(self, workspace: Workspace):
        self.table = _open_readings_changelog(workspace, "live_readings", bucket_by=())
        self.quarantine = ChangeLog(
            workspace, "feed_quarantine", SCHEMAS["service_feed"], ["message_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.upsert(
            batch_df.filter(f"NOT {all_not_null(READING_KEY)}"), batch_id
        )
        self.table.upsert(feed.current_readings(batch_df), batch_id)


class LiveFeatures(LiveTable):
    """Maintains rolling means, standard deviations and deltas for each reading in ``table``.

    Each batch recomputes only the rows whose window contains a new or corrected reading.
    """

    def __init__(self, workspace: Workspace):
        self.readings = _open_readings_changelog(workspace, "feature_readings")
        schema = f"{READING_FIELDS}, means array<double>, stds array<double>, deltas array<double>"
        self.table = ChangeLog(workspace, "rolling_features", schema, READING_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        upserted = self.readings.upsert(feed.current_readings(batch_df), batch_id)
        start_cycles = Lookup(
            upserted.groupBy(*UNIT_KEY).agg(F.min("cycle").alias("since")), UNIT_KEY
        )
        history = start_cycles.join(self.readings.history(start_cycles.table), "inner")
        lookback = _keep_latest_cycles(history.filter("cycle < since"), WINDOW_SIZE - 1)
        readings = self.readings.resolve(
            history.filter("cycle >= since").union(lookback)
        )
        flagged = materialise(
            readings.selectExpr(
                *READING_KEY, *SELECTED_SENSORS, f"int({BATCH_COL} = {batch_id}) AS new"
            )
        )

        window_features = [
            rolling_mean([*SELECTED_SENSORS, "new"]),
            rolling_std(SELECTED_SENSORS),
            deltas(SELECTED_SENSORS),
        ]
        features = with_lifecycle_columns(flagged, *window_features)
        updates = features.filter("new_mean > 0").selectExpr(
            *READING_KEY,
            f"{array_of(SMOOTHED_FEATURES)} AS means",
            f"{array_of(f'coalesce({sensor}_std, 0D)' for sensor in SELECTED_SENSORS)} AS stds",
            f"{array_of(f'coalesce({sensor}_delta, 0D)' for sensor in SELECTED_SENSORS)} AS deltas",
        )
        self.table.upsert(updates, batch_id)


class LiveForecasts(LiveTable):
    """Maintains each unit's RUL in ``table``, predicted by its fleet's network from its last 30 usable readings."""

    # This lookback almost always contains enough usable readings. Other units fall back to their full history.
    RECENT = 80

    def __init__(self, workspace: Workspace, stored_networks: DataFrame):
        self.readings = _open_readings_changelog(workspace, "forecast_readings")
        schema = "dataset string, unit_id bigint, last_cycle bigint, n_steps int, prediction double"
        self.table = ChangeLog(workspace, "live_forecasts", schema, UNIT_KEY)
        self._stored = stored_networks
        self._networks = FleetNetworks.from_table(
            stored_networks, Architecture(len(SMOOTHED_FEATURES))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        upserted = self.readings.upsert(feed.current_readings(batch_df), batch_id)
        history = self.readings.history(upserted)
        sequences = materialise(
            self._last_steps(
                _keep_latest_cycles(filter_to_units(history, upserted), self.RECENT)
            )
        )
        lookback_sufficient = f"n_readings < {self.RECENT} OR (n_steps = {SEQUENCE_LENGTH} AND first_position >= {WINDOW_SIZE})"
        incomplete = sequences.filter(f"NOT ({lookback_sufficient})")
        if not incomplete.isEmpty():
            sequences = sequences.filter(lookback_sufficient).union(
                self._last_steps(filter_to_units(history, incomplete))
            )
        self.table.upsert(
            sequences.withColumn("prediction", self._networks.outputs()[0]), batch_id
        )

    def _last_steps(self, versions: DataFrame) -> DataFrame:
        """Build each unit's input sequence from its latest usable readings; ``steps`` is null if there are too few."""
        readings = materialise(
            self.readings.resolve(versions).select(*READING_KEY, *SELECTED_SENSORS)
        )
        smoothed = with_lifecycle_columns(
            readings, rolling_mean(SELECTED_SENSORS), position(), reading_count()
        )
        flagged = smoothed.withColumn("usable", expr(all_not_null(SMOOTHED_FEATURES)))
        latest = top_rows(
            flagged, UNIT_KEY, [desc("usable"), desc("cycle")], SEQUENCE_LENGTH
        )
        steps_expr = f"flatten(sort_array(collect_list(struct(cycle, {array_of(SMOOTHED_FEATURES)} AS step))).step)"
        return (
            network_inputs(latest, SMOOTHED_FEATURES, self._stored, "left")
            .groupBy(*UNIT_KEY)
            .agg(
                expr("max(if(usable, cycle, NULL)) AS last_cycle"),
                expr("int(count_if(usable)) AS n_steps"),
                expr(
                    f"if(count_if(usable) = {SEQUENCE_LENGTH}, {steps_expr}, NULL) AS steps"
                ),
                expr("min(position) AS first_position"),
                expr("max(n_readings) AS n_readings"),
            )
        )


class LiveLabels(LiveTable):
    """Maintains RUL-labelled training readings in ``table`` for units reported as failed.

    Consumes a message stream and a failure notice stream. A notice relabels all of its unit's
    readings and retracts those after the reported failure cycle.
    """

    def __init__(self, workspace: Workspace):
        self.readings = _open_readings_changelog(workspace, "label_readings")
        self.notices = ChangeLog(
            workspace, "notices", SCHEMAS["failure_notices"], UNIT_KEY, NOTICE_VERSION
        )
        schema = f"{READING_FIELDS}, message_id bigint, notice_id bigint, rul bigint, {CHANNEL_FIELDS}"
        self.table = ChangeLog(
            workspace, "labelled_readings", schema, READING_KEY, live="rul >= 0"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        upserted_readings = self.readings.upsert(
            feed.current_readings(batch_df), batch_id
        )
        upserted_notices = self.notices.upsert(feed.clean_notices(batch_df), batch_id)
        affected_units = (
            union_by_name([upserted_readings, upserted_notices])
            .groupBy(*UNIT_KEY)
            .agg(expr("min(cycle) AS since"), expr("count(notice_id) > 0 AS reported"))
        )
        failures = Lookup(
            affected_units.join(
                self.notices.read().drop("reported_at"), list(UNIT_KEY)
            ),
            UNIT_KEY,
        )
        versions = failures.join(self.readings.history(failures.table), "inner")
        to_label = self.readings.resolve(versions.filter("reported OR cycle >= since"))
        self.table.upsert(
            to_label.withColumn("rul", expr(capped("failed_cycle - cycle", RUL_CAP))),
            batch_id,
        )


def stream_upsert_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest version of each reading, regardless of the arrival order of duplicates and corrections."""
    workspace = Workspace(spark, output)
    return LiveReadings(workspace).catch_up(replay_feed(workspace, data_dir))


def stream_rolling_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute rolling features over the feed, recomputing windows affected by late or corrected readings."""
    workspace = Workspace(spark, output)
    return LiveFeatures(workspace).catch_up(replay_feed(workspace, data_dir))


def stream_sequence_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest forecast for each engine in the feed, using its fleet's stored network."""
    workspace = Workspace(spark, output)
    forecasts = LiveForecasts(workspace, read_table(spark, data_dir, "stored_networks"))
    return forecasts.catch_up(replay_feed(workspace, data_dir))


def stream_labels_on_failure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return RUL labels for the feed's readings of failed engines, with their source message and notice IDs."""
    workspace = Workspace(spark, output)
    notices = replay_table(workspace, data_dir, "failure_notices")
    labelled = LiveLabels(workspace).catch_up(replay_feed(workspace, data_dir), notices)
    return labelled.select(*READING_KEY, "message_id", "notice_id", "rul")


def _open_readings_changelog(
    workspace: Workspace, name: str, bucket_by: tuple[str, ...] = UNIT_KEY
) -> ChangeLog:
    schema = f"{READING_FIELDS}, message_id bigint, received_at timestamp, flown_at timestamp, {CHANNEL_FIELDS}"
    return ChangeLog(
        workspace, name, schema, READING_KEY, MESSAGE_VERSION, bucket_by=bucket_by
    )


def _keep_latest_cycles(versions: DataFrame, n: int) -> DataFrame:
    """Keep all versions of each unit's latest ``n`` cycles. Each task prunes its rows before the shuffle."""
    recency_rank = dense_rank().over(
        Window.partitionBy(*UNIT_KEY).orderBy(desc("cycle"))
    )
    return (
        versions.withColumn("_recency", recency_rank)
        .filter(f"_recency <= {n}")
        .drop("_recency")
    )
