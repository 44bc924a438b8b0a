"""Live feed monitoring: daily activity, channel ranges, out-of-range values and linear model scoring.

Redelivered messages are deduplicated by message ID using Spark's streaming state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fleetlife.functions.scalar import (
    all_finite,
    all_not_null,
    array_of,
    finite_or_null,
    is_finite,
)
from fleetlife.models.linear import LinearModels, fit_linear
from fleetlife.operators.joins import Lookup
from fleetlife.operators.scaling import Ranges, min_max_scale_expr
from fleetlife.operators.screening import column_stats, with_nominal_regime
from fleetlife.operators.trajectories import with_rul
from fleetlife.panel import FLEET
from fleetlife.schema import CHANNELS, SELECTED_SENSORS, READING_KEY
from fleetlife.sources import files
from fleetlife.sources.tables import read_table
from fleetlife.sources.workspace import Workspace, read_parquet
from fleetlife.streaming.changelog import ChangeLog
from fleetlife.streaming.replay import (
    build_append_writer,
    catch_up,
    build_checkpointed_writer,
    replay_feed,
)

LATE_AFTER = "INTERVAL 24 HOURS"


def daily_activity(messages: DataFrame) -> DataFrame:
    """Count messages, flights, units, late messages and incomplete messages per fleet and UTC flight day.

    Streaming queries do not support distinct counts, so each message is expanded into message, flight
    and unit events for its day, which are deduplicated and then counted.
    """
    flight_day = expr("date_from_unix_date(int(floor(unix_seconds(flown_at) / 86400)))")
    valid_messages = messages.filter(
        all_not_null([*READING_KEY, "flown_at"])
    ).withColumn("flight_day", flight_day)
    group_keys = ["dataset", "flight_day"]
    events = valid_messages.selectExpr(
        *group_keys,
        f"""stack(2, 'message', message_id, 0L, received_at > flown_at + {LATE_AFTER}, NOT {all_finite(SELECTED_SENSORS)},
                     'flight', unit_id, cycle, false, false) AS (kind, id, cycle, late, incomplete)""",
    )
    # Deduplicate per segment first to avoid skew: otherwise all rows of a high-volume unit would go to one task.
    unit_segments = valid_messages.select(
        *group_keys, "unit_id", FLEET.segment.alias("segment")
    ).distinct()
    events = events.union(
        unit_segments.selectExpr(
            *group_keys,
            "'unit'",
            "unit_id",
            "0L",
            "false AS late",
            "false AS incomplete",
        )
    )
    return (
        events.distinct()
        .groupBy(*group_keys)
        .agg(
            expr("count_if(kind = 'message') AS n_messages"),
            expr("count_if(kind = 'flight') AS n_flights"),
            expr("count_if(kind = 'unit') AS n_units"),
            expr("count_if(late) AS n_late"),
            expr("count_if(incomplete) AS n_incomplete"),
        )
    )


def running_ranges(messages: DataFrame) -> DataFrame:
    """Compute finite and faulty value counts, min, max and a constant-value flag per dataset and channel."""
    finite_exprs = [f"{finite_or_null(channel)} AS {channel}" for channel in CHANNELS]
    cleaned = messages.filter("dataset IS NOT NULL").selectExpr(
        "message_id", "dataset", *finite_exprs
    )
    return column_stats(
        cleaned.dropDuplicates(["message_id"]),
        CHANNELS,
        ["dataset"],
        "channel",
        n_values="count(value)",
        n_faulty="count(*) - count(value)",
        min_value="min(value)",
        max_value="max(value)",
        flat="min(value) = max(value)",
    )


def out_of_range(messages: DataFrame, ranges: Ranges) -> DataFrame:
    """Return one row per message and sensor whose finite value is outside the range for its fleet and regime."""
    sensor_structs = array_of(
        f"struct('{c}' AS sensor, {c} AS value, {c}_min AS min_value, {c}_max AS max_value)"
        for c in ranges.columns
    )
    with_bounds = ranges.bounds.join(with_nominal_regime(messages), "inner")
    flagged = with_bounds.selectExpr(
        "message_id", *READING_KEY, "regime", f"inline({sensor_structs})"
    ).filter(f"{is_finite('value')} AND (value < min_value OR value > max_value)")
    # Deduplicate after filtering so the state store holds only the few flagged values.
    return flagged.dropDuplicates(["message_id", "sensor"]).selectExpr(
        "message_id",
        "sensor",
        *READING_KEY,
        "regime",
        "value",
        "min_value",
        "max_value",
        f"{min_max_scale_expr('value', 'min_value', 'max_value')} AS normalised",
    )


def linear_scores(messages: DataFrame, models: LinearModels) -> DataFrame:
    """Return one row per message with its ``prediction``, or a ``status`` explaining why it was not scored."""
    with_model_flag = models.fits.select("true AS has_model").join(messages)
    status_expr = f"if(has_model, if({all_finite(models.features)}, 'scored', 'incomplete'), 'no_model') AS status"
    deduplicated = with_model_flag.selectExpr(
        "message_id", *READING_KEY, status_expr, *models.features
    ).dropDuplicates(["message_id"])
    return models.score(deduplicated).selectExpr(
        "message_id",
        *READING_KEY,
        "status",
        "if(status = 'scored', prediction, NULL) AS prediction",
    )


def stream_daily_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track daily flight activity and late or incomplete message counts. Late messages update earlier days."""
    workspace = Workspace(spark, output)
    aggregates = daily_activity(replay_feed(workspace, data_dir))
    return _run_upsert_stream(
        aggregates, workspace, "daily_activity", ["dataset", "flight_day"]
    )


def stream_running_ranges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the range and fault count of each feed channel to detect stuck or failing sensors."""
    workspace = Workspace(spark, output)
    aggregates = running_ranges(replay_feed(workspace, data_dir))
    return _run_upsert_stream(
        aggregates, workspace, "running_ranges", ["dataset", "channel"]
    )


def stream_out_of_range_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag sensor values in the feed that fall outside the archive's range, where models must extrapolate."""
    workspace = Workspace(spark, output)
    archive = with_nominal_regime(read_table(spark, data_dir, "telemetry"))
    ranges = Ranges(archive, SELECTED_SENSORS, by=("dataset", "regime"))
    return _run_append_stream(
        out_of_range(replay_feed(workspace, data_dir), ranges),
        workspace,
        "out_of_range",
    )


def stream_linear_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict remaining useful life for each feed message using linear models trained on the archive.

    The first run fits and saves the models; resumed runs reuse them.
    """
    workspace = Workspace(spark, output)
    if not files.is_complete(spark, workspace.path("linear_models")):
        fitted_models = fit_linear(
            with_rul(read_table(spark, data_dir, "telemetry")), SELECTED_SENSORS
        )
        workspace.write(fitted_models.fits.table, "linear_models")
    models = LinearModels(
        SELECTED_SENSORS,
        Lookup(spark.read.parquet(workspace.path("linear_models")), ["dataset"]),
    )
    return _run_append_stream(
        linear_scores(replay_feed(workspace, data_dir), models),
        workspace,
        "linear_scores",
    )


def _run_upsert_stream(
    aggregates: DataFrame, workspace: Workspace, name: str, key: list[str]
) -> DataFrame:
    table = ChangeLog(workspace, name, aggregates.schema.toDDL(), key)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, batch_id)

    catch_up(
        workspace.spark,
        build_checkpointed_writer(aggregates, workspace, name)
        .outputMode("update")
        .foreachBatch(upsert_batch),
    )
    return table.read()


def _run_append_stream(stream: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    catch_up(workspace.spark, build_append_writer(stream, workspace, name))
    return read_parquet(workspace.spark, workspace.path(name), stream.schema)
