"""Tests for streaming failure recovery, late-arriving data and incremental writes."""

import os
import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetlife.cli import discover_jobs
from fleetlife.session import STATE_STORE_CONF
from fleetlife.sources import files
from fleetlife.sources.tables import read_table
from fleetlife.sources.workspace import Workspace
from fleetlife.streaming import landing, monitors, monitors_sql, tables, tables_sql
from fleetlife.streaming.changelog import BATCH_COL, BUCKETS_SETTING, ChangeLog
from fleetlife.streaming.replay import catch_up
from tests import awkward
from tests.helpers import (
    assert_matches_sql,
    assert_same_table,
    rows,
    run_sql,
    raise_on_nth_call,
)
from tests.test_against_sql import get_reference_sql


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, f"{tmp_path}/out")


@pytest.fixture
def as_table(spark, tmp_path_factory):
    def records_to_df(name, records):
        folder = tmp_path_factory.mktemp("batch")
        awkward.write_table(folder, name, records)
        return read_table(spark, str(folder), name)

    return records_to_df


def make_messages(cycles, first_id=0):
    readings = awkward.make_trajectory(random.Random(first_id), "FD001", 1, cycles)
    return [
        awkward.make_message(message_id, reading)
        for message_id, reading in enumerate(readings, first_id)
    ]


def test_changelog_handles_replayed_batches_partial_writes_and_snapshots(
    spark, workspace, tmp_path
):
    table = ChangeLog(
        workspace,
        "stock",
        "item int, amount int",
        ["item"],
        live="amount > 0",
        snapshot_every=2,
    )
    assert rows(table.read()) == []
    batches = {0: [(1, 5), (2, 5), (3, 5)], 1: [(2, 6), (3, 0)], 2: [(4, 1)]}
    for batch_id in (0, 1, 1, 2, 2):
        table.upsert(
            spark.createDataFrame(batches[batch_id], "item int, amount int"), batch_id
        )
    assert rows(table.read()) == [(1, 5), (2, 6), (4, 1)]
    assert table.history().count() == 3

    # Simulate an interrupted write of the last batch.
    (tmp_path / "out/stock/000000000002-changes/_SUCCESS").unlink()
    assert rows(table.read()) == [(1, 5), (2, 6)]


@pytest.mark.parametrize(
    ("job", "statement", "failing_write"),
    [
        (tables.stream_upsert_readings, tables_sql.STREAM_UPSERT_READINGS, 4),
        (tables.stream_rolling_features, tables_sql.STREAM_ROLLING_FEATURES, 4),
        (tables.stream_labels_on_failure, tables_sql.STREAM_LABELS_ON_FAILURE, 6),
        (monitors.stream_daily_activity, monitors_sql.STREAM_DAILY_ACTIVITY, 2),
        (monitors.stream_running_ranges, monitors_sql.STREAM_RUNNING_RANGES, 2),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_resumes_after_failure_in_second_batch(
    spark, awkward_dir, tmp_path, monkeypatch, configure, job, statement, failing_write
):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    raise_on_nth_call(monkeypatch, ChangeLog, "upsert", failing_write)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(job(spark, awkward_dir, str(tmp_path)), awkward_dir, statement)
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)


STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_resumed_job_processes_new_source_rows(
    spark, awkward_dir, tmp_path, configure, name
):
    configure(files.MARK_SUCCESS_SETTING, "false")
    input_dir = tmp_path / "data"
    incremental_tables = ("service_feed", "failure_notices", "log_lines")
    shutil.copytree(
        awkward_dir,
        input_dir,
        ignore=lambda *_: [f"{table}.parquet" for table in incremental_tables],
    )
    source_tables = {
        table: pq.read_table(f"{awkward_dir}/{table}.parquet")
        for table in incremental_tables
    }

    def write_part_files(part, remainders):
        for table, records in source_tables.items():
            (input_dir / f"{table}.parquet").mkdir(exist_ok=True)
            row_indices = [i for i in range(len(records)) if i % 3 in remainders]
            pq.write_table(
                records.take(row_indices), input_dir / f"{table}.parquet/{part}.parquet"
            )

    def run_incrementally():
        write_part_files("first", {0})
        STREAMING_JOBS[name](spark, str(input_dir), f"{tmp_path}/out")
        write_part_files("first", {0, 1})
        write_part_files("second", {2})
        return STREAMING_JOBS[name](spark, str(input_dir), f"{tmp_path}/out")

    statement = get_reference_sql(STREAMING_JOBS[name])
    expected = (
        run_sql(awkward_dir, statement)
        if statement
        else STREAMING_JOBS[name](spark, awkward_dir).toArrow()
    )
    assert_same_table(run_incrementally().toArrow(), expected, tolerance=1e-6)


def test_compaction_is_staggered_across_buckets(spark, workspace, configure):
    configure(BUCKETS_SETTING, "4")
    table = ChangeLog(
        workspace,
        "stock",
        "item long, amount int",
        ["item"],
        snapshot_every=2,
        bucket_by=["item"],
    )
    for batch_id in range(4):
        table.upsert(
            spark.range(batch_id, 20).selectExpr("id AS item", f"{batch_id} AS amount"),
            batch_id,
        )
    assert rows(table.read()) == [(item, min(item, 3)) for item in range(20)]
    assert 20 < table.history().count() < 37
    configure(BUCKETS_SETTING, "9")
    assert (
        ChangeLog(
            workspace, "stock", "item long, amount int", ["item"], bucket_by=["item"]
        ).n_buckets
        == 4
    )


@pytest.mark.parametrize(
    "kind", [tables.LiveFeatures, tables.LiveForecasts, tables.LiveLabels]
)
def test_single_unit_batch_reads_only_its_bucket(
    spark, workspace, as_table, awkward_dir, tmp_path, kind
):
    networks = (
        [read_table(spark, awkward_dir, "stored_networks")]
        if kind is tables.LiveForecasts
        else []
    )
    sink = kind(workspace, *networks)
    rng = random.Random(0)

    def apply_batch(batch_id, units):
        messages = [
            awkward.make_message(
                99 * batch_id + u, awkward.make_reading(rng, "FD001", u, batch_id + 1)
            )
            for u in units
        ]
        notices = as_table(
            "failure_notices", [awkward.make_failure_notice(batch_id, 1, "FD001", 7, 5)]
        )
        sink.apply(
            as_table("service_feed", messages).unionByName(
                notices, allowMissingColumns=True
            ),
            batch_id,
        )
        return tmp_path.glob(
            f"out/{sink.readings.name}/{batch_id:012d}-changes/*/*.parquet"
        )

    initial_files, [unit_file] = list(apply_batch(0, range(60))), apply_batch(1, [7])
    other_bucket_files = [
        path for path in initial_files if path.parent.name != unit_file.parent.name
    ]
    # Corrupt the other buckets so that the batch fails if it opens any of them.
    for path in other_bucket_files:
        path.write_text("damaged")
    apply_batch(2, [7])
    assert len(other_bucket_files) > 10 and rows(
        sink.table.history().filter(f"{BATCH_COL} = 2").select("unit_id").distinct()
    ) == [(7,)]


def test_redelivered_messages_are_deduplicated_after_restart(
    spark, awkward_dir, tmp_path
):
    messages = run_sql(awkward_dir, "FROM service_feed").to_pylist()
    awkward.write_table(
        tmp_path / "data",
        "telemetry",
        run_sql(awkward_dir, "FROM telemetry").to_pylist(),
    )
    awkward.write_table(tmp_path / "data", "service_feed", messages[::2])
    monitors.stream_out_of_range_readings(spark, f"{tmp_path}/data", f"{tmp_path}/out")
    awkward.write_table(
        tmp_path / "out/incoming/service_feed", "everything_again", messages
    )
    flagged = monitors.stream_out_of_range_readings(
        spark, f"{tmp_path}/data", f"{tmp_path}/out"
    )
    assert_matches_sql(flagged, awkward_dir, monitors_sql.STREAM_OUT_OF_RANGE_READINGS)


def test_messages_with_null_keys_are_quarantined(spark, workspace, awkward_dir):
    sink = tables.LiveReadings(workspace)
    sink.apply(read_table(spark, awkward_dir, "service_feed"), 0)
    keys = rows(sink.quarantine.read(), "dataset", "unit_id", "cycle")
    assert keys == [(None, 1, 1), ("FD001", None, 1), ("FD001", 50, None)]


def test_late_reading_updates_features_for_itself_and_next_nine_rows(
    workspace, as_table
):
    sink = tables.LiveFeatures(workspace)
    sink.apply(as_table("service_feed", make_messages(range(2, 100, 2))), 0)
    sink.apply(as_table("service_feed", make_messages([41], first_id=500)), 1)
    assert rows(sink.table.history().filter(f"{BATCH_COL} = 1"), "cycle") == [
        (cycle,) for cycle in (41, *range(42, 60, 2))
    ]


def test_amended_failure_notices_update_retract_and_restore_labels(workspace, as_table):
    sink = tables.LiveLabels(workspace)

    def apply_and_read_labels(batch_id, cycles, hours, failed_cycle):
        notices = as_table(
            "failure_notices",
            [awkward.make_failure_notice(batch_id, hours, "FD001", 1, failed_cycle)],
        )
        messages = as_table("service_feed", make_messages(cycles, 10 * batch_id))
        sink.apply(messages.unionByName(notices, allowMissingColumns=True), batch_id)
        return rows(sink.table.read(), "cycle", "rul")

    assert apply_and_read_labels(0, [1, 3], hours=5, failed_cycle=3) == [(1, 2), (3, 0)]
    assert apply_and_read_labels(1, [4], hours=6, failed_cycle=2) == [(1, 1)]
    assert apply_and_read_labels(2, [2], hours=1, failed_cycle=9) == [(1, 1), (2, 0)]
    assert apply_and_read_labels(3, [4], hours=7, failed_cycle=4) == [
        (1, 3),
        (2, 2),
        (3, 1),
        (4, 0),
    ]


def test_each_delivered_file_is_ingested_exactly_once(spark, workspace, tmp_path):
    valid_lines = [
        awkward.format_log_line(reading)
        for reading in awkward.make_trajectory(random.Random(0), "FD002", 1, [1, 1, 2])
    ]
    for delivery_id in (1, 2):
        (tmp_path / f"logs/{delivery_id}").mkdir(parents=True)
        (tmp_path / f"logs/{delivery_id}/train_FD002.txt").write_text(
            "\n".join([*valid_lines, "too short"])
        )
        (tmp_path / f"logs/{delivery_id}/notes.txt").write_text(valid_lines[0])
        # Backdate the second delivery's modification time to years before the first's.
        os.utime(
            tmp_path / f"logs/{delivery_id}/train_FD002.txt", (0, 10**9 // delivery_id)
        )
        ingested = landing.land_new_files(workspace, f"{tmp_path}/logs")
    assert rows(ingested, "dataset", "delivery_id", "cycle") == [
        ("FD002", d, c) for d in (1, 2) for c in (1, 1, 2)
    ]
    quarantine = spark.read.parquet(workspace.path("quarantine"))
    assert rows(quarantine, "delivery_id", "reason") == [(1, "short"), (2, "short")]
