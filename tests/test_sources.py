"""Tests for log files, output folders and archive upserts."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType
from fleetlife.schema import READING_FIELDS
from fleetlife.session import get_shared_folder
from fleetlife.sources.archive import Archive
from fleetlife.sources.workspace import Workspace
from tests.helpers import Stopped, rows, raise_on_nth_call

SCHEMA = f"{READING_FIELDS}, x int"
UNRESERVED = "telemetry ANTI JOIN reserved_units USING (dataset, unit_id)"


def write_text(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\r\n" for line in lines))
    return str(path)


def test_workspace_overwrites_only_tables_written_by_jobs(spark, tmp_path):
    write_text(tmp_path / "metrics/notes.txt", "mine")
    for _ in range(2):
        assert (
            Workspace(spark, str(tmp_path)).write(spark.range(3), "numbers").count()
            == 3
        )
    with pytest.raises(FileExistsError, match="not written by a job"):
        Workspace(spark, str(tmp_path)).write(spark.range(3), "metrics")
    assert (tmp_path / "metrics/notes.txt").exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.fixture
def archive(spark, tmp_path):
    table = Archive(
        Workspace(spark, str(tmp_path)), "archive", StructType.fromDDL(SCHEMA)
    )
    table.create(
        spark.createDataFrame(
            [("a", 1, 1, 0), ("a", 1, 2, 0), ("a", 10**6, 1, 0), ("b", 1, 1, 0)], SCHEMA
        )
    )
    return table


@pytest.fixture
def changes(spark):
    return spark.createDataFrame([("a", 1, 2, 7), ("a", 1, 3, 7)], SCHEMA)


UPSERTED = [
    ("a", 1, 1, 0),
    ("a", 1, 2, 7),
    ("a", 1, 3, 7),
    ("a", 10**6, 1, 0),
    ("b", 1, 1, 0),
]


def test_upsert_writes_only_affected_shard_once(spark, changes, tmp_path):
    archive = Archive(
        Workspace(spark, str(tmp_path)), "archive", StructType.fromDDL(SCHEMA)
    )
    archive.create(
        spark.range(100).selectExpr(
            "'a' AS dataset", "id AS unit_id", "2L AS cycle", "0 AS x"
        ),
        10,
    )
    original_files = set(tmp_path.rglob("*.parquet"))
    archive.upsert(changes)
    changed_files = set(tmp_path.rglob("*.parquet")) ^ original_files
    assert {path.parents[2] for path in changed_files} == {
        tmp_path / "archive/dataset=a/shard=0"
    }
    assert spark.read.parquet(*map(str, changed_files)).count() == 11
    assert rows(archive.read()) == sorted(
        [("a", unit, 2, 0) for unit in range(100) if unit != 1] + rows(changes)
    )

    # Corrupt the original files so that the read fails if it opens any of them.
    for path in original_files:
        path.write_text("damaged")
    assert rows(archive.read_units(changes)) == rows(changes)


def test_failure_before_manifest_commit_leaves_archive_unchanged(
    archive, changes, monkeypatch
):
    original_rows = rows(archive.read())
    raise_on_nth_call(monkeypatch, Archive, "_publish", 1)
    with pytest.raises(Stopped):
        archive.upsert(changes)
    assert rows(archive.read()) == original_rows
    archive.upsert(changes)
    assert rows(archive.read()) == UPSERTED


def test_truncated_manifest_causes_no_data_loss(archive, changes, tmp_path):
    original_rows = rows(archive.read())
    (tmp_path / "archive/_manifests/000000000002.json").write_text('{"shard_un')
    assert rows(archive.read()) == original_rows
    archive.upsert(changes)
    archive.upsert(changes.limit(0))
    assert rows(archive.read()) == UPSERTED
