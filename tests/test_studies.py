"""Tests for the end-to-end studies (log files to metrics) and the CLI."""

import math

import pytest

from fleetlife import cli
from fleetlife.models.learners import GBTLearner
from fleetlife.plans.explore_sql import FLEET_SUMMARY
from fleetlife.plans.ingest_sql import INGEST_LOG_FILES
from tests.helpers import assert_matches_sql, run_sql

SMALL_GBT = GBTLearner(depth=5, trees=4)


@pytest.fixture(scope="module")
def delivered(data_dir):
    return run_sql(data_dir, INGEST_LOG_FILES).to_pandas()


def test_cli_converts_valid_logs_to_parquet(spark, tmp_path):
    (tmp_path / "pump.log").write_text("1 2 0.5\n")
    cli.main(
        [
            "convert",
            "--input",
            f"{tmp_path}/pump.log",
            "--output",
            f"{tmp_path}/out",
            "--channels",
            "heat",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out/readings").first().asDict() == {
        "unit_id": 1,
        "cycle": 2,
        "heat": 0.5,
    }


def test_cli_lists_all_jobs_with_descriptions(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == cli.discover_jobs().keys() and all(
        descriptions.values()
    )


def test_cli_writes_job_result(spark, tiny_dir, tmp_path):
    cli.main(["job", "fleet_summary", "--data", tiny_dir, "--output", str(tmp_path)])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), tiny_dir, FLEET_SUMMARY
    )


def test_cli_rejects_unknown_job():
    with pytest.raises(SystemExit):
        cli.main(["job", "guess", "--data", "nowhere"])
