"""Check that every job with a reference SQL query returns the same result as that query."""

import importlib
import importlib.util

import pytest

from fleetlife.cli import discover_jobs
from fleetlife.models.fleets import map_concurrently
from tests.helpers import assert_same_table, run_sql


def get_reference_sql(job):
    module = f"{job.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), job.__name__.upper(), None
    )


JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_case_and_sample_data(
    spark, awkward_dir, data_dir, name
):
    input_dirs = [awkward_dir, data_dir]
    results = map_concurrently(
        spark,
        lambda input_dir: JOBS_WITH_SQL[name](spark, input_dir).toArrow(),
        input_dirs,
    )
    for input_dir, result in zip(input_dirs, results):
        assert_same_table(
            result, run_sql(input_dir, get_reference_sql(JOBS_WITH_SQL[name]))
        )
