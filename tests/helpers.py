"""Test helpers for comparing results, inspecting query plans and injecting failures."""

import io
from contextlib import redirect_stdout
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(data_dir, query) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table, tolerance=1e-9):
    """Assert that columns, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        f.name
        for f in actual.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_list(f.type))
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            name,
            tolerance,
        )


def assert_matches_sql(df, data_dir, query, tolerance=1e-9):
    assert_same_table(df.toArrow(), run_sql(data_dir, query), tolerance)


def assert_metrics_match_predictions(metrics, predictions_dir, group_by, where="true"):
    """Assert that RMSE and MAE in a pandas DataFrame match those recomputed from the stored predictions."""
    expected = duckdb.sql(
        f"""
        SELECT {", ".join(group_by)}, sqrt(avg((prediction - rul) ^ 2)) AS rmse, avg(abs(prediction - rul)) AS mae
        FROM read_parquet('{predictions_dir}/*/*.parquet') WHERE {where} GROUP BY ALL"""
    )
    actual = pa.Table.from_pandas(
        metrics[[*group_by, "rmse", "mae"]], preserve_index=False
    )
    assert_same_table(actual, expected.to_arrow_table())


def rows(df, *columns):
    """Collect a small DataFrame as sorted tuples, nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def raise_on_nth_call(monkeypatch, target, method_name, n):
    """Patch a method so that its ``n``-th call (1-based) raises ``Stopped`` instead of running."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == n:
            raise Stopped
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, wrapper)


def _assert_same_values(actual, expected, name, tolerance):
    assert actual.is_null().equals(expected.is_null()), f"nulls of {name} differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"lengths of {name} differ"
        return _assert_same_values(
            actual.flatten(), expected.flatten(), name, tolerance
        )
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null(),
            expected.drop_null(),
            rtol=1e-11,
            atol=tolerance,
            err_msg=name,
        )
    else:
        assert actual.to_pylist() == expected.to_pylist(), f"values of {name} differ"
