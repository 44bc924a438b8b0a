"""Shared SQL fragments for the jobs' reference queries, in DuckDB's dialect.

The reference queries define each job's expected output as simply as possible. They are not built
to scale and share no logic with the jobs. Each table is read through a view of the same name.
"""

from collections.abc import Iterable

from fleetlife.schema import CHANNELS, SELECTED_SENSORS


def format_columns(
    template: str, columns: Iterable[str] = SELECTED_SENSORS, between: str = ", "
) -> str:
    """Substitute each column name for ``{c}`` in the template and join the results with ``between``."""
    return between.join(template.format(c=column) for column in columns)


def unpivot_sql(
    source: str, id_columns: str, variable_column: str, columns: Iterable[str]
) -> str:
    """Build SQL that unpivots ``columns`` of ``source`` into ``variable_column`` and ``value``."""
    return format_columns(
        f"SELECT {id_columns}, '{{c}}' AS {variable_column}, {{c}} AS value FROM {source}",
        columns,
        " UNION ALL ",
    )


UNIT_WINDOW = "PARTITION BY dataset, unit_id ORDER BY cycle"
ROLLING_WINDOW = f"{UNIT_WINDOW} ROWS 9 PRECEDING"
LAST_CYCLE = "max(cycle) OVER (PARTITION BY dataset, unit_id)"

READINGS_CTE = "readings AS (SELECT DISTINCT *, floor(setting_1 + 0.5)::BIGINT AS regime FROM telemetry)"

LABELLED_CTE = f"""{READINGS_CTE},
labelled AS (SELECT *, {LAST_CYCLE} AS last_cycle, least({LAST_CYCLE} - cycle, 125) AS rul FROM readings)"""

SPLIT_CTE = f"""{LABELLED_CTE},
sided AS (
    SELECT *, CASE WHEN EXISTS (FROM reserved_units r WHERE r.dataset = l.dataset AND r.unit_id = l.unit_id)
                   THEN 'test' ELSE 'train' END AS split
    FROM labelled l)"""

ROLLING_MEANS = format_columns(f"avg({{c}}) OVER ({ROLLING_WINDOW}) AS {{c}}_mean")

CHECKED_LINES_CTE = r"""
split_lines AS (
    SELECT *, file_name[7:11] AS dataset, regexp_extract_all(line, '[^ \t]+') AS fields
    FROM log_lines WHERE regexp_full_match(file_name, 'train_FD00[1-4]\.txt')),
checked_lines AS (
    SELECT *, len(fields) AS n_fields, list_position([
        CASE WHEN i <= 2 THEN regexp_full_match(fields[i], '[0-9]{1,18}')
             ELSE regexp_full_match(fields[i], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND coalesce(isfinite(try_cast(fields[i] AS DOUBLE)), false) END
        FOR i IN range(1, 27)], false) AS bad_field
    FROM split_lines)"""

_TYPED_CHANNELS = ", ".join(
    f"try_cast(fields[{i}] AS DOUBLE) AS {c}" for i, c in enumerate(CHANNELS, start=3)
)

VALID_LINES_CTE = f"""{CHECKED_LINES_CTE},
good_lines AS (
    SELECT dataset, try_cast(fields[1] AS BIGINT) AS unit_id, try_cast(fields[2] AS BIGINT) AS cycle, delivery_id,
           {_TYPED_CHANNELS}, line
    FROM checked_lines WHERE n_fields >= 26 AND bad_field IS NULL)"""

DELIVERED_CTE = f"""{VALID_LINES_CTE},
delivered AS (
    SELECT * EXCLUDE (line) FROM good_lines
    QUALIFY row_number() OVER (PARTITION BY dataset, unit_id, cycle ORDER BY delivery_id DESC, line DESC) = 1)"""
