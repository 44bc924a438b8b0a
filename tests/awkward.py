"""Small synthetic test tables covering the edge cases that the input formats allow."""

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from fleetlife.schema import CHANNELS, SELECTED_SENSORS, SENSORS

START = datetime(2025, 2, 1, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_TYPES = {
    **dict.fromkeys(["dataset", "file_name", "line", "study", "model"], pa.string()),
    **dict.fromkeys([*CHANNELS, "prediction", "baseline_rmse", "value"], pa.float64()),
    **dict.fromkeys(["received_at", "flown_at", "reported_at"], _TIMESTAMP_TYPE),
    **dict.fromkeys(["max_depth", "max_iter"], pa.int32()),
    "ts": pa.timestamp("us"),
}
_NETWORK_SIZES = {
    "lstm1_input": 14 * 256,
    "lstm1_recurrent": 64 * 256,
    "lstm1_bias": 256,
    "lstm2_input": 64 * 128,
    "lstm2_recurrent": 32 * 128,
    "lstm2_bias": 128,
    "dense1_weights": 32 * 16,
    "dense1_bias": 16,
    "dense2_weights": 16,
    "dense2_bias": 1,
}


def write_table(output_dir, name, records):
    """Write dict records to ``<name>.parquet``. Lists become float64 arrays; other unknown columns default to int64."""
    fields = [
        (
            column,
            (
                pa.list_(pa.float64())
                if isinstance(value, list)
                else _TYPES.get(column, pa.int64())
            ),
        )
        for column, value in records[0].items()
    ]
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(fields)), output_dir / f"{name}.parquet"
    )


def write_tables(output_dir) -> str:
    """Write every table with its rows in random order and return the directory path."""
    draw = random.Random(7)
    factories = [telemetry, log_lines, service_feed, failure_notices, reserved_units]
    factories += [forecasts, model_runs, baselines, stored_networks, events]
    for factory in factories:
        records = factory(draw)
        draw.shuffle(records)
        write_table(output_dir, factory.__name__, records)
    return str(output_dir)


def make_reading(draw, dataset, unit_id, cycle, wear=0.0, regimes=1, **overrides):
    """Build a reading. Selected sensors depend on operating regime and wear; the others depend only on regime."""
    regime = draw.randrange(regimes)
    values = {
        "setting_1": 7 * regime + draw.gauss(0, 0.004),
        "setting_2": draw.gauss(0.1, 0.001),
        "setting_3": 96.1,
    }
    for sensor_no, sensor in enumerate(SENSORS, start=1):
        signal = (
            wear * (sensor_no % 3 - 0.5) + draw.gauss(0, 0.1)
            if sensor in SELECTED_SENSORS
            else 0
        )
        values[sensor] = 100.1 * sensor_no + 3 * regime + signal
    key = {"dataset": dataset, "unit_id": unit_id, "cycle": cycle}
    return (
        key
        | {channel: round(value, 4) for channel, value in values.items()}
        | overrides
    )


def make_trajectory(draw, dataset, unit_id, cycles, **kwargs):
    cycles = list(cycles)
    return [
        make_reading(
            draw, dataset, unit_id, c, math.exp((c - cycles[-1]) / 40), **kwargs
        )
        for c in cycles
    ]


def format_log_line(record):
    return " ".join(str(record[column]) for column in ("unit_id", "cycle", *CHANNELS))


def telemetry(draw):
    records = make_trajectory(draw, "FD001", 1, range(1, 151))
    for record in records[40:65]:
        record["sensor_7"] = None
    records[70] |= dict.fromkeys(CHANNELS)
    records[-1] |= dict.fromkeys(CHANNELS)
    records += make_trajectory(
        draw, "FD001", 2, [c for c in range(960, 1100) if c % 17]
    )
    records += make_trajectory(draw, "FD001", 3, [77])
    records += make_trajectory(draw, "FD001", -4, range(-1060, -990))
    records += make_trajectory(draw, "FD001", 5, range(1, 91))
    records += make_trajectory(draw, "FD002", 1, range(1, 81), regimes=6)
    records += make_trajectory(
        draw,
        "FD002",
        2,
        [1500 * i * i for i in range(1, 60)] + [10**12, 10**12 + 1],
        regimes=6,
    )
    records += make_trajectory(
        draw,
        "FD002",
        2**60,
        [*range(1000, 1030), *range(4090, 4099), *range(9210, 9260)],
        regimes=6,
    )
    records += make_trajectory(
        draw, "FD002", 4, range(1, 40), regimes=6, setting_1=None
    )
    records += make_trajectory(draw, "", 1, range(1, 50), sensor_2=0.1, sensor_5=None)
    records += make_trajectory(
        draw, "007", 1, range(1, 4), sensor_9=None, setting_1=None
    )
    records += make_trajectory(draw, "it's a/b=c ", 9, [5])
    return records + draw.sample(records, 60) + [records[160]] * 40


def log_lines(draw):
    valid_line = format_log_line(make_reading(draw, "FD001", 8, 1))
    fields = valid_line.split()
    # Deliberately malformed lines, each with a single defect.
    malformed = ["", " \t ", "unit cycle", " ".join(fields[:25]), "7" * 20_000]
    malformed += [separator.join(fields) for separator in (";", "\N{NO-BREAK SPACE}")]
    invalid_keys = [
        "-8",
        "8.0",
        "\N{FULLWIDTH DIGIT EIGHT}",
        "1" * 19,
        "\N{BYTE ORDER MARK}8",
    ]
    malformed += [f"{key} {' '.join(fields[1:])}" for key in invalid_keys]
    invalid_numbers = [
        "NaN",
        "1e999",
        "41,7",
        "3.5d",
        ".",
        "1e",
        "0x10",
        "Infinity",
        "9" * 400,
    ]
    invalid_numbers += ["1.5\N{NEXT LINE}", "1.5\N{LINE SEPARATOR}"]
    malformed += [f"{' '.join(fields[:25])} {number}" for number in invalid_numbers]
    suffixes = ["+.5", "5. ", "1E-999 x", "2e3"]
    edge_cases = [
        f"\t008  0{cycle}\t{' '.join(fields[2:25])} {suffix}"
        for cycle, suffix in enumerate(suffixes)
    ]
    edge_cases.append(f"8 9 {' '.join(fields[2:25])} {'9' * 200}")

    def make_lines(dataset, unit_id, cycles):
        return [
            format_log_line(record)
            for record in make_trajectory(draw, dataset, unit_id, cycles)
        ]

    deliveries = {
        (1, "train_FD001.txt"): [
            *malformed,
            valid_line,
            valid_line,
            *edge_cases,
            *make_lines("FD001", 1, range(145, 160)),
        ],
        (2, "train_FD001.txt"): [
            *make_lines("FD001", 1, range(155, 165)),
            *make_lines("FD001", 1, range(158, 162)),
        ],
        (10, "train_FD001.txt"): make_lines("FD001", 2, range(1015, 1030))
        + make_lines("FD001", 1, [160]),
        (2, "train_FD002.txt"): make_lines("FD002", 1, [3])
        + make_lines("FD002", 900_000, range(1, 45)),
        (3, "train_FD003.txt"): ["\N{BYTE ORDER MARK}" + valid_line, ""],
        (1, "train_FD005.txt"): [valid_line],
        (1, "train_FD001.txt.bak"): [valid_line],
        (1, "old/train_FD001.txt"): [valid_line],
        (2, "my_train_FD001.txt"): [valid_line],
    }
    return [
        {
            "delivery_id": delivery_id,
            "file_name": file_name,
            "line_no": line_no,
            "line": line,
        }
        for (delivery_id, file_name), lines in deliveries.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def make_message(message_id, record, offset_hours=0.0, delay_hours=1.0):
    received_at = START + timedelta(hours=offset_hours)
    flown_at = (
        None if delay_hours is None else received_at - timedelta(hours=delay_hours)
    )
    return {
        "message_id": message_id,
        "received_at": received_at,
        "flown_at": flown_at,
    } | record


def service_feed(draw):
    records = make_trajectory(draw, "FD001", 50, range(1, 70))
    for record in records[45:60]:
        record["sensor_3"] = draw.choice([None, math.nan, math.inf])
    records += make_trajectory(draw, "FD001", 51, [900 * i for i in range(45)])
    records += make_trajectory(draw, "FD001", 52, range(1, 6), sensor_4=-math.inf)
    records += make_trajectory(draw, "FD002", 50, range(1000, 1050), regimes=7)
    records += make_trajectory(draw, "FD003", 50, range(1, 40))
    records += [
        make_reading(draw, "FD001", 50, cycle)
        for cycle in draw.choices(range(1, 45), k=20)
    ]
    edge_case_keys = [
        (None, 1, 1),
        ("FD001", None, 1),
        ("FD001", 50, None),
        ("", 1, 1),
        ("fd002", 50, 1),
    ]
    records += [make_reading(draw, *key) for key in edge_case_keys]
    records += [
        make_reading(draw, "FD001", 53, 1, setting_1=math.nan),
        make_reading(draw, "FD002", 50, 1050, sensor_9=1e6),
    ]
    ids = draw.sample(range(10_000), len(records))
    delays = [1, 24, 24.001, 400, -3, None]
    messages = [
        make_message(i, record, 12 * draw.randrange(20), draw.choice(delays))
        for i, record in zip(ids, records)
    ]
    return messages + draw.sample(messages, 30)


def failure_notices(draw):
    notices = [
        (1, 5, "FD001", 50, 69),
        (2, 9, "FD001", 50, 60),
        (2, 9, "FD001", 50, 60),
        (3, 20, "FD001", 50, None),
    ]
    notices += [(5, 1, "FD002", 50, 1010), (6, 1, "FD002", 50, 1300)]
    notices += [(7, 2, "FD004", 1, 5), (8, 2, None, 51, 5), (9, 3, "", 1, 1)]
    return [make_failure_notice(*notice) for notice in notices]


def make_failure_notice(notice_id, offset_hours, dataset, unit_id, failed_cycle):
    return {
        "notice_id": notice_id,
        "reported_at": START + timedelta(hours=offset_hours),
        "dataset": dataset,
        "unit_id": unit_id,
        "failed_cycle": failed_cycle,
    }


def reserved_units(draw):
    unit_keys = [(2, "FD001"), (2, "FD001"), (1, "FD002"), (1, "")]
    unit_keys += [(1, "fd001"), (None, "FD001"), (5, None), (99, "FD002")]
    return [{"unit_id": unit_id, "dataset": dataset} for unit_id, dataset in unit_keys]


def model_runs(draw):
    runs = [(1, "FD001", "grid", "boosted", 125), (2, "FD001", "grid", "boosted", 125)]
    runs += [
        (3, "FD001", "Grid", "lstm", 125),
        (4, "FD001", None, "linear", None),
        (5, "FD001", None, "lstm", None),
    ]
    runs += [(6, "FD002", "grid", "lstm", 110), (7, "FD002", "grid", "lstm", 110)]
    runs += [(8, "", "grid", "forest", 0), (9, "FD009", "grid", "lstm", 125)]
    return [
        dict(
            zip(("run_id", "dataset", "study", "model", "rul_cap"), run),
            max_depth=run[0],
            max_iter=None,
        )
        for run in runs
    ]


def forecasts(draw):
    unit_cycles = (
        [(1, cycle) for cycle in range(1, 190, 2)]
        + [(2, cycle) for cycle in range(900, 1100, 3)]
        + [(77, 1)]
    )
    run_ids = [1, 3, 4, 5, 8, 9, 99]
    rows = [
        (run_id, *key, draw.uniform(-5, 150))
        for run_id in run_ids
        for key in draw.sample(unit_cycles, 120)
    ]
    rows += [(2, *rest) for run_id, *rest in rows if run_id == 1]
    rows += [(6, 2, 1500 * i * i, draw.uniform(0, 120)) for i in range(1, 40)]
    invalid_predictions = [None, math.nan, math.inf, -math.inf]
    rows += [
        (run_id, 1, 2 * i, value)
        for run_id in (1, 7)
        for i, value in enumerate(invalid_predictions)
    ]
    return [
        dict(zip(("run_id", "unit_id", "cycle", "prediction"), row))
        for row in rows + draw.sample(rows, 50)
    ]


def baselines(draw):
    return [
        {"dataset": d, "baseline_rmse": rmse}
        for d, rmse in [("FD000", None), ("FD001", 19.5), ("FD004", 27.0)]
    ]


def stored_networks(draw):
    scaling = {
        "feature_offset": [100.1 * int(sensor[7:]) for sensor in SELECTED_SENSORS],
        "feature_span": [9.0] * 14,
    }
    return [
        {"dataset": dataset}
        | scaling
        | {
            name: [draw.gauss(0, 0.2) for _ in range(n)]
            for name, n in _NETWORK_SIZES.items()
        }
        for dataset in ("FD001", "FD002", "FD004")
    ]


def events(draw):
    values = [1.5, 2.5, 2.5, 40.0, None, math.nan, math.inf]
    return [
        {
            "event_id": draw.randrange(30),
            "ts": draw.choice([None, *(datetime(2024, 1, day) for day in range(1, 9))]),
            "user_id": draw.choice([1, 1, 1, 1, 1, 1, 2, 3, None]),
            "value": draw.choice(values) if draw.random() < 0.5 else draw.random(),
        }
        for _ in range(2500)
    ]
