"""Tests for the recurrent network: numerical correctness, distributed training and scoring with stored weights."""

import math
import random

import numpy as np
import pytest

from fleetlife.models import training
from fleetlife.models.training import CheckpointStore, Progress, TrainingSchedule
from fleetlife.schema import UNIT_KEY
from fleetlife.sources.tables import read_table
from fleetlife.streaming.tables import LiveForecasts, stream_sequence_scores
from fleetlife.streaming.tables_sql import STREAM_ROLLING_FEATURES
from tests.helpers import rows, run_sql

SHORT_SCHEDULE = TrainingSchedule(epochs=2)


def reference_forward_pass(network, means):
    """Compute a stored network's output for one sequence of unscaled rolling means, one time step at a time."""

    def sigmoid(x):
        return 1 / (1 + np.exp(-np.clip(x, -500, 500)))

    def apply_weights(x, name):
        return x @ np.reshape(network[name], (len(x), -1))

    sequence = (np.array(list(means)) - network["feature_offset"]) / network[
        "feature_span"
    ]
    for layer, size in (("lstm1", 64), ("lstm2", 32)):
        h, c, outputs = np.zeros(size), np.zeros(size), []
        for x in sequence:
            gates = (
                apply_weights(x, f"{layer}_input")
                + apply_weights(h, f"{layer}_recurrent")
                + network[f"{layer}_bias"]
            )
            i, f, g, o = np.split(gates, 4)
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            h = sigmoid(o) * np.tanh(c)
            outputs.append(h)
        sequence = outputs
    hidden = np.maximum(
        apply_weights(sequence[-1], "dense1_weights") + network["dense1_bias"], 0
    )
    return (apply_weights(hidden, "dense2_weights") + network["dense2_bias"]).item()


def stored_networks(data_dir):
    return (
        run_sql(data_dir, "FROM stored_networks")
        .to_pandas()
        .set_index("dataset")
        .to_dict("index")
    )


def simulate_training_progress(losses, schedule):
    progress = Progress.start(np.zeros(1))
    for epoch, loss in enumerate(losses, start=1):
        if not progress.is_finished(schedule):
            progress = progress.advance(
                progress.state, epoch, (0.0, loss), np.array([epoch])
            )
    return progress


def test_early_stopping_keeps_first_epoch_with_lowest_loss():
    progress = simulate_training_progress([5, 4, 4, 6, 3], TrainingSchedule(patience=2))
    assert (progress.epoch, progress.best_epoch, list(progress.best)) == (4, 2, [2])
    assert (
        simulate_training_progress([5, 4, 3, 2, 1], TrainingSchedule(epochs=3)).epoch
        == 3
    )


def test_truncated_checkpoint_falls_back_to_previous_epoch(spark, tmp_path):
    checkpoints = CheckpointStore(spark, str(tmp_path))
    assert checkpoints.latest() is None
    checkpoints.record(simulate_training_progress([5], TrainingSchedule()))
    checkpoint_bytes = (tmp_path / "odd_epoch.npz").read_bytes()
    (tmp_path / "even_epoch.npz").write_bytes(
        checkpoint_bytes[: len(checkpoint_bytes) // 2]
    )
    assert checkpoints.latest().epoch == 1


@pytest.mark.parametrize(
    ("folder", "recent"), [("awkward_dir", 35), ("data_dir", LiveForecasts.RECENT)]
)
def test_streaming_scores_match_reference_forward_pass(
    spark, request, monkeypatch, folder, recent
):
    data_dir = request.getfixturevalue(folder)
    monkeypatch.setattr(LiveForecasts, "RECENT", recent)
    networks, expected = stored_networks(data_dir), []
    readings = run_sql(
        data_dir, f"FROM ({STREAM_ROLLING_FEATURES}) ORDER BY cycle"
    ).to_pandas()
    for (dataset, unit_id), unit_readings in readings.groupby(list(UNIT_KEY)):
        window = unit_readings[
            [not np.isnan(means).any() for means in unit_readings.means]
        ].tail(30)
        output = (
            reference_forward_pass(networks[dataset], window.means)
            if len(window) == 30 and dataset in networks
            else None
        )
        expected.append(
            (
                dataset,
                unit_id,
                max(window.cycle, default=None),
                len(window),
                pytest.approx(output, abs=1e-3),
            )
        )
    assert rows(stream_sequence_scores(spark, data_dir)) == expected
