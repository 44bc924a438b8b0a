"""Data-parallel training of the recurrent network, with early stopping and checkpointing.

Each epoch processes a fleet's samples in rounds, and each round is partitioned into shards. Every shard runs
minibatch Adam (Kingma and Ba, 2015) in its own task from the same weights, and the results are averaged, weighted
by sample count (McMahan et al., 2017). Only weights and optimiser moments leave the executors.
"""

import hashlib
import io
import math
import zipfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, xxhash64

from fleetlife.models.fleets import map_concurrently
from fleetlife.models.lstm import Architecture, Network
from fleetlife.models.networks import FleetNetworks, Samples
from fleetlife.operators.selection import filter_by_fleet
from fleetlife.operators.sequences import one_side
from fleetlife.schema import SEED, SEQUENCE_LENGTH
from fleetlife.sources import files
from fleetlife.sources.workspace import Workspace, materialise

# Adam's decay rates for the first and second moments, and its epsilon for numerical stability.
BETA1, BETA2, EPSILON = 0.9, 0.999, 1e-7

# Maximum number of task results summed at one node of the tree aggregation.
FAN_IN = 32

# Spark config key for the number of parallel training tasks per fleet. Like the seed, it affects the fitted model.
SHARDS_SETTING = "spark.fleetlife.trainingShards"
SHARDS = 2

# Approximate number of validation samples scored per task.
VALIDATION_SAMPLES = 20_000

HISTORY_FIELDS = (
    "dataset string, epoch int, n_train bigint, n_validation bigint, "
    "train_loss double, validation_loss double, is_best boolean"
)


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters. Training stops early after ``patience`` epochs without a lower validation loss.

    ``shards`` tasks train in parallel, and their results are averaged after at most about ``local_steps`` batches
    each. More shards make an epoch faster but give fewer updates per epoch. No field depends on the data or the
    cluster. If ``shards`` is None, it is read from ``SHARDS_SETTING`` in the session config.
    """

    epochs: int = 100
    patience: int = 10
    batch: int = 64
    learning_rate: float = 0.001
    seed: int = SEED
    shards: int | None = None
    local_steps: int = 200


@dataclass(frozen=True)
class Progress:
    """The state needed to resume training after an epoch.

    ``state`` stacks the weights and Adam's two moments, ``losses`` has the training and validation
    loss of each completed epoch, and ``best`` holds the best epoch's weights, rescaled to predict in cycles.
    """

    state: np.ndarray
    updates: int
    losses: np.ndarray
    best: np.ndarray

    @classmethod
    def start(cls, weights: np.ndarray) -> "Progress":
        """Create the initial training state, with Adam's moments set to zero."""
        return cls(
            np.stack([weights, 0 * weights, 0 * weights]), 0, np.empty((0, 2)), weights
        )

    @property
    def epoch(self) -> int:
        """The last completed epoch (1-based)."""
        return len(self.losses)

    @property
    def best_epoch(self) -> int:
        """The earliest epoch with the lowest validation loss."""
        return int(np.argmin(self.losses[:, 1])) + 1 if self.epoch else 0

    def is_finished(self, schedule: TrainingSchedule) -> bool:
        """Return whether the epoch limit or the early stopping criterion has been reached."""
        return (
            self.epoch >= schedule.epochs
            or self.epoch - self.best_epoch >= schedule.patience
        )

    def advance(
        self,
        state: np.ndarray,
        updates: int,
        losses: tuple[float, float],
        weights: np.ndarray,
    ) -> "Progress":
        """Return the progress after another epoch, keeping ``weights`` as the best if validation loss improved."""
        improved = losses[1] < self.losses[:, 1].min(initial=np.inf)
        return Progress(
            state,
            updates,
            np.vstack([self.losses, losses]),
            weights if improved else self.best,
        )


class CheckpointStore:
    """Stores checkpoints in two alternating files, so one stays intact if a run is interrupted mid-write."""

    def __init__(self, spark: SparkSession, checkpoint_dir: str):
        self.spark = spark
        self.slots = [
            f"{checkpoint_dir}/even_epoch.npz",
            f"{checkpoint_dir}/odd_epoch.npz",
        ]

    def record(self, progress: Progress) -> None:
        """Save a checkpoint for a completed epoch."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(progress))
        files.write_bytes(self.spark, self.slots[progress.epoch % 2], buffer.getvalue())

    def latest(self) -> Progress | None:
        """Load the latest complete checkpoint, or return None if there is none."""
        checkpoints = []
        for path in self.slots:
            content = files.read_bytes(self.spark, path)
            if zipfile.is_zipfile(io.BytesIO(content)):
                saved = np.load(io.BytesIO(content))
                checkpoints.append(
                    Progress(
                        saved["state"],
                        int(saved["updates"]),
                        saved["losses"],
                        saved["best"],
                    )
                )
        return max(checkpoints, key=lambda progress: progress.epoch, default=None)


@dataclass(frozen=True)
class TrainedNetworks:
    """The best network for each fleet, and the per-epoch loss ``history`` (MSE in squared cycles)."""

    networks: FleetNetworks
    history: DataFrame


def fit_networks(
    sequences: DataFrame,
    architecture: Architecture,
    checkpoint_dir: str,
    schedule: TrainingSchedule = TrainingSchedule(),
    seq_len: int = SEQUENCE_LENGTH,
) -> TrainedNetworks:
    """Train a network for each fleet with ``train`` and ``validation`` samples in the materialised ``sequences``.

    Checkpoints are written under ``checkpoint_dir``. A later call with the same samples and settings resumes
    from the last completed epoch and gives the same result as an uninterrupted run.
    """
    spark = sequences.sparkSession
    if schedule.shards is None:
        schedule = replace(
            schedule, shards=int(spark.conf.get(SHARDS_SETTING, str(SHARDS)))
        )
    if schedule.shards < 1:
        raise ValueError(f"training needs at least one shard, not {schedule.shards}")
    fleets = (
        _summarise_samples(sequences)
        .where("n_train > 0 AND n_validation > 0")
        .collect()
    )

    def fit_fleet(fleet: Row) -> Progress:
        fleet_df = filter_by_fleet(sequences, fleet.dataset)
        rounds = _write_round_shards(
            one_side(fleet_df, "train", seq_len), fleet.n_train, schedule
        )
        n_partitions = max(
            math.ceil(fleet.n_validation / VALIDATION_SAMPLES), schedule.shards
        )
        validation = materialise(
            _Shards.deal(
                one_side(fleet_df, "validation", seq_len), n_partitions
            ).samples
        )
        trainer = _Trainer(
            architecture, schedule, seq_len, fleet.label_mean, fleet.label_spread or 1.0
        )
        fingerprint = hashlib.sha256(repr((fleet, trainer)).encode()).hexdigest()[:16]
        return _train_network(
            trainer,
            rounds,
            validation,
            CheckpointStore(spark, f"{checkpoint_dir}/{fingerprint}"),
        )

    results = list(zip(fleets, map_concurrently(spark, fit_fleet, fleets)))
    history = [
        (
            fleet.dataset,
            epoch,
            fleet.n_train,
            fleet.n_validation,
            *losses,
            epoch == progress.best_epoch,
        )
        for fleet, progress in results
        for epoch, losses in enumerate(progress.losses.tolist(), start=1)
    ]
    networks = FleetNetworks(
        architecture,
        {fleet.dataset: progress.best for fleet, progress in results},
        seq_len,
    )
    return TrainedNetworks(networks, spark.createDataFrame(history, HISTORY_FIELDS))


def _summarise_samples(sequences: DataFrame) -> DataFrame:
    """Compute per-fleet sample counts, training label mean and stddev (from exact sums), and a sample checksum."""
    labels = "filter(samples, sample -> sample.split = 'train').rul"
    sums = sequences.groupBy("dataset").agg(
        expr(f"sum(size({labels})) AS n_train"),
        expr(
            "sum(size(filter(samples, sample -> sample.split = 'validation'))) AS n_validation"
        ),
        expr(f"sum(aggregate({labels}, 0D, (total, rul) -> total + rul)) AS total"),
        expr(
            f"sum(aggregate({labels}, 0D, (total, rul) -> total + pow(rul, 2))) AS squares"
        ),
        expr("bit_xor(xxhash64(unit_id, samples, steps)) AS digest"),
    )
    return sums.selectExpr(
        "dataset",
        "n_train",
        "n_validation",
        "digest",
        "try_divide(total, n_train) AS label_mean",
        "sqrt(greatest(try_divide(squares, n_train) - pow(label_mean, 2), 0)) AS label_spread",
    )


@dataclass(frozen=True)
class _Shards:
    """Samples hash-partitioned into ``count`` shards, in a deterministic order that depends only on their keys."""

    samples: DataFrame
    count: int

    @classmethod
    def deal(cls, sequences: DataFrame, n_shards: int) -> "_Shards":
        hashed = sequences.withColumn("draw", xxhash64("unit_id", "start"))
        partitioned = hashed.repartition(n_shards, "draw").sortWithinPartitions("draw")
        return cls(
            partitioned.selectExpr(
                "samples.rul AS labels", "cast(steps AS array<float>) AS steps"
            ),
            n_shards,
        )

    def total(
        self, shard_func: Callable[[Iterator[pd.DataFrame]], np.ndarray]
    ) -> np.ndarray:
        """Apply ``shard_func`` to every shard and sum the resulting vectors with a tree aggregation."""

        def make_mapper(
            func: Callable[[Iterator[pd.DataFrame]], np.ndarray],
        ) -> Callable:
            return lambda batches: iter(
                [
                    pd.DataFrame(
                        {"total": [np.asarray(func(batches), np.float64).tobytes()]}
                    )
                ]
            )

        def sum_vectors(batches: Iterator[pd.DataFrame]) -> np.ndarray:
            return sum(
                np.frombuffer(total) for batch in batches for total in batch["total"]
            )

        totals, n_partitions = (
            self.samples.mapInPandas(make_mapper(shard_func), "total binary"),
            self.count,
        )
        while n_partitions > FAN_IN:
            n_partitions = math.ceil(n_partitions / FAN_IN)
            totals = totals.repartition(n_partitions).mapInPandas(
                make_mapper(sum_vectors), "total binary"
            )
        return sum(np.frombuffer(row.total) for row in totals.collect())


def _write_round_shards(
    sequences: DataFrame, n_samples: int, schedule: TrainingSchedule
) -> list[_Shards]:
    """Write the samples partitioned by round, so that each round scans only its own partition."""
    n_rounds = math.ceil(
        n_samples / (schedule.shards * schedule.local_steps * schedule.batch)
    )
    with_round = sequences.withColumn(
        "round", expr(f"pmod(xxhash64(start, unit_id), {n_rounds})")
    )
    stored = Workspace(sequences.sparkSession).write(
        with_round.hint("rebalance", "round"), "rounds", ["round"]
    )
    round_ids = sorted(
        round_id for (round_id,) in stored.select("round").distinct().collect()
    )
    return [
        _Shards.deal(stored.where(f"round = {round_id}"), schedule.shards)
        for round_id in round_ids
    ]


@dataclass(frozen=True)
class _Trainer:
    """Per-shard training and evaluation. Labels are standardised, and the output layer is later rescaled to cycles."""

    architecture: Architecture
    schedule: TrainingSchedule
    length: int
    label_mean: float
    label_spread: float

    def in_cycles(self, weights: np.ndarray) -> np.ndarray:
        """Return a copy of the weights with the output layer rescaled to predict in cycles."""
        rescaled = weights.copy()
        output_layer = self.architecture.layers(rescaled)[-1]
        output_layer *= self.label_spread
        output_layer[-1] += self.label_mean
        return rescaled

    def run_round(
        self, chunks: Iterator[pd.DataFrame], state: np.ndarray, updates: int
    ) -> np.ndarray:
        """Train one pass over a shard. Return the sample count, then loss, update count and state weighted by it."""
        rng = np.random.default_rng(
            [self.schedule.seed, updates, TaskContext.get().partitionId()]
        )
        weights, first_moment, second_moment = state = state.copy()
        network = Network(self.architecture, weights)
        n_samples, squared_errors = 0, 0.0
        for samples, labels in self._unpack(chunks):
            targets = ((labels - self.label_mean) / self.label_spread).astype(
                np.float32
            )
            order = rng.permutation(len(samples))
            for batch_indices in np.split(
                order, range(self.schedule.batch, len(order), self.schedule.batch)
            ):
                loss, gradient = network.gradient(
                    samples.batch(batch_indices), targets[batch_indices], rng
                )
                updates += 1
                first_moment += (1 - BETA1) * (gradient - first_moment)
                second_moment += (1 - BETA2) * (gradient * gradient - second_moment)
                step_size = (
                    self.schedule.learning_rate
                    * math.sqrt(1 - BETA2**updates)
                    / (1 - BETA1**updates)
                )
                weights -= step_size * first_moment / (np.sqrt(second_moment) + EPSILON)
                n_samples += len(batch_indices)
                squared_errors += loss * len(batch_indices) * self.label_spread**2
        return np.concatenate(
            [
                [n_samples, squared_errors, n_samples * updates],
                n_samples * state.ravel().astype(np.float64),
            ]
        )

    def squared_errors(
        self, chunks: Iterator[pd.DataFrame], weights: np.ndarray
    ) -> np.ndarray:
        """Return a shard's sample count and sum of squared errors. ``weights`` must predict in cycles."""
        errors = (
            samples.predict(self.architecture, weights) - labels
            for samples, labels in self._unpack(chunks)
        )
        return sum(
            (np.array([len(error), error @ error]) for error in errors), np.zeros(2)
        )

    def _unpack(
        self, chunks: Iterator[pd.DataFrame]
    ) -> Iterator[tuple[Samples, np.ndarray]]:
        for chunk in chunks:
            samples = Samples(
                list(chunk["steps"]), self.architecture.n_features, self.length
            )
            yield samples, np.concatenate(list(chunk["labels"]))


def _validation_loss(
    trainer: _Trainer, samples: DataFrame, weights: np.ndarray
) -> float:
    """Compute the mean squared error. Partial sums are added in sorted order to keep the result deterministic."""

    def score_partition(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame(
            [trainer.squared_errors(chunks, weights)], columns=["n", "errors"]
        )

    sse_expr = "aggregate(sort_array(collect_list(coalesce(errors, double('NaN')))), 0D, (total, part) -> total + part)"
    return (
        samples.mapInPandas(score_partition, "n double, errors double")
        .selectExpr(f"{sse_expr} / sum(n)")
        .first()[0]
    )


def _train_network(
    trainer: _Trainer,
    rounds: list[_Shards],
    validation: DataFrame,
    checkpoints: CheckpointStore,
) -> Progress:
    schedule = trainer.schedule
    initial_weights = trainer.architecture.initial_weights(
        np.random.default_rng(schedule.seed)
    )
    progress = checkpoints.latest() or Progress.start(initial_weights)
    while not progress.is_finished(schedule):
        state = progress.state
        updates = progress.updates
        n_trained = 0
        train_errors = 0.0
        for shards in rounds:
            totals = shards.total(
                partial(trainer.run_round, state=state, updates=updates)
            )
            n_samples, squared_errors, weighted_updates = totals[:3]
            state = (totals[3:] / n_samples).reshape(state.shape).astype(np.float32)
            updates = math.ceil(weighted_updates / n_samples)
            n_trained = n_trained + n_samples
            train_errors += squared_errors
        weights = trainer.in_cycles(state[0])
        losses = (
            train_errors / n_trained,
            _validation_loss(trainer, validation, weights),
        )
        progress = progress.advance(state, updates, losses, weights)
        checkpoints.record(progress)
    return progress
