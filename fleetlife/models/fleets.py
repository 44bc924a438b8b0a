"""Concurrent training, scoring and persistence of one MLlib model per fleet."""

import json
import math
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from fleetlife.functions.scalar import all_not_null
from fleetlife.models.ensembles import ENSEMBLE_TYPES, ensemble_predictions
from fleetlife.operators.metrics import union_by_name
from fleetlife.operators.selection import filter_by_fleet
from fleetlife.sources import files
from fleetlife.sources.workspace import materialise

MAX_CONCURRENT_FITS = 12

# Session config key for rows per training partition. MLlib samples per partition, so this affects the fitted
# model just as the seed does.
FIT_ROWS_SETTING = "spark.fleetlife.fitPartitionRows"

# By default, training data is split into a few small partitions, which grow to MAX_FIT_ROWS before more are added.
FIT_ROWS = 20_000
FEW_PARTITIONS = 4
MAX_FIT_ROWS = 500_000

# MLlib caches the rows of every running fit. Two full partitions per core keep the cores busy.
CACHED_ROWS_PER_CORE = 2 * MAX_FIT_ROWS

_RUNNING_FITS: list[int] = []
_FIT_ENDED = threading.Condition()


def map_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``func``, which runs Spark jobs, to the items in a thread pool.

    A fit is a long sequence of short jobs, so cores sit idle between them unless other fits run concurrently.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def room_for(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Block until cache capacity for ``n_rows`` can be reserved. A fit that exceeds the total capacity runs alone."""
    capacity = CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    with _FIT_ENDED:
        _FIT_ENDED.wait_for(
            lambda: not _RUNNING_FITS or sum(_RUNNING_FITS) + n_rows <= capacity
        )
        _RUNNING_FITS.append(n_rows)
    try:
        yield
    finally:
        with _FIT_ENDED:
            _RUNNING_FITS.remove(n_rows)
            _FIT_ENDED.notify_all()


def fleet_sizes(df: DataFrame) -> dict[str, int]:
    """Return the row count of each fleet, keyed and sorted by name."""
    return dict(sorted(df.groupBy("dataset").count().collect()))


def assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble the columns, in order, into the MLlib vector column ``features``. Nulls raise an error."""
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)


def num_fit_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the number of training partitions. Every tree level shuffles statistics between all of them."""
    if rows_per_partition := spark.conf.get(FIT_ROWS_SETTING, None):
        return math.ceil(n_rows / int(rows_per_partition))
    return max(
        min(math.ceil(n_rows / FIT_ROWS), FEW_PARTITIONS),
        math.ceil(n_rows / MAX_FIT_ROWS),
    )


def prepare_training_rows(
    df: DataFrame,
    n_rows: int,
    key_cols: Sequence[str],
    features: Sequence[str],
    *extra_cols: str,
) -> DataFrame:
    """Materialise ``features`` and ``extra_cols`` for iterative training, in ``num_fit_partitions`` partitions.

    Partitioning and row order depend only on the keys and the partition count, so the same rows and seed give the
    same model on any cluster.
    """
    partitioned = df.repartition(
        num_fit_partitions(df.sparkSession, n_rows), *key_cols
    ).sortWithinPartitions(*key_cols)
    return materialise(
        assemble_features(partitioned, features).select("features", *extra_cols)
    )


@dataclass(frozen=True)
class FleetModels:
    """Fitted MLlib models keyed by dataset, with their feature columns."""

    features: tuple[str, ...]
    models: dict[str, Model]

    def score(self, df: DataFrame) -> DataFrame:
        """Add an unclipped ``prediction`` column, which is null if any feature is null or the fleet has no model."""
        if self.models and all(
            isinstance(model, ENSEMBLE_TYPES) for model in self.models.values()
        ):
            return df.withColumn(
                "prediction", ensemble_predictions(self.models, self.features)
            )
        is_scorable = col("dataset").isin(list(self.models)) & expr(
            all_not_null(["dataset", *self.features])
        )
        assembled = assemble_features(df.filter(is_scorable), self.features)
        scored = [
            model.transform(filter_by_fleet(assembled, name)).drop("features")
            for name, model in self.models.items()
        ]
        return union_by_name(
            [
                df.filter(~is_scorable).withColumn("prediction", expr("double(NULL)")),
                *scored,
            ]
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the models to numbered subfolders, writing the index file last."""
        entries = enumerate(self.models.values())
        map_concurrently(
            spark,
            lambda entry: entry[1]
            .write()
            .overwrite()
            .save(f"{folder}/model_{entry[0]}"),
            entries,
        )
        index = {"features": self.features, "datasets": list(self.models)}
        files.write_bytes(spark, f"{folder}/index.json", json.dumps(index).encode())

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether a ``save`` to this folder completed."""
        return bool(files.read_bytes(spark, f"{folder}/index.json"))

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, model_class: type[Model]
    ) -> "FleetModels":
        """Load models of the given MLlib class written by ``save``."""
        index = json.loads(files.read_bytes(spark, f"{folder}/index.json"))
        models = map_concurrently(
            spark,
            lambda i: model_class.load(f"{folder}/model_{i}"),
            range(len(index["datasets"])),
        )
        return cls(tuple(index["features"]), dict(zip(index["datasets"], models)))
