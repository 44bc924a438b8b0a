"""Corpus preparation for cross-document operations, and scratch storage for their intermediate tables."""

import math
import os
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fleetlife.llm.packets import ShardRouter
from fleetlife.llm.sharded import ShardedTables
from fleetlife.sources import files
from fleetlife.sources.workspace import Workspace

# Session config keys: target bytes of text per shard, and maximum number of packets per block.
SHARD_BYTES_SETTING = "spark.fleetlife.llm.shardBytes"
FAN_OUT_SETTING = "spark.fleetlife.llm.fanOut"
SHARD_BYTES = 5 << 20

_EAGER_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Corpus:
    """Documents with one row per ``doc_id``, and the total size of their ``text`` in bytes."""

    docs: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Drop rows with a null id, compute the text size, and deduplicate by ``doc_id``, keeping the maximum text."""
        docs = docs.filter("doc_id IS NOT NULL")
        size_expr = "coalesce(sum(coalesce(octet_length(text), 0) + 1), 0)"
        n_rows, n_ids, n_bytes = docs.selectExpr(
            "count(*)", "count(DISTINCT doc_id)", size_expr
        ).first()
        if n_ids < n_rows:
            docs = (
                docs.groupBy("doc_id")
                .agg(expr("max_by(struct(*), struct(text)) AS row"))
                .select("row.*")
            )
        return cls(docs, n_bytes)

    @property
    def texts(self) -> DataFrame:
        """The ``doc_id`` and ``text`` columns only."""
        return select_id_and_text(self.docs)

    def shards(self, rows_per_word: float = 1.0) -> ShardRouter:
        """Return a router with enough shards for each to fit in one task, given the expected ``rows_per_word``."""
        spark = self.docs.sparkSession
        n_shards = math.ceil(
            self.n_bytes
            * rows_per_word
            / int(spark.conf.get(SHARD_BYTES_SETTING, str(SHARD_BYTES)))
        )
        fan_out = int(spark.conf.get(FAN_OUT_SETTING, str(ShardRouter.fan_out)))
        return ShardRouter(
            max(n_shards, spark.sparkContext.defaultParallelism), fan_out
        )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` as a long and ``text`` as a string, to avoid name collisions with operator columns."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for narrow per-document or per-piece metadata that is joined to texts or ids.

    The metadata grows with the corpus, so it is never broadcast. Hashing per partition avoids sorting the large side.
    """
    return df.hint("shuffle_hash")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the local path in ``$TOKENIZER_DIR``."""
    return (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


class Scratch:
    """Context manager for a temporary directory on shared storage, deleted on exit.

    Each job step materialises its result here, where it survives executor loss. The step's shuffle files
    are then no longer needed, so eager shuffle cleanup is enabled inside the ``with`` block.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = Workspace(spark).folder
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        self._cleanup_before = self.spark.conf.get(_EAGER_SHUFFLE_CLEANUP)
        self.spark.conf.set(_EAGER_SHUFFLE_CLEANUP, "true")
        return self

    def __exit__(self, *error) -> None:
        self.spark.conf.set(_EAGER_SHUFFLE_CLEANUP, self._cleanup_before)
        fs, scratch_path = files.get_fs_and_path(self.spark, self.folder)
        fs.delete(scratch_path, True)

    def new_path(self) -> str:
        """Return an unused path in the scratch directory."""
        return f"{self.folder}/step_{next(self._numbers)}"

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as Parquet and read it back, so Spark knows its size and can split skewed join keys."""
        path = self.new_path()
        df.write.parquet(path, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(path)

    def store_by_document(self, df: DataFrame) -> DataFrame:
        """Materialise rows already partitioned by ``doc_id`` in buckets, so later joins on that key avoid a shuffle."""
        n_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return ShardedTables(self.spark, n_buckets, "doc_id").write(
            df, self.new_path(), compression="zstd"
        )
