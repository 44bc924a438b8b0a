"""A streaming upsert sink backed by plain Parquet."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from fleetlife.operators.ranking import latest
from fleetlife.sources import files
from fleetlife.sources.workspace import Workspace

BATCH_COL = "_batch"
SNAPSHOT_INTERVAL = 50

# Session config key for a new table's bucket count. Existing tables keep the count they were created with.
BUCKETS_SETTING = "spark.fleetlife.streamBuckets"
BUCKETS = 16


class ChangeLog:
    """A keyed merge-on-read table, stored as one folder of changed rows per micro-batch.

    A batch of the live feed updates units across the table, so rewriting their partitions would
    rewrite nearly everything. Instead, an upsert writes only the changed rows. A folder is visible only
    once complete, and a retried batch overwrites its folder, so a failure neither loses nor duplicates rows.

    For each key, the row with the highest ``version`` is current, unless it fails the ``live`` predicate.
    Rows are hash-bucketed by the key columns in ``bucket_by``, so reading a few units avoids a full scan.
    Buckets are compacted into snapshots on a staggered schedule, each once every ``snapshot_every``
    batches. A bucket's older files are not read after that and may be expired.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema_ddl: str,
        key: Sequence[str],
        version: Sequence[str] = (BATCH_COL,),
        live: str = "true",
        snapshot_every: int = SNAPSHOT_INTERVAL,
        bucket_by: Sequence[str] = (),
    ):
        self.workspace = workspace
        self.name = name
        self.snapshot_every = snapshot_every
        self.key = key
        self.version = version
        self.live = live
        self.bucket_by = bucket_by
        self.schema = StructType.fromDDL(f"{schema_ddl}, {BATCH_COL} bigint")
        self.n_buckets = self._stored_bucket_count() if bucket_by else 1

    def upsert(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's changes, snapshot any buckets that are due, and return the written changes."""
        written = self._write(
            changes.withColumn(BATCH_COL, lit(batch_id).cast("bigint")),
            f"{batch_id:012d}-changes",
        )
        snapshot = f"{batch_id:012d}-snapshot"
        if (due_buckets := self._due(batch_id)) and not files.is_complete(
            self.workspace.spark, self._path(snapshot)
        ):
            self._write(self.resolve(self._history(due_buckets)), snapshot)
        return written

    def history(self, keys: DataFrame | None = None) -> DataFrame:
        """Return all stored row versions, optionally pruned to the buckets that contain ``keys``.

        Filter the result to the keys of interest before calling ``resolve``, which shuffles it.
        """
        if keys is None:
            return self._history(range(self.n_buckets))
        return self._history(
            bucket for (bucket,) in keys.select(self._bucket).distinct().collect()
        )

    def resolve(self, versions: DataFrame) -> DataFrame:
        """Return the current rows from a subset of ``history``, which must include every version of its keys."""
        return latest(versions, self.key, self.version).filter(self.live)

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self.resolve(self.history()).drop(BATCH_COL)

    @property
    def _bucket(self) -> Column:
        return pmod(xxhash64(lit(0), *self.bucket_by), lit(self.n_buckets))

    def _path(self, subfolder: str) -> str:
        return self.workspace.path(f"{self.name}/{subfolder}")

    def _stored_bucket_count(self) -> int:
        spark = self.workspace.spark
        path = self.workspace.claim(f"{self.name}/_buckets")
        if not files.read_bytes(spark, path):
            files.write_bytes(
                spark, path, spark.conf.get(BUCKETS_SETTING, str(BUCKETS)).encode()
            )
        return int(files.read_bytes(spark, path))

    def _due(self, batch_id: int) -> range:
        """Return the buckets due for a snapshot after this batch."""
        completed_intervals, offset = divmod(batch_id + 1, self.snapshot_every)
        return range(
            offset, self.n_buckets if completed_intervals else 0, self.snapshot_every
        )

    def _write(self, df: DataFrame, subfolder: str) -> DataFrame:
        bucketed = df.select(*self.schema.names, self._bucket.alias("bucket"))
        return self.workspace.write(
            bucketed, f"{self.name}/{subfolder}", ["bucket"]
        ).drop("bucket")

    def _history(self, buckets: Iterable[int]) -> DataFrame:
        spark, pending_buckets, paths = self.workspace.spark, set(buckets), []
        for subfolder in sorted(
            files.list_folder(spark, self.workspace.path(self.name)), reverse=True
        ):
            batch_id, _, kind = subfolder.partition("-")
            if (
                pending_buckets
                and kind
                and files.is_complete(spark, self._path(subfolder))
            ):
                entries = set(files.list_folder(spark, self._path(subfolder)))
                paths += [
                    self._path(f"{subfolder}/{name}")
                    for name in entries & {f"bucket={n}" for n in pending_buckets}
                ]
                if kind == "snapshot":
                    pending_buckets -= set(self._due(int(batch_id)))
        return spark.read.schema(self.schema).parquet(
            *sorted(paths), recursiveFileLookup=True
        )
