"""A Parquet table of readings that supports upserts without a full rewrite."""

import json
import uuid
from contextlib import suppress

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from fleetlife.operators.joins import Lookup
from fleetlife.operators.selection import deduplicate_readings
from fleetlife.operators.trajectories import MAX_COPIES, aggregate_cycle_blocks
from fleetlife.panel import Panel
from fleetlife.schema import UNIT_KEY
from fleetlife.sources import files
from fleetlife.sources.workspace import Workspace, read_parquet

UNITS_PER_SHARD = 32
MAX_SHARDS = 4096

# Split very long trajectories into buckets of about a million cycles, so an upsert rewrites only the affected ones.
_CYCLE_BUCKET_EXPR = "pmod(shiftright(cycle, 20), 1024)"

_PARTITION_COLUMNS = ("dataset", "shard", "stretch", "version")
_SHARD_KEY_EXPR = "concat_ws('/', xxhash64(dataset), shard)"
_PARTITION_KEY_EXPR = f"concat_ws('/', {_SHARD_KEY_EXPR}, stretch)"


class Archive:
    """A table with one row per reading, partitioned by dataset, unit shard and cycle bucket (``stretch``).

    Upserts are copy-on-write: each affected partition is written once as a new version, followed by a small manifest
    listing the current version of every partition. A failure before the manifest is complete leaves the table
    unchanged. Versions not in the latest manifest are never read again and may be expired. Concurrent writers are
    not supported.
    """

    def __init__(self, workspace: Workspace, name: str, schema: StructType):
        self.workspace = workspace
        self.name = name
        self.columns = schema.names
        self._stored_schema = StructType(
            [*schema, *StructType.fromDDL("shard long, stretch long, version string")]
        )

    def exists(self) -> bool:
        """Return whether the table has a committed manifest."""
        return self._manifest() is not None

    def create(
        self,
        rows: DataFrame,
        units_per_shard: int = UNITS_PER_SHARD,
        max_shards: int = MAX_SHARDS,
        deduplicate: bool = False,
    ) -> None:
        """Create or replace the table from ``rows``, optionally deduplicating them.

        Each shard holds ``units_per_shard`` consecutive units, and a dataset's shard IDs wrap around at
        ``max_shards``. This layout is stored in the manifest.
        """
        manifest = {
            "shard_units": units_per_shard,
            "max_shards": max_shards,
            "versions": {},
        }
        partition_rows = (
            _deduplicate_by_partition if deduplicate else _rebalance_by_partition
        )
        self._commit(partition_rows(rows.select(*self.columns), manifest), manifest)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._read(self._manifest()["versions"]).select(*self.columns)

    def read_units(self, units: DataFrame) -> DataFrame:
        """Read the rows for the given ``units``, scanning only their shards."""
        unit_lookup = Lookup(units.select(*UNIT_KEY).distinct(), UNIT_KEY)
        manifest = self._manifest()
        shards = _collect_partition_keys(
            _with_shard(unit_lookup.table, manifest), _SHARD_KEY_EXPR
        )
        versions = {
            key: v
            for key, v in manifest["versions"].items()
            if key.rpartition("/")[0] in shards
        }
        return unit_lookup.join(self._read(versions), "semi").select(*self.columns)

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the rows for the given reading ``keys``, scanning only their partitions."""
        bitmap = _KeyBitmap(keys)
        return bitmap.filter(
            self._read_folders(bitmap.firsts, self._manifest()), True
        ).select(*self.columns)

    def upsert(self, changes: DataFrame) -> None:
        """Upsert rows by reading key. ``changes`` is evaluated twice, so it should be materialised."""
        changed_keys = _KeyBitmap(changes)
        manifest = self._manifest()
        unchanged = changed_keys.filter(
            self._read_folders(changed_keys.firsts, manifest).drop("version"), False
        )
        # A broadcast join preserves the scan's partitioning, so the unchanged rows need no rebalance after one.
        unchanged = (
            unchanged
            if changed_keys.masks.is_small
            else _rebalance_by_partition(unchanged, manifest)
        )
        self._commit(
            unchanged.unionByName(
                _rebalance_by_partition(changes.select(*self.columns), manifest)
            ),
            manifest,
        )

    def _manifest(self) -> dict | None:
        """Return the latest fully written manifest, or None if there is none."""
        spark = self.workspace.spark
        manifest_dir = self.workspace.path(f"{self.name}/_manifests")
        for file_name in sorted(files.list_folder(spark, manifest_dir), reverse=True):
            with suppress(json.JSONDecodeError):
                return json.loads(
                    files.read_bytes(spark, f"{manifest_dir}/{file_name}")
                )
        return None

    def _commit(self, rows: DataFrame, manifest: dict) -> None:
        version = f"v{uuid.uuid4().hex}"
        path = self.workspace.claim(self.name)
        rows.withColumn("version", lit(version)).write.parquet(
            path, "append", list(_PARTITION_COLUMNS)
        )
        written_partitions = _collect_partition_keys(
            self._all_versions().filter(col("version") == version), _PARTITION_KEY_EXPR
        )
        self._publish(
            manifest
            | {
                "versions": manifest["versions"]
                | dict.fromkeys(written_partitions, version)
            }
        )

    def _publish(self, manifest: dict) -> None:
        spark = self.workspace.spark
        manifest_dir = self.workspace.path(f"{self.name}/_manifests")
        manifest_id = (
            int(
                max(files.list_folder(spark, manifest_dir), default="0").removesuffix(
                    ".json"
                )
            )
            + 1
        )
        files.write_bytes(
            spark,
            f"{manifest_dir}/{manifest_id:012d}.json",
            json.dumps(manifest).encode(),
        )

    def _all_versions(self) -> DataFrame:
        return read_parquet(
            self.workspace.spark,
            self.workspace.path(self.name),
            self._stored_schema,
            ["dataset"],
        )

    def _read(self, versions: dict[str, str]) -> DataFrame:
        in_list = (
            ", ".join(f"'{key}/{version}'" for key, version in versions.items())
            or "NULL"
        )
        return self._all_versions().filter(
            f"concat_ws('/', {_PARTITION_KEY_EXPR}, version) IN ({in_list})"
        )

    def _read_folders(self, keys: DataFrame, manifest: dict) -> DataFrame:
        partitions = _collect_partition_keys(
            _with_shard(keys, manifest).withColumn("stretch", expr(_CYCLE_BUCKET_EXPR)),
            _PARTITION_KEY_EXPR,
        )
        return self._read(
            {
                key: version
                for key, version in manifest["versions"].items()
                if key in partitions
            }
        )


class _KeyBitmap:
    """Reading keys encoded as one bitmask per 64 cycles, which can be broadcast when one row per key is too large."""

    _BLOCK, _BIT = "shiftright(cycle, 6) AS _block", "shiftleft(1L, int(cycle & 63))"

    def __init__(self, readings: DataFrame):
        blocks = readings.groupBy(*UNIT_KEY, expr(self._BLOCK)).agg(
            expr(f"bit_or({self._BIT}) AS _mask")
        )
        self.masks = Lookup(blocks, [*UNIT_KEY, "_block"])
        self.firsts = self.masks.table.selectExpr(
            *UNIT_KEY, "shiftleft(_block, 6) AS cycle"
        )

    def filter(self, rows: DataFrame, keep_matches: bool) -> DataFrame:
        """Semi-join ``rows`` with the bitmap if ``keep_matches``, otherwise anti-join. Null keys never match."""
        masked = self.masks.join(
            rows.selectExpr("*", self._BLOCK), "left", Panel(time="_block")
        )
        return masked.filter(
            expr(f"coalesce(_mask & {self._BIT}, 0) != 0") == keep_matches
        ).select(*rows.columns)


def _with_shard(rows: DataFrame, manifest: dict) -> DataFrame:
    return rows.withColumn(
        "shard",
        expr(f"pmod(unit_id div {manifest['shard_units']}, {manifest['max_shards']})"),
    )


def _rebalance_by_partition(rows: DataFrame, manifest: dict) -> DataFrame:
    """Rebalance rows by table partition. Unlike a repartition, this splits a large partition across tasks."""
    return (
        _with_shard(rows, manifest)
        .withColumn("stretch", expr(_CYCLE_BUCKET_EXPR))
        .hint("rebalance", *_PARTITION_COLUMNS[:-1])
    )


def _deduplicate_by_partition(rows: DataFrame, manifest: dict) -> DataFrame:
    """Repartition by table partition and deduplicate in a single shuffle.

    Long trajectories are split across tasks by cycle range. An extra deduplication pass runs first only if
    duplicates would skew a task.
    """
    if (
        not aggregate_cycle_blocks(rows)
        .filter(f"n_rows - n_readings > {MAX_COPIES}")
        .isEmpty()
    ):
        rows = deduplicate_readings(rows)
    bucket_exprs = {
        "stretch": expr(_CYCLE_BUCKET_EXPR),
        "_band": expr("shiftright(cycle, 15)"),
    }
    shuffle_keys = [*_PARTITION_COLUMNS[:-1], "_band"]
    repartitioned = (
        _with_shard(rows, manifest).withColumns(bucket_exprs).repartition(*shuffle_keys)
    )
    row_number = F.row_number().over(
        Window.partitionBy(*shuffle_keys, "unit_id", "cycle").orderBy("cycle")
    )
    return (
        repartitioned.withColumn("_copy", row_number)
        .filter("_copy = 1")
        .drop("_band", "_copy")
    )


def _collect_partition_keys(rows: DataFrame, name: str) -> set[str]:
    """Collect the distinct shard or partition keys to the driver. The table layout bounds their number."""
    return {key for (key,) in rows.selectExpr(name).distinct().collect()}
