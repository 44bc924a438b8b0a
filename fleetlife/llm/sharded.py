"""Parquet tables bucketed by a key, so that joins and cogroups on that key avoid a shuffle."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_SHARDS_PER_BUCKET = 4


@dataclass(frozen=True)
class ShardedTables:
    """Reader and writer for tables of large rows bucketed by ``key``. Catalog entries are dropped after use."""

    spark: SparkSession
    n_buckets: int
    key: str = "shard"

    @classmethod
    def of(cls, spark: SparkSession, n_shards: int) -> "ShardedTables":
        """Create an instance with a bucket count sized for ``n_shards``."""
        target_buckets = max(
            n_shards // _SHARDS_PER_BUCKET, 2 * spark.sparkContext.defaultParallelism
        )
        return cls(
            spark,
            min(
                target_buckets,
                int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
            ),
        )

    def write(self, df: DataFrame, path: str, **options: str) -> DataFrame:
        """Write ``df`` to a new directory with the given writer options and return the stored table."""
        table_name = _generate_temp_name()
        writer = df.write.options(
            **{
                "parquet.enable.dictionary": "false",
                "parquet.page.size.row.check.min": "1",
            }
        )
        writer.bucketBy(self.n_buckets, self.key).saveAsTable(
            table_name, "parquet", path=path, **options
        )
        return self._detach(table_name)

    def read(self, path: str, schema: str) -> DataFrame:
        """Read the columns in the DDL ``schema`` from a table saved by ``write`` with the same bucket count."""
        table_name = _generate_temp_name()
        storage_clause = (
            f"USING parquet CLUSTERED BY ({self.key}) INTO {self.n_buckets} BUCKETS"
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({schema}) {storage_clause} LOCATION {{path}}",
            path=path,
        )
        return self._detach(table_name)

    def _detach(self, table_name: str) -> DataFrame:
        table = self.spark.table(table_name)
        self.spark.sql(f"DROP TABLE {table_name}")
        return table


def _generate_temp_name() -> str:
    return f"fleetlife_{uuid.uuid4().hex}"
