"""Co-locate query documents with all their candidate sources without materialising a row per pair.

Documents with the same sources are partitioned into the same blocks, and each block's sources into batches (``lot``).
A block and one of its batches form a tile, which fits in a single task. Each source is therefore shuffled once per
block rather than once per document.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lit, pmod, struct, xxhash64

from fleetlife.llm.corpus import Scratch

# Block size scales with the corpus, within these limits, to keep the number of blocks per source roughly constant.
_BLOCKS = 12
_LEAST_BYTES = 64 << 10
_MOST_BYTES = 16 << 20

TILE = ("bucket", "block", "lot")


def assign_tiles(
    query_hashes: DataFrame,
    source_hashes: DataFrame,
    sizes: DataFrame,
    votes: int,
    bytes_per_pass: int,
    scratch: Scratch,
) -> Iterator[DataFrame]:
    """Yield tile assignments per ``doc_id``, split into passes of about ``bytes_per_pass`` bytes.

    Each assignment in ``seats`` holds the ``TILE`` key and ``asks``, which is true for a query and false for a source.
    ``query_hashes`` and ``source_hashes`` list documents by ``min_hash``, and ``sizes`` gives their ``size`` in bytes.
    A query document shares exactly one tile with each earlier source that matches at least ``votes`` of its min-hashes.
    """
    hash_stats = scratch.store(
        source_hashes.groupBy("min_hash").agg(
            expr("count(*) AS crowd"), expr("min(doc_id) AS first")
        )
    )
    query_clusters = (
        query_hashes.join(hash_stats, "min_hash")
        .filter("first < doc_id")
        .groupBy("doc_id")
        .agg(
            expr("min_by(first, struct(-crowd, first)) AS family"),
            expr("count(*) AS n"),
        )
    )
    queries = scratch.store(
        query_clusters.filter(f"n >= {votes}").join(sizes, "doc_id")
    )
    if not (n_bytes := queries.agg(F.sum("size")).first()[0]):
        return
    block_bytes = min(max(n_bytes // _BLOCKS, _LEAST_BYTES), _MOST_BYTES)
    queries = queries.selectExpr(
        "doc_id",
        "size",
        f"pmod(xxhash64(family), {math.ceil(2 * n_bytes / block_bytes)}) AS bucket",
    )
    queries = scratch.store(
        _assign_partitions(
            queries,
            _with_partition_counts(_sum_group_sizes(queries, ["bucket"]), block_bytes),
            "block",
        )
    )
    block_keys = ["bucket", "block"]

    block_hashes = scratch.store(
        query_hashes.join(queries, "doc_id")
        .groupBy(*block_keys, "min_hash")
        .agg(expr("max(doc_id) AS last"))
    )
    sources = (
        source_hashes.join(block_hashes, "min_hash")
        .filter("doc_id < last")
        .groupBy(*block_keys, "doc_id")
        .count()
    )
    sources = scratch.store(
        sources.filter(f"count >= {votes}").drop("count").join(sizes, "doc_id")
    )
    # Tile cost is at most query size times source size, so smaller blocks get larger batches and are replicated less.
    block_sizes = _sum_group_sizes(queries, block_keys).withColumnRenamed(
        "size", "fill"
    )
    batch_bytes = f"least(greatest({block_bytes * block_bytes}L div fill, {block_bytes}), {_MOST_BYTES})"
    batch_counts = scratch.store(
        _with_partition_counts(
            _sum_group_sizes(sources, block_keys).join(block_sizes, block_keys),
            batch_bytes,
        ).drop("fill")
    )
    query_assignments = queries.join(
        batch_counts.selectExpr(
            *block_keys, "explode(sequence(0, parts - 1)) AS lot", "true AS asks"
        ),
        block_keys,
    )
    assignments = scratch.store(
        query_assignments.unionByName(
            _assign_partitions(sources, batch_counts, "lot").withColumn(
                "asks", lit(False)
            )
        )
    )

    n_passes = math.ceil(
        (assignments.agg(F.sum("size")).first()[0] or 0)
        / max(bytes_per_pass, _MOST_BYTES)
    )
    for pass_id in range(n_passes):
        pass_assignments = assignments.filter(
            pmod(xxhash64(*TILE), lit(n_passes)) == pass_id
        )
        yield pass_assignments.groupBy("doc_id").agg(
            collect_list(struct(*TILE, "asks")).alias("seats")
        )


def _sum_group_sizes(docs: DataFrame, by: list[str]) -> DataFrame:
    return docs.groupBy(*by).agg(F.sum("size").alias("size"))


def _with_partition_counts(groups: DataFrame, target_bytes: int | str) -> DataFrame:
    """Replace each group's ``size`` with ``parts``, its number of partitions of up to about ``target_bytes`` each."""
    return groups.withColumn("parts", expr(f"size div {target_bytes} + 1")).drop("size")


def _assign_partitions(docs: DataFrame, groups: DataFrame, name: str) -> DataFrame:
    """Hash each document into one of its group's ``parts`` partitions and store the index in column ``name``."""
    joined = docs.join(groups, groups.drop("parts").columns)
    return joined.withColumn(name, expr("pmod(xxhash64(doc_id), parts)")).drop("parts")
