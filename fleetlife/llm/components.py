"""Connected components of a graph stored as an edge list."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from fleetlife.llm.corpus import Scratch

EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, scratch: Scratch, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` in the edge list ``(a, b)`` to its ``root``, the smallest node in its component.

    Edges are hash-partitioned and each partition is contracted locally. Large-star and small-star rounds (Kiveris
    et al., 2014) then merge components across partitions. The round count is roughly logarithmic in the longest path.
    """
    links = scratch.store(links.select("a", "b"))
    n_partitions = max(1, math.ceil(links.count() / edges_per_task))
    partitioned = links.withColumn("slice", pmod(xxhash64("a", "b"), lit(n_partitions)))
    edges = scratch.store(
        partitioned.groupBy("slice").applyInArrow(
            _contract_edges, "node long, root long"
        )
    )
    while n_partitions > 1 and not _is_star_forest(edges):
        edges = _small_star(_large_star(edges, scratch), scratch)
    return edges


def _contract_edges(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.stack([links["a"].to_numpy(), links["b"].to_numpy()]), return_inverse=True
    )
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    is_non_root = nodes != nodes[parent]
    return pa.table({"node": nodes[is_non_root], "root": nodes[parent[is_non_root]]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    return (
        endpoints.groupBy("id")
        .agg(expr("any(has_root) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def _large_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = scratch.store(
        edges.groupBy(col("node").alias("id")).agg(F.min("root").alias("lowest"))
    )
    joined = edges.join(min_neighbours, expr("root = id"), "left")
    return scratch.store(joined.selectExpr("node", "coalesce(lowest, root) AS root"))


def _small_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest among them."""
    min_neighbours = scratch.store(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    new_edges = edges.join(min_neighbours, "node").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
    return scratch.store(new_edges.distinct())
