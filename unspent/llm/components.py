"""Distributed connected components for graphs too large for a single machine.

Each iteration has two steps, based on Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014): each task contracts its partition of the edges into stars, then pointer jumping
replaces each edge's parent with its grandparent. Neither step adds edges. Each iteration is
materialized, so losing an executor costs at most that iteration.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, pmod, xxhash64

from unspent.llm.frames import salted_join
from unspent.sources.scratch import materialize

EDGES_SCHEMA = "node long, parent long"
EDGES_PER_TASK = 1_000_000


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return a minimal `EDGES_SCHEMA` table linking each node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes != nodes[root]
    return pa.table({"node": nodes[is_child], "parent": nodes[root[is_child]]})


def contract(links: pa.Table) -> pa.Table:
    """Contract an `EDGES_SCHEMA` table into stars with `build_star_edges`."""
    return build_star_edges(links["node"].to_numpy(), links["parent"].to_numpy())


def connected_components(links: DataFrame) -> DataFrame:
    """Return each `node` with the smallest node of its component as `parent`.

    `links` holds undirected edges in `EDGES_SCHEMA`. The smallest nodes themselves get no row.
    """
    links = materialize(links)
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(links.count() / EDGES_PER_TASK))
    while True:
        # Partition by child node to avoid skew from the many edges to a large component's root.
        grouped = links.withColumn(
            "share", pmod(xxhash64("node"), num_partitions)
        ).groupBy("share")
        links = materialize(grouped.applyInArrow(contract, EDGES_SCHEMA))
        if _is_star_forest(links):
            return links
        grandparents = (
            links.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        links = salted_join(links, grandparents, ["parent"], "node", "left").select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if no node has two parents, or both a parent and a child."""
    endpoints = links.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, parents, is_parent)"
    )
    counts = endpoints.groupBy("node").agg(
        (F.sum("parents") + F.max("is_parent")).alias("ties")
    )
    return counts.where("ties > 1").isEmpty()
