"""Connected components of edge tables in which most components are small but one may be huge."""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, min_by, pmod, xxhash64

from threadlens.llm.arrays import mix
from threadlens.llm.tasks import map_groups, stored
from threadlens.operators.joins import lookup


def connected_components(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` of the ``src``-``dst`` edges to its minimum reachable id, ``component_id``.

    Edges are hash-partitioned, so high-degree nodes do not cause skew. Each task contracts its
    partition to stars, and centres of stars that share a node are linked for the next iteration.
    Centres are chosen by a new hash each time, so even a path graph shrinks by a constant factor.
    """
    levels = []
    links = links.select("src", "dst", least("src", "dst").alias("component_id"))
    min_id = F.min("component_id").alias("component_id")
    for seed in count():
        links = stored(links, "links")
        num_partitions = max(-(-links.count() // links_per_task), 1)
        partitioned = links.withColumn(
            "share", pmod(xxhash64("src", "dst"), lit(num_partitions))
        )
        schema = "node long, centre long, component_id long"
        stars = stored(
            map_groups(
                partitioned, ["share"], partial(_contract_to_stars, seed), schema
            ),
            "stars",
        )
        if num_partitions == 1:
            break
        leader = min_by("centre", xxhash64("centre", lit(seed))).alias("chief")
        leaders = stars.groupBy("node").agg(leader, min_id, F.count("*").alias("stars"))
        levels.append(stored(leaders, "chiefs"))
        shared_nodes = lookup(
            stars.drop("component_id"), levels[-1].filter("stars > 1"), ["node"]
        )
        links = shared_nodes.groupBy(
            col("centre").alias("src"), col("chief").alias("dst")
        ).agg(min_id)

    components = stars.drop("centre")
    for level in reversed(levels):
        leader_components = components.toDF("chief", "found")
        merged = lookup(level, leader_components, ["chief"], "left")
        components = stored(
            merged.selectExpr("node", "least(found, component_id) AS component_id"),
            "components",
        )
    return components


def find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent


def _contract_to_stars(seed: int, links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["src"].to_numpy(), links["dst"].to_numpy()])
    hashes = mix(mix(endpoints.view(np.uint64)) + np.uint64(seed))
    _, first_idx, node_idx = np.unique(hashes, return_index=True, return_inverse=True)
    nodes, (src, dst) = endpoints[first_idx], np.split(node_idx, 2)
    roots = find_roots(len(nodes), src, dst)
    min_ids = nodes.copy()
    np.minimum.at(min_ids, roots[src], links["component_id"].to_numpy())
    return pa.table(
        {"node": nodes, "centre": nodes[roots], "component_id": min_ids[roots]}
    )
