"""Connected components and shortest-path distances in an undirected graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, xxhash64

from threadlens.graph.edges import resolve_labels, messenger, relabel, with_self_loops
from threadlens.sources.scratch import (
    materialize,
    materialize_and_measure,
    new_scratch_path,
)

_CHECKPOINT_INTERVAL = 5


def label_components(edges: DataFrame) -> DataFrame:
    """Give each non-isolated ``node`` a ``label``: a representative of its connected component.

    Nodes that share the same minimum hash within a few hops are merged, and the process repeats on
    the contracted graph with a new hash seed. Even a path graph shrinks by a constant factor each
    round, so the number of rounds is logarithmic in its length.
    """
    levels = []
    graph = materialize(with_self_loops(edges), "links")
    for seed in count():
        labels = graph.filter("src = dst").selectExpr("src AS node", "src AS label")
        min_hash_label = min_by("label", xxhash64("label", lit(seed))).alias("label")
        with messenger(graph) as send_messages:
            for _ in range(_CHECKPOINT_INTERVAL):
                labels = (
                    send_messages(labels)
                    .groupBy("dst")
                    .agg(min_hash_label)
                    .withColumnRenamed("dst", "node")
                )
            levels.append(materialize(labels, "component-labels"))
        graph, metrics = materialize_and_measure(
            with_self_loops(relabel(graph, levels[-1])), "links", edges=F.count("*")
        )
        if not metrics["edges"]:
            break
    return resolve_labels(levels)


def multi_source_bfs(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Find each reachable ``node``'s nearest ``source`` and its distance in ``hops``.

    Ties are broken by the lowest source id. Each node sends messages once, in the iteration after
    it is reached. Its neighbours are at most one level back, so only the last two frontiers are
    needed to exclude visited nodes.
    """
    spark = edges.sparkSession
    graph = materialize(with_self_loops(edges).filter("src <> dst"), "links")
    output_dir = new_scratch_path(spark, "hops")
    next_frontier = sources.selectExpr("node", "node AS source")
    prev_frontier = next_frontier.limit(0)
    with messenger(graph) as send_messages:
        for hops in count():
            next_frontier.write.parquet(f"{output_dir}/hops={hops}")
            frontier = spark.read.schema(next_frontier.schema).parquet(
                f"{output_dir}/hops={hops}"
            )
            if frontier.isEmpty():
                break
            neighbours = (
                send_messages(frontier)
                .groupBy("dst")
                .agg(F.min("source"))
                .toDF("node", "source")
            )
            next_frontier, prev_frontier = (
                neighbours.join(frontier.union(prev_frontier), "node", "anti"),
                frontier,
            )
    return spark.read.parquet(output_dir).selectExpr(
        "node", "int(hops) AS hops", "source"
    )
