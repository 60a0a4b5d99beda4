"""Edge transformations and message passing shared by the graph algorithms."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from threadlens.operators.groups import sum_by
from threadlens.operators.joins import lookup
from threadlens.operators.sizing import fits_broadcast
from threadlens.operators.skew import SALT, HotKeys, find_hot_keys
from threadlens.session import session_settings, get_shuffle_partitions

# Lets identical iterations reuse the same generated class from the codegen cache.
_CODEGEN_REUSE_CONF = {"spark.sql.codegen.useIdInClassName": "false"}


def to_undirected(edges: DataFrame) -> DataFrame:
    """Symmetrize the edges, summing the weights of the two directions."""
    both_directions = "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    return sum_by(edges.selectExpr(both_directions, "weight"), "src", "dst")


def with_self_loops(edges: DataFrame) -> DataFrame:
    """Return distinct unweighted edges in both directions, plus a self-loop per non-isolated node.

    A node receives its own state over its self-loop, which saves a second join in each iteration.
    """
    pairs = (
        f"struct({a} AS src, {b} AS dst)"
        for a in ("src", "dst")
        for b in ("src", "dst")
    )
    return (
        edges.filter("src <> dst")
        .selectExpr(f"inline(array({', '.join(pairs)}))")
        .distinct()
    )


@contextmanager
def messenger(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a message-passing function that joins each ``node``'s state to its outgoing edges.

    Edges too large to broadcast are partitioned and cached once, with hot keys salted, so that
    each iteration shuffles only the node states.
    """
    spark = edges.sparkSession
    can_broadcast = fits_broadcast(edges)
    hot_keys = HotKeys() if can_broadcast else find_hot_keys(edges, ["src"])
    join_keys = ["src", SALT] if hot_keys else ["src"]
    if can_broadcast:
        prepared_edges = broadcast(edges)
    else:
        salted = hot_keys.spread(edges, ["src"]) if hot_keys else edges
        prepared_edges = salted.repartition(
            get_shuffle_partitions(spark), *join_keys
        ).sortWithinPartitions(*join_keys)
        prepared_edges.persist()

    def send_messages(states: DataFrame) -> DataFrame:
        senders = states.withColumnRenamed("node", "src")
        return prepared_edges.join(
            hot_keys.replicate(senders, ["src"]) if hot_keys else senders, join_keys
        ).drop(SALT)

    try:
        with session_settings(spark, _CODEGEN_REUSE_CONF):
            yield send_messages
    finally:
        if not can_broadcast:
            prepared_edges.unpersist()


def relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with the ``label`` of the matching ``node``."""
    relabelled = edges
    for endpoint in ("src", "dst"):
        joined = lookup(
            relabelled, labels, {endpoint: "node"}, sample_from=edges, packed=True
        )
        relabelled = joined.withColumn(endpoint, col("label")).drop("label")
    return relabelled


def resolve_labels(levels: Sequence[DataFrame]) -> DataFrame:
    """Map each first-level ``node`` to its final ``label``.

    The labels of one level are the nodes of the next.
    """
    *earlier_levels, resolved = levels
    for level in reversed(earlier_levels):
        next_labels = resolved.selectExpr("node", "label AS next")
        joined = lookup(level, next_labels, {"label": "node"}, "left", packed=True)
        resolved = joined.selectExpr("node", "coalesce(next, label) AS label")
    return resolved
