"""Weighted PageRank with a guaranteed per-node error bound."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from threadlens.graph.edges import messenger
from threadlens.operators.groups import with_group_aggregates
from threadlens.sources.scratch import materialize, materialize_and_measure

_CHECKPOINT_INTERVAL = 8


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each ``node``'s ``rank``, normalized to mean 1, with relative error ``tolerance``.

    Redistributing the rank of dangling nodes scales all ranks equally, so it is left to the final
    normalization. Every node starts at 1, and ``fresh`` is its rank delta from the last iteration.
    The remaining error, relative to a node's exact rank, is bounded by ``max(fresh)`` and also by
    ``max(fresh / rank)`` times the number of terms summed so far. The second bound does not grow
    with the size of the hubs.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    with_out_weight = with_group_aggregates(
        edges, ["src"], {"outgoing": F.sum("weight")}
    )
    share = (damping * col("weight") / col("outgoing")).alias("share")
    transitions = materialize(
        with_out_weight.select("src", "dst", share), "rank-shares"
    )

    state = nodes.selectExpr("node", "1D AS rank", "1D AS fresh")
    base_ranks = nodes.selectExpr("node", "1D AS rank", "0D AS fresh")
    aggregates = [F.sum("rank").alias("rank"), F.sum("fresh").alias("fresh")]
    with messenger(transitions) as send_messages:
        for iterations in count(_CHECKPOINT_INTERVAL, _CHECKPOINT_INTERVAL):
            for _ in range(_CHECKPOINT_INTERVAL):
                contributions = send_messages(state).selectExpr(
                    "dst", "share * rank", "share * fresh"
                )
                state = base_ranks.union(contributions).groupBy("node").agg(*aggregates)
            error = expr(f"least(max(fresh), {iterations + 1} * max(fresh / rank))")
            state, metrics = materialize_and_measure(
                state, "ranks", error=error, mean=avg("rank")
            )
            if (metrics["error"] or 0) <= tolerance / (1 + tolerance):
                break
    return state.select("node", (col("rank") / (metrics["mean"] or 1)).alias("rank"))
