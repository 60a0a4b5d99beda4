"""Exact k-core decomposition of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from threadlens.graph.edges import messenger, relabel, with_self_loops
from threadlens.operators.columns import union_by_name
from threadlens.sources.scratch import materialize, materialize_and_measure

_CHECKPOINT_INTERVAL = 4


def core_numbers(edges: DataFrame) -> DataFrame:
    """Compute each non-isolated ``node``'s ``core``: the largest k such that it is in the k-core.

    Each node starts at its degree and repeatedly takes the h-index of its neighbours' values, which
    converges to the core number (Lü, Zhou, Zhang and Stanley, 2016). Once an iteration lowers no
    value below some bound, no later iteration will, so nodes at or below that bound have converged
    and are pruned from the graph.
    """
    graph = materialize(with_self_loops(edges), "links")
    state = graph.groupBy(col("src").alias("node")).agg((count("*") - 1).alias("core"))
    converged, lower_bound = [], 0
    while True:
        with messenger(graph) as send_messages:
            min_updated_core = lower_bound
            while min_updated_core == lower_bound:
                for _ in range(_CHECKPOINT_INTERVAL):
                    state = _compute_h_indexes(send_messages(state), lower_bound)
                state, metrics = materialize_and_measure(
                    state, "cores", lowest=expr("min(if(core < before, core, NULL))")
                )
                min_updated_core = metrics["lowest"]
        if min_updated_core is None:
            return union_by_name([*converged, state]).select("node", "core")
        lower_bound = min_updated_core
        converged.append(state.filter(col("core") <= lower_bound))
        state = state.filter(col("core") > lower_bound)
        graph = materialize(
            relabel(graph, state.selectExpr("node", "node AS label")), "links"
        )


def _compute_h_indexes(messages: DataFrame, lower_bound: int) -> DataFrame:
    """Return each node's updated ``core`` estimate and its previous value, ``before``.

    Messages are pre-aggregated by value, so a hub's window sorts only distinct neighbour values.
    """
    return (
        messages.groupBy("dst", "core")
        .agg(
            expr("count_if(src <> dst) AS others"), expr("bool_or(src = dst) AS is_own")
        )
        .selectExpr(
            "dst AS node",
            "least(core, sum(others) OVER (PARTITION BY dst ORDER BY core DESC)) AS backed",
            "if(is_own, core, NULL) AS own",
        )
        .groupBy("node")
        .agg(
            expr(f"greatest(max(backed), {lower_bound}) AS core"),
            expr("max(own) AS before"),
        )
    )
