"""Community detection on a weighted undirected graph by modularity optimization.

Modularity is the fraction of edge weight within communities minus the fraction expected by chance.
Unlike plain label propagation, optimizing it keeps a hub from collapsing the whole graph into one
community.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from threadlens.functions.numbers import arg_max
from threadlens.graph.edges import to_undirected, resolve_labels, relabel
from threadlens.operators.groups import sum_by, with_group_aggregates
from threadlens.operators.joins import lookup
from threadlens.operators.sizing import shuffle_if_large
from threadlens.sources.scratch import materialize, materialize_and_measure

# Skip one in this many nodes per iteration, so that neighbours do not swap labels indefinitely.
_SKIP_ONE_IN = 5


def find_communities(edges: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Assign a community ``label`` to each ``node`` that has an edge.

    Also returns the node's ``strength`` (weighted degree) and intra-community weight, ``inside``.

    The coarsening phase repeatedly merges each community with its best neighbour and contracts the
    graph. The refinement phase then moves individual nodes to their best neighbouring community.
    Each phase stops when an iteration improves modularity by less than ``tolerance``, and an
    iteration that reduces it is discarded.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be above 0")
    graph, metrics = materialize_and_measure(
        to_undirected(edges), "ties", weight=F.sum("weight")
    )
    total_weight = float(metrics["weight"] or 1)
    labels = _merge_partners(graph, total_weight, tolerance)
    strengths = _singleton_communities(graph).select("node", "strength")
    members = materialize(shuffle_if_large(strengths).join(labels, "node"), "members")
    assignments, modularity = _find_best_communities(
        graph, _with_volumes(members), total_weight
    )
    for iteration in count():
        is_skipped = f"pmod(xxhash64(node, {iteration}), {_SKIP_ONE_IN}) = 0"
        moved = assignments.selectExpr(
            "node", "strength", f"if({is_skipped}, label, best) AS label"
        )
        new_assignments, new_modularity = _find_best_communities(
            graph, _with_volumes(moved), total_weight
        )
        gain = new_modularity - modularity
        if gain > 0:
            assignments = new_assignments
            modularity = new_modularity
        if gain < tolerance:
            break
    return assignments.select("node", "label", "strength", "inside")


def _merge_partners(
    graph: DataFrame, total_weight: float, tolerance: float
) -> DataFrame:
    assignments, modularity = _find_best_communities(
        graph, _singleton_communities(graph), total_weight
    )
    singleton_labels = assignments.select("node", "label")
    levels = []
    while True:
        # Pointer jumping: a node joins its parent's parent. Mutual pairs use the lower id as root.
        pointers = assignments.selectExpr("node", "best AS label")
        two_hop = lookup(
            pointers, pointers.toDF("node", "next"), {"label": "node"}, packed=True
        )
        rooted = two_hop.selectExpr(
            "node", "if(next = node, least(node, label), label) AS label"
        )
        labels = materialize(resolve_labels([rooted, rooted]), "community-labels")
        graph = materialize(sum_by(relabel(graph, labels), "src", "dst"), "ties")
        assignments, new_modularity = _find_best_communities(
            graph, _singleton_communities(graph), total_weight
        )
        gain = new_modularity - modularity
        modularity = new_modularity
        if gain > 0:
            levels.append(labels)
        if gain < tolerance:
            return resolve_labels(levels or [singleton_labels])


def _singleton_communities(graph: DataFrame) -> DataFrame:
    """Assign each node to its own community, with ``volume`` equal to the node's ``strength``."""
    strengths = sum_by(graph.selectExpr("src AS node", "weight AS strength"), "node")
    return strengths.selectExpr("*", "node AS label", "strength AS volume")


def _with_volumes(members: DataFrame) -> DataFrame:
    with_volume = with_group_aggregates(
        members, ["label"], {"volume": F.sum("strength")}, packed=True
    )
    return materialize(with_volume, "members")


def _find_best_communities(
    graph: DataFrame, members: DataFrame, total_weight: float
) -> tuple[DataFrame, float]:
    """Return each node's ``best`` community and the modularity of the current assignment.

    ``pull`` is the total weight of a node's edges to the other members of a candidate community.
    """
    node_communities = members.selectExpr("node", "label AS option", "volume")
    community_edges = lookup(
        graph, node_communities, {"src": "node"}, packed=True
    ).selectExpr(
        "dst AS node", "option", "volume", "weight", "if(src = dst, 0, weight) AS pull"
    )
    candidates = lookup(
        sum_by(
            community_edges.union(node_communities.selectExpr("*", "0", "0")),
            "node",
            "option",
            "volume",
        ),
        members.drop("volume"),
        ["node"],
        sample_from=graph.selectExpr("dst AS node"),
        packed=True,
    )
    strength_fraction = f"strength / {total_weight}D"
    gain = expr(
        f"pull - {strength_fraction} * (volume - if(option = label, strength, 0))"
    )
    assignments = candidates.groupBy("node", "label", "strength").agg(
        arg_max("option", by=gain).alias("best"),
        expr("sum(if(option = label, weight, 0)) AS inside"),
        expr(f"sum(if(option = label, {strength_fraction} * volume, 0)) AS expected"),
    )
    assignments, metrics = materialize_and_measure(
        assignments, "community-choices", surplus=expr("sum(inside - expected)")
    )
    return assignments, (metrics["surplus"] or 0) / total_weight
