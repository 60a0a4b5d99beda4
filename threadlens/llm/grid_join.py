"""Near-duplicate embedding detection using an epsilon grid order join (Böhm et al., 2001).

Unit vectors with a cosine of at least c lie within epsilon = sqrt(2 - 2c) of each other, and so do
their projections. The vectors are sorted by the epsilon-wide cells of their leading principal
coordinates, which gives any interval of the sequence a small bounding box. The sequence is
self-joined by splitting intervals and pruning the pairs whose boxes are more than epsilon apart:
with DataFrames down to block level, then within a task. Each task joins two runs of consecutive
blocks, so a block is shuffled once per run containing candidate matches, not once per block pair.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    sequence,
    shiftleft,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
)

from threadlens.llm.arrays import matrix_to_list_array, runs
from threadlens.llm.components import find_roots, connected_components
from threadlens.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    map_partitions,
    stored,
)
from threadlens.llm.vectors import (
    to_matrix,
    deduplicate_vectors,
    normalize_rows,
    most_common_dimension,
)
from threadlens.operators.joins import lookup
from threadlens.operators.ranking import number_rows

_SPLIT_BITS = 5
_LEAF_ROWS = 256
# Before computing cosines, prefilter vectors on this many times as many axes as the grid has.
_FINER_AXES = 2
# Added to epsilon so that floating-point rounding cannot drop a match.
_MARGIN = 1e-6


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    axes: int = 8,
    block_rows: int = 2048,
    max_values_per_run: int = 2**22,
) -> DataFrame:
    """Link rows with the same ``label`` and ``embedding`` similarity of at least ``min_cosine``.

    Returns one row per ``vec_id``: ``n_links``, the number of directly linked vectors;
    ``component_id``, the minimum id in its connected component; and ``kept``, true for that id.
    Cosines are computed in double precision and no link is missed. A vector is never linked if it
    is null or zero, has a null or non-finite element, or has a null label or id. Vectors of
    different dimensions are not linked. For duplicate ids, the greatest vector is used.

    ``axes`` principal coordinates form the grid. The number of ``block_rows``-sized blocks per run
    is the square root of the block count, capped by ``max_values_per_run`` vector elements.
    Exact duplicates are joined once, and tasks emit counts and a spanning forest instead of pairs.
    """
    vectors = deduplicate_vectors(embeddings, "label")
    blocking_key = expr("string(array_size(vector)) || ':' || string(label)")
    vectors = stored(
        vectors.select("vec_id", "vector", blocking_key.alias("kind")), "vectors"
    )
    valid_vectors = vectors.filter("kind IS NOT NULL")
    dedup_aggs = F.min("vec_id").alias("node"), count("*").alias("copies")
    distinct = stored(
        valid_vectors.groupBy("kind", "vector").agg(*dedup_aggs), "distinct-vectors"
    )

    epsilon = math.sqrt(max(2 - 2 * min_cosine, 0)) + _MARGIN
    basis = _principal_axes(distinct, _FINER_AXES * axes)
    points = _sort_by_grid_order(distinct, basis[:, :axes], epsilon)
    points = points.withColumn("block", expr(f"(position - 1) div {block_rows}"))
    block_pairs = _near_blocks(points, axes, epsilon)
    max_blocks_per_run = max_values_per_run // (block_rows * len(basis))
    blocks_per_run = max(
        min(math.isqrt(distinct.count() // block_rows), max_blocks_per_run), 1
    )
    run_exprs = (
        f"one div {blocks_per_run} AS one",
        f"other div {blocks_per_run} AS other",
    )
    required_blocks = block_pairs.selectExpr(
        *run_exprs, "explode(array(one, other)) AS block"
    ).distinct()
    paired_points = points.drop("coordinates").join(required_blocks, "block")
    paired_points = paired_points.withColumn("run", expr(f"block div {blocks_per_run}"))
    join_fn = partial(_join_runs, min_cosine, epsilon, basis)
    schema = "node long, root long, links long"
    partial_links = stored(
        map_groups(paired_points, ["one", "other"], join_fn, schema), "block-links"
    )

    forest = partial_links.filter("node <> root").selectExpr(
        "node AS src", "root AS dst"
    )
    link_counts = partial_links.groupBy("node").agg(F.sum("links").alias("links"))
    node_stats = distinct.join(link_counts, "node", "left").join(
        connected_components(forest), "node", "left"
    )
    linked = lookup(valid_vectors, node_stats, ["kind", "vector"]).selectExpr(
        "vec_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(component_id, node) AS component_id",
    )
    result = linked.union(
        vectors.filter("kind IS NULL").selectExpr("vec_id", "0L", "vec_id")
    )
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _sort_by_grid_order(
    vectors: DataFrame, basis: np.ndarray, epsilon: float
) -> DataFrame:
    """Add each vector's principal ``coordinates`` and its ``position`` in grid order."""
    project = partial(_project, basis)
    schema = f"{vectors.schema.toDDL()}, coordinates array<double>"
    cells = transform("coordinates", lambda coordinate: floor(coordinate / epsilon))
    return number_rows(map_batches(vectors, project, schema), ["kind", cells, "node"])


def _principal_axes(vectors: DataFrame, axes: int) -> np.ndarray:
    """Return the leading PCA axes, as columns, of all unit vectors of the most common dimension."""
    dim, _ = most_common_dimension(vectors)

    def compute_moments(batches: Batches) -> Batches:
        moments = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.column_stack(
                [normalize_rows(to_matrix(batch["vector"])), np.ones(len(batch))]
            )
            moments += augmented.T @ augmented
        if moments.any():
            yield pa.record_batch(
                {"cell": np.arange(moments.size), "moment": moments.ravel()}
            )

    same_dim_vectors = vectors.select("vector").filter(size("vector") == dim)
    sums = (
        map_partitions(same_dim_vectors, compute_moments, "cell long, moment double")
        .groupBy("cell")
        .sum("moment")
    )
    cells, values = (column.to_numpy() for column in sums.toArrow().columns)
    moments = np.bincount(cells, values, (dim + 1) ** 2).reshape(dim + 1, -1)
    moments = moments / max(moments[-1, -1], 1)
    _, eigenvectors = np.linalg.eigh(
        moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    )
    return eigenvectors[:, ::-1] @ np.eye(dim, axes)


def _project(axes: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
    dims = pc.list_value_length(batch["vector"]).to_numpy()
    coordinates = np.zeros((len(batch), axes.shape[1]))
    for dim in np.unique(dims):
        unit_vectors = normalize_rows(to_matrix(batch["vector"].filter(dims == dim)))
        coordinates[dims == dim] = _compute_coordinates(unit_vectors, axes)
    return batch.append_column("coordinates", matrix_to_list_array(coordinates))


def _compute_coordinates(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project vectors onto ``axes``, or use their leading elements if the dimensions differ."""
    dim = unit_vectors.shape[1]
    return unit_vectors @ (axes if dim == len(axes) else np.eye(dim, axes.shape[1]))


def _near_blocks(points: DataFrame, axes: int, epsilon: float) -> DataFrame:
    """Find the block pairs ``one`` <= ``other`` that may contain a link by splitting intervals."""
    box_columns = {"kind": col("kind")} | {
        str(n): col("coordinates")[n] for n in range(axes)
    }
    lower_bounds = [
        F.min(column).alias(f"low_{name}") for name, column in box_columns.items()
    ]
    upper_bounds = [
        F.max(column).alias(f"high_{name}") for name, column in box_columns.items()
    ]
    boxes = stored(points.groupBy("block").agg(*lower_bounds, *upper_bounds), "boxes")
    merged_box = struct(
        *(F.min(f"low_{name}").alias(f"low_{name}") for name in box_columns),
        *(F.max(f"high_{name}").alias(f"high_{name}") for name in box_columns),
    )
    gaps = (
        f"greatest(a.low_{n} - b.high_{n}, b.low_{n} - a.high_{n}, 0)"
        for n in range(axes)
    )
    distance = sqrt(sum(expr(gap) ** 2 for gap in gaps))
    is_candidate = expr("b.low_kind <= a.high_kind") & (distance <= epsilon)

    pairs = points.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS one", "id AS other"
    )
    for shift in reversed(
        range(0, max(boxes.count() - 1, 1).bit_length(), _SPLIT_BITS)
    ):
        intervals = boxes.groupBy(shiftright("block", shift)).agg(merged_box)
        for side, box_alias in (("one", "a"), ("other", "b")):
            first_child = shiftleft(side, _SPLIT_BITS)
            children = explode(sequence(first_child, first_child + 2**_SPLIT_BITS - 1))
            pairs = pairs.withColumn(side, children).join(
                intervals.toDF(side, box_alias), side
            )
        candidates = pairs.filter("one <= other").filter(is_candidate)
        pairs = stored(candidates.select("one", "other"), "near-intervals")
    return pairs


def _join_runs(
    min_cosine: float, epsilon: float, basis: np.ndarray, points: pa.Table
) -> pa.Table:
    """Join two runs, or self-join one, and return each linked vector's root and link count."""
    points = points.sort_by("position")
    nodes, copy_counts, run_ids = (
        points[name].to_numpy() for name in ("node", "copies", "run")
    )
    link_counts = np.zeros(len(points), np.int64)
    roots = np.arange(len(points))
    coordinates = np.zeros((len(points), basis.shape[1]))
    for start, end in runs(points["kind"].to_numpy()):
        rows = np.arange(start, end)
        unit_vectors = normalize_rows(to_matrix(points["vector"][start:end]))
        coordinates[start:end] = _compute_coordinates(unit_vectors, basis)
        join_sides = (
            rows[run_ids[rows] == run_ids[0]],
            rows[run_ids[rows] == run_ids[-1]],
        )
        for intervals in near_intervals(coordinates, *join_sides, epsilon):
            one, other = _filter_within_epsilon(coordinates, *intervals, epsilon)
            cosines = unit_vectors[one - start] @ unit_vectors[other - start].T
            is_link = (cosines >= min_cosine) & (one[:, None] < other)
            if is_link.any():
                link_counts[one] += is_link @ copy_counts[other]
                link_counts[other] += copy_counts[one] @ is_link
                left_idx, right_idx = np.nonzero(is_link)
                roots = find_roots(
                    len(roots), roots[one[left_idx]], roots[other[right_idx]]
                )[roots]
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _filter_within_epsilon(
    coordinates: np.ndarray, one: np.ndarray, other: np.ndarray, epsilon: float
) -> tuple[np.ndarray, np.ndarray]:
    """Filter each interval to the rows whose coordinates are within epsilon of a row in the other."""
    left, right = coordinates[one], coordinates[other]
    sq_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    is_near = (sq_distances <= epsilon**2) & (one[:, None] < other)
    return one[is_near.any(axis=1)], other[is_near.any(axis=0)]


def near_intervals(
    coordinates: np.ndarray, one: np.ndarray, other: np.ndarray, epsilon: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Recursively bisect two row intervals and yield leaf pairs whose boxes are within epsilon."""
    if not len(one) or not len(other) or one[0] >= other[-1]:
        return
    left, right = coordinates[one], coordinates[other]
    gaps = np.maximum(
        left.min(axis=0) - right.max(axis=0), right.min(axis=0) - left.max(axis=0)
    )
    if np.linalg.norm(np.maximum(gaps, 0)) > epsilon:
        return
    if max(len(one), len(other)) <= _LEAF_ROWS:
        yield one, other
    elif len(one) >= len(other):
        for half in np.array_split(one, 2):
            yield from near_intervals(coordinates, half, other, epsilon)
    else:
        for half in np.array_split(other, 2):
            yield from near_intervals(coordinates, one, half, epsilon)
