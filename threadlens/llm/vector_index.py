"""Inverted file (IVF) index of vectors, rotated once and stored in column-major order.

Each vector is stored as its norm and a float32 unit vector. Inverted lists are packed into bundles
of roughly equal size: large lists are sharded across bundles and small lists share one. A stored
row holds one list's vectors within one bundle. Each vector dimension gets its own lists and
rotation matrix.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, greatest, hypot, pmod, xxhash64

from threadlens.llm.arrays import to_list_array, run_offsets, runs
from threadlens.llm.dimension_scan import Vectors
from threadlens.llm.tasks import Batches, map_groups, map_partitions, stored
from threadlens.llm.vectors import to_matrix, deduplicate_vectors, normalize_rows

_SAMPLES_PER_LIST = 8
_KMEANS_ITERATIONS = 10
_ROW_BATCH_SIZE = 1024
# Keeps the spread of a list of identical vectors larger than the float32 rounding error.
_MIN_SPREAD = 1e-3

# Maps each vector dimension to its first list id and the centroids of all its lists.
_Centroids = dict[int, tuple[int, np.ndarray]]


@dataclass(frozen=True)
class InvertedLists:
    """List centroids, plus sizes, statistics and bundle assignments indexed by list id.

    ``along`` is the mean projection of a list's vectors onto its centroid, and ``spread`` bounds
    their distance from that projected point.
    """

    centres: _Centroids
    sizes: np.ndarray
    along: np.ndarray
    spread: np.ndarray
    first_bundle: np.ndarray
    shards: np.ndarray

    def outlook(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidate list ids, and each query's mean score and upper margin in each list."""
        first_list_id, centroids = self.centres.get(queries.shape[1], (0, queries[:0]))
        non_empty = np.flatnonzero(
            self.sizes[first_list_id : first_list_id + len(centroids)]
        )
        list_ids = first_list_id + non_empty
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        return (
            list_ids,
            queries @ centroids[non_empty].T * self.along[list_ids],
            norms * self.spread[list_ids],
        )


@dataclass(frozen=True)
class VectorIndex:
    """The valid input vectors with their list assignments, and the lists' rotated ``blocks``."""

    rows: DataFrame
    blocks: DataFrame
    lists: InvertedLists


def build_index(
    embeddings: DataFrame, sample_size: int = 32_768, bundle_rows: int = 4096
) -> VectorIndex:
    """Index the ``embedding`` of every ``vec_id``, using up to sqrt(n) lists for n vectors.

    Centroids are fitted by spherical k-means on at most ``sample_size`` vectors, with eight samples
    required per list. Vectors that are null or zero, contain a null or non-finite component, or
    have no id are skipped. For duplicate ids, the greatest vector is kept.
    """
    vectors = stored(
        deduplicate_vectors(embeddings).filter("vector IS NOT NULL"), "vectors"
    )
    sample = vectors.orderBy(xxhash64("vec_id")).limit(sample_size).toArrow()
    samples_by_dim = {
        matrix.shape[1]: matrix
        for _, matrix in batch_by_dimension([sample], sample_size)
    }
    centroids, total_lists = {}, 0
    for dim, count in sorted(vectors.groupBy(F.size("vector")).count().collect()):
        unit_vectors = normalize_rows(samples_by_dim.get(dim, np.ones((1, dim))))
        lists = max(min(math.isqrt(count), len(unit_vectors) // _SAMPLES_PER_LIST), 1)
        centroids[dim], total_lists = (
            total_lists,
            _fit_spherical_kmeans(unit_vectors, lists),
        ), total_lists + lists

    schema = f"{vectors.schema.toDDL()}, list long, along double, across double"
    rows = stored(
        map_partitions(vectors, partial(_place, centroids), schema), "listed-vectors"
    )
    lists = _compute_list_stats(rows, centroids, total_lists, bundle_rows)
    first_bundle, shards = (
        _lookup_by_list(values) for values in (lists.first_bundle, lists.shards)
    )
    bundle = (
        (first_bundle + pmod(F.hash("vec_id"), shards)).cast("long").alias("bundle")
    )
    schema = (
        "bundle long, list long, ids array<long>, norms array<double>, columns binary"
    )
    blocks = map_groups(
        rows.select("vec_id", "vector", "list", bundle),
        ["bundle"],
        _pack_blocks,
        schema,
    )
    return VectorIndex(rows, stored(blocks, "vector-index"), lists)


def normalize_and_rotate(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row norms and the unit vectors after the random rotation for their dimension."""
    unit_vectors = normalize_rows(matrix)
    return (matrix * unit_vectors).sum(axis=1), (
        unit_vectors @ _random_rotation_matrix(matrix.shape[1])
    ).astype(np.float32)


def read_blocks(rows: pa.Table) -> Iterator[tuple[int, Vectors]]:
    """Yield each block's list id and vectors, exposing the column data as a zero-copy view."""
    rows = rows.sort_by("list")
    for list_id, ids, norms, columns in zip(
        *rows.select(["list", "ids", "norms", "columns"])
    ):
        rotated = np.frombuffer(columns.as_buffer(), np.float32).reshape(-1, len(ids)).T
        yield list_id.as_py(), Vectors(
            ids.values.to_numpy(), norms.values.to_numpy(), rotated
        )


def batch_by_dimension(
    batches: Iterable[pa.RecordBatch | pa.Table], rows: int = _ROW_BATCH_SIZE
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of up to ``rows`` rows of equal ``vector`` dimension, each with its matrix."""
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for dim in np.unique(dims):
            dim_batch = batch.filter(dims == dim)
            for start in range(0, len(dim_batch), rows):
                chunk = dim_batch.slice(start, rows)
                yield chunk, to_matrix(chunk["vector"])


@lru_cache(maxsize=4)
def _random_rotation_matrix(length: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(0).normal(size=(length, length)))[0]


def _fit_spherical_kmeans(unit_vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = unit_vectors[:num_clusters].copy()
    chunks = np.array_split(unit_vectors, -(-len(unit_vectors) // _ROW_BATCH_SIZE))
    for _ in range(_KMEANS_ITERATIONS):
        nearest = np.concatenate(
            [(chunk @ centroids.T).argmax(axis=1) for chunk in chunks]
        )
        sums = np.column_stack(
            [np.bincount(nearest, column, num_clusters) for column in unit_vectors.T]
        )
        has_members = sums.any(axis=1)
        centroids[has_members] = normalize_rows(sums[has_members])
    return centroids


def _place(centres: _Centroids, batches: Batches) -> Batches:
    for batch, matrix in batch_by_dimension(batches):
        first_list_id, dim_centroids = centres[matrix.shape[1]]
        nearest = (normalize_rows(matrix) @ dim_centroids.T).argmax(axis=1)
        projections = (matrix * dim_centroids[nearest]).sum(axis=1)
        residual_norms = np.linalg.norm(
            matrix - projections[:, None] * dim_centroids[nearest], axis=1
        )
        columns = [*batch.columns, first_list_id + nearest, projections, residual_norms]
        yield pa.record_batch(columns, [*batch.column_names, "list", "along", "across"])


def _compute_list_stats(
    rows: DataFrame, centres: _Centroids, total_lists: int, bundle_rows: int
) -> InvertedLists:
    mean_projection = avg("along")
    max_deviation = greatest(
        F.max("along") - mean_projection, mean_projection - F.min("along")
    )
    spread = hypot(
        F.max("across"), max_deviation + _MIN_SPREAD * F.abs(mean_projection)
    )
    stats = np.zeros((total_lists, 3))
    for list_id, *list_stats in (
        rows.groupBy("list").agg(F.count("*"), mean_projection, spread).collect()
    ):
        stats[list_id] = list_stats
    sizes = stats[:, 0].astype(np.int64)
    shards = np.maximum(-(-sizes // bundle_rows), 1)
    first_bundle = np.zeros(total_lists, np.int64)
    first_list_ids = {first_id for first_id, _ in centres.values()}
    num_bundles = 0
    current_size = 0
    for list_id, size in enumerate(sizes.tolist()):
        if list_id in first_list_ids or current_size + size > bundle_rows:
            num_bundles = num_bundles + shards[list_id]
            current_size = 0
        first_bundle[list_id], current_size = (
            num_bundles - shards[list_id],
            current_size + size,
        )
    return InvertedLists(centres, sizes, stats[:, 1], stats[:, 2], first_bundle, shards)


def _lookup_by_list(values: np.ndarray) -> Column:
    return expr(f"array({', '.join(map(str, values)) or 1})[int(list)]")


def _pack_blocks(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("list", "ascending"), ("vec_id", "ascending")])
    list_ids, (norms, rotated) = rows["list"].to_numpy(), normalize_and_rotate(
        to_matrix(rows["vector"])
    )
    offsets = run_offsets(list_ids)
    return pa.table(
        {
            "bundle": rows["bundle"].take(offsets[:-1]),
            "list": list_ids[offsets[:-1]],
            "ids": to_list_array(rows["vec_id"].to_numpy(), offsets),
            "norms": to_list_array(norms, offsets),
            "columns": [
                rotated[start:end].T.tobytes() for start, end in runs(list_ids)
            ],
        }
    )
