import logging
import math

import numpy as np
import pytest

from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    reference_component_ids,
    with_clashing_columns,
)
from tests.support import bag, collect_rows
from threadlens.llm import grid_join, queries
from threadlens.llm.dimension_scan import prune_pairs
from threadlens.llm.grid_join import find_near_duplicate_vectors, near_intervals
from threadlens.llm.neighbours import find_nearest_neighbours
from threadlens.llm.vector_index import build_index

INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]


def embeddings(spark, matrix, labels=None):
    labels = [0] * len(matrix) if labels is None else labels.tolist()
    return spark.createDataFrame(
        list(zip(range(len(matrix)), matrix.tolist(), labels)), EMBEDDINGS_SCHEMA
    )


def generate_clustered_vectors(num_rows, dimensions, centres, spread):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(centres, dimensions))[
        rng.integers(centres, size=num_rows)
    ]
    points = centroids + spread * rng.normal(size=centroids.shape)
    return points * rng.uniform(0.5, 2, (num_rows, 1))


def compute_recall(results, matrix, query_ids, k):
    scores = matrix[query_ids] @ matrix.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    nearest = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    assert sorted((row[0], row[1]) for row in results) == [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    assert sorted(results) == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in results] == pytest.approx(
        [matrix[row[0]] @ matrix[row[2]] for row in results], rel=1e-12
    )
    ground_truth = {
        (query_id, neighbour)
        for query_id, neighbours in zip(query_ids, nearest)
        for neighbour in neighbours
    }
    return len(ground_truth & {(row[0], row[2]) for row in results}) / len(ground_truth)


@pytest.mark.parametrize(("dimensions", "block_rows"), [(4, 16), (24, 600)])
def test_grid_join_matches_brute_force(spark, monkeypatch, dimensions, block_rows):
    matrix = generate_clustered_vectors(900, dimensions, centres=12, spread=0.13)
    matrix[600:] = matrix[0]
    labels = np.arange(900) % 2
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(900, dtype=bool)
    )
    component_ids = reference_component_ids(range(900), np.argwhere(adjacency).tolist())
    block_pairs = []
    original_near_blocks = grid_join._near_blocks
    monkeypatch.setattr(
        grid_join,
        "_near_blocks",
        lambda *args: block_pairs.append(original_near_blocks(*args)) or block_pairs[0],
    )

    result_df = find_near_duplicate_vectors(
        embeddings(spark, matrix, labels), block_rows=block_rows
    )

    assert bag(result_df) == bag(
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(900)
    )
    blocks_per_label = math.ceil(301 / block_rows)
    assert block_pairs[0].count() <= max(
        3, 0.7 * blocks_per_label * (blocks_per_label + 1)
    )


def test_distant_intervals_are_skipped():
    points = np.linspace(0, 10, 4096)[:, None]
    indices = np.arange(4096)
    num_comparisons = sum(
        len(a) * len(b) for a, b in near_intervals(points, indices, indices, 0.2)
    )
    assert num_comparisons < 4096**2 / 8


def test_grid_join_handles_edge_cases(spark):
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(INVALID_VECTORS)]
    rows += [(10, [1.0, 0.0], 1), (10, [1.0, 0.0], 1), (11, [1e300, 1e298], 1)]
    rows += [(12, [1e-300, 0.0], 1), (None, [1.0, 0.0], 1)]
    rows += [(13, [1.0, 0.0], None), (14, [1.0, 0.0], None), (15, [1.0, 0.0], 2)]
    rows += [(16, [1.0, 0.0, 0.0], 1), (17, [2.0, 0.0, 0.1], 1), (18, [-1.0, 0.0], 1)]
    result_df = find_near_duplicate_vectors(
        with_clashing_columns(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    )
    singletons = [
        (n, 0, n, True) for n in [*range(len(INVALID_VECTORS)), 13, 14, 15, 18, None]
    ]
    near_duplicates = [(10, 2, 10, True), (11, 2, 10, False), (12, 2, 10, False)]
    assert bag(result_df) == bag(
        [*singletons, *near_duplicates, (16, 1, 16, True), (17, 1, 16, False)]
    )


def test_recall_on_embeddings_table(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    table = (
        queries.read_corpus_table(spark, data_dir, "embeddings")
        .toArrow()
        .sort_by("vec_id")
    )
    matrix = np.array(table["embedding"].to_pylist())
    results = collect_rows(queries.embedding_neighbours(spark, data_dir))
    assert compute_recall(results, matrix, list(range(0, len(matrix), 20)), 20) >= 0.9


def test_recall_with_unequal_norms_and_sharded_lists(spark, caplog):
    caplog.set_level(logging.INFO, "threadlens.llm.neighbours")
    matrix = generate_clustered_vectors(1500, 48, centres=30, spread=0.7)
    df = embeddings(spark, matrix)
    index = build_index(df, sample_size=500, bundle_rows=50)
    assert index.blocks.selectExpr("sum(size(ids))").first()[0] == 1500
    results = collect_rows(
        find_nearest_neighbours(index, df.filter("vec_id % 5 = 0"), k=10, task_rows=50)
    )
    assert compute_recall(results, matrix, list(range(0, 1500, 5)), 10) >= 0.9
    candidate_counts = [
        record.args[1] for record in caplog.records if "candidates" in record.msg
    ]
    assert 0 < sum(candidate_counts) < 300 * 1500 / 4


def test_candidates_are_pruned_by_partial_distance():
    rng = np.random.default_rng(4)
    query = rng.normal(size=(1, 128)) / 128**0.5
    candidates = rng.normal(size=(200, 128)) / 128**0.5
    candidates[7] = query + 0.1 * candidates[7]
    # Candidate 8 meets the threshold overall, but all of its distance is in the first block.
    candidates[8] = query
    candidates[8, 0] += 0.4
    min_scores = 0.9 * query @ query[0]
    assert query[0] @ candidates[8] > min_scores[0]
    assert prune_pairs(query, candidates, min_scores, 16, 2.1)[1].tolist() == [7]
    assert prune_pairs(query, candidates, min_scores, 128, 2.1)[1].tolist() == [7, 8]


def test_nearest_neighbour_search_handles_edge_cases(spark):
    rows = [(vec_id, vector, None) for vec_id, vector in enumerate(INVALID_VECTORS)]
    rows += [
        (12, [1.0, 0.0], 1),
        (12, [1.0, 0.0], 1),
        (11, [1.0, 0.0], 1),
        (10, [1.0, 0.0], 1),
    ]
    rows += [(13, [-3.0, 1.0], 1), (None, [1.0, 0.0], 1), (14, [1.0, 0.0, 0.0], 1)]
    rows += [(20, [2.0, 5.0, 0.0], 1), (21, [1.0], 1)]
    df = with_clashing_columns(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    result_df = find_nearest_neighbours(
        build_index(df), df.filter("vec_id NOT IN (10, 11)")
    )
    assert sorted(collect_rows(result_df)) == [
        *[(12, 1, 10, 1.0), (12, 2, 11, 1.0), (12, 3, 13, -3.0)],
        *[(13, 1, 10, -3.0), (13, 2, 11, -3.0), (13, 3, 12, -3.0)],
        *[(14, 1, 20, 2.0), (20, 1, 14, 2.0)],
    ]


def test_ties_among_duplicates_are_broken_by_smallest_id(spark):
    matrix = generate_clustered_vectors(600, 20, centres=8, spread=0.5)
    matrix[::3] = 10 * matrix[0]
    df = embeddings(spark, matrix)
    result_df = find_nearest_neighbours(
        build_index(df, bundle_rows=40), df.filter("vec_id = 3"), k=4
    )
    assert [row[2] for row in sorted(collect_rows(result_df))] == [0, 6, 9, 12]
