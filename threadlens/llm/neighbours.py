"""Approximate nearest neighbour search by inner product, with adaptive inverted list probing.

Neither the queries nor the vectors are broadcast. Each task scans the probed lists in one bundle of
the :mod:`index <threadlens.llm.vector_index>` for one group of queries. Lists are probed in rounds,
in descending order of estimated score bound, and a query stops at the first list whose bound is
below its current k-th score. Only the final candidates are reranked on their original vectors.
"""

import logging
import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, col, desc, lit, zip_with

from threadlens.llm.arrays import (
    to_list_array,
    matrix_to_list_array,
    run_offsets,
    expand_segments,
)
from threadlens.llm.dimension_scan import Matches, Vectors, scan_top_k
from threadlens.llm.tasks import Batches, map_partitions, split_groups, stored
from threadlens.llm.vector_index import (
    InvertedLists,
    VectorIndex,
    batch_by_dimension,
    read_blocks,
    normalize_and_rotate,
)
from threadlens.llm.vectors import to_matrix, deduplicate_vectors
from threadlens.operators.joins import lookup
from threadlens.operators.ranking import top_per_group

_LOG = logging.getLogger(__name__)

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_PROBES_SCHEMA = (
    "vec_id long, norm double, rotated array<float>, floor double, bundle long, lists array<int>, "
    "candidates double"
)
_QUERY_BATCH_SIZE = 512
_FIRST_WAVE, _WAVE_GROWTH = 4, 8


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    calibration_size: int = 256,
    block_columns: int = 16,
    margin: float = 2.1,
    task_rows: int = 4096,
) -> DataFrame:
    """Find the top ``k`` neighbours of each query (``vec_id``, ``embedding``), excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision inner
    product of the original vectors. Only vectors with the same dimension as the query are
    candidates. Ties go to the smaller id, and if there are fewer than ``k`` candidates, all are
    returned. Queries that are not valid for indexing produce no rows.

    The list score bounds are calibrated so that the probed lists contain a fraction ``recall`` of
    the true neighbours of up to ``calibration_size`` queries, found by brute force over all rows.
    Candidates are checked for pruning every ``block_columns`` columns; a larger ``margin`` prunes
    fewer true neighbours. Each task handles at most about ``task_rows`` queries.
    """
    valid_queries = stored(
        deduplicate_vectors(queries).where("vector IS NOT NULL"), "queries"
    )
    optimism = _calibrate_optimism(index, valid_queries, k, recall, calibration_size)

    def scan_cogroup(probe_table: pa.Table, block_table: pa.Table) -> pa.Table:
        return _scan_bundle(probe_table, block_table, k, block_columns, margin)

    top_k = valid_queries.sparkSession.createDataFrame(
        [], f"{_MATCHES_SCHEMA}, rank int"
    ).limit(0)
    turns = slice(0, _FIRST_WAVE)
    while turns.start < len(index.lists.sizes):
        thresholds = top_k.where(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        route = partial(_route_queries, index.lists, optimism, turns)
        routed = map_partitions(
            valid_queries.join(thresholds, "vec_id", "left"), route, _PROBES_SCHEMA
        )
        probes = stored(routed, "probes").withColumn("weight", lit(1))
        if not (candidate_count := probes.agg(F.sum("candidates")).first()[0]):
            break
        _LOG.info(
            "the lists from turn %d on hold %d candidates", turns.start, candidate_count
        )
        split_probes = split_groups(
            probes, ["bundle"], "vec_id", "weight", task_rows, "party"
        )
        group_keys = stored(
            split_probes.select("bundle", "party").distinct(), "parties"
        )
        blocks = index.blocks.join(group_keys, "bundle")
        left, right = (df.groupBy("bundle", "party") for df in (split_probes, blocks))
        matches = left.cogroup(right).applyInArrow(scan_cogroup, _MATCHES_SCHEMA)
        top_k = stored(
            _top_k_per_query(matches.union(top_k.drop("rank")), k), "neighbours"
        )
        turns = slice(turns.stop, turns.stop * _WAVE_GROWTH)

    pairs = top_k.drop("score", "rank").join(
        valid_queries.toDF("query_id", "asked"), "query_id"
    )
    products = zip_with(
        "asked", "vector", lambda a, b: a.cast("double") * b.cast("double")
    )
    exact_score = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    candidates = lookup(
        pairs, index.rows.select("vec_id", "vector"), ["vec_id"], sample_from=top_k
    )
    ranked = _top_k_per_query(
        candidates.select("query_id", "vec_id", exact_score.alias("score")), k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _calibrate_optimism(
    index: VectorIndex, queries: DataFrame, k: int, recall: float, sample_size: int
) -> float:
    """Return the score bound multiplier that achieves the target recall on a sample of queries."""
    sample = (
        queries.orderBy(F.hash("vec_id"), "vec_id")
        .limit(sample_size)
        .toArrow()
        .sort_by("vec_id")
    )
    groups = [
        (batch["vec_id"].to_numpy(), matrix)
        for batch, matrix in batch_by_dimension([sample], sample_size)
    ]
    vectors = index.rows.select("vec_id", "vector")
    ground_truth = _top_k_per_query(
        map_partitions(
            vectors, partial(_brute_force_search, groups, k), _MATCHES_SCHEMA
        ),
        k,
    )
    # Small enough to broadcast: at most k rows per sampled query.
    neighbour_rows = index.rows.join(
        broadcast(stored(ground_truth, "true-neighbours")), "vec_id"
    )
    neighbours = (
        neighbour_rows.select("query_id", "list", "score").toArrow().to_pandas()
    )
    neighbours["floor"] = neighbours.groupby("query_id")["score"].transform("min")
    multipliers = [np.zeros(0)]
    for ids, matrix in groups:
        if len(matches := neighbours[neighbours["query_id"].isin(ids)]):
            list_ids, expected, spread = index.lists.outlook(matrix)
            indices = np.searchsorted(ids, matches["query_id"]), np.searchsorted(
                list_ids, matches["list"]
            )
            multipliers.append(
                (matches["floor"].to_numpy() - expected[indices]) / spread[indices]
            )
    multipliers = np.nan_to_num(np.concatenate(multipliers), nan=1.0)
    return (
        max(float(np.quantile(multipliers, recall, method="higher")), 0.0)
        if len(multipliers)
        else 1.0
    )


def _brute_force_search(
    groups: list[tuple[np.ndarray, np.ndarray]], k: int, batches: Batches
) -> Batches:
    queries_by_dim = {
        matrix.shape[1]: (query_ids, matrix) for query_ids, matrix in groups
    }
    top_k = Matches()
    for batch, matrix in batch_by_dimension(
        batch.sort_by("vec_id") for batch in batches
    ):
        if matrix.shape[1] in queries_by_dim:
            query_ids, queries = queries_by_dim[matrix.shape[1]]
            candidate_ids = batch["vec_id"].to_numpy()
            scores = queries @ matrix.T
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            query_idx, rank = np.nonzero(
                query_ids[:, None] != candidate_ids[top_indices]
            )
            row_idx = top_indices[query_idx, rank]
            top_k, _ = top_k.merged(
                Matches(
                    query_ids[query_idx],
                    candidate_ids[row_idx],
                    scores[query_idx, row_idx],
                ),
                k,
            )
    yield _matches_to_batch(top_k)


def _route_queries(
    lists: InvertedLists, optimism: float, turns: slice, batches: Batches
) -> Batches:
    """Emit one row per query and probed bundle, for the lists ranked within the ``turns`` slice."""
    for batch, matrix in batch_by_dimension(batches):
        list_ids, expected, spread = lists.outlook(matrix)
        thresholds = batch["floor"].fill_null(-math.inf).to_numpy()
        score_bounds = expected + optimism * spread
        probe_order = np.argsort(-score_bounds, axis=1, kind="stable")[:, turns]
        is_probed = np.zeros(score_bounds.shape, bool)
        np.put_along_axis(is_probed, probe_order, True, axis=1)
        query_idx, list_idx = np.nonzero(
            is_probed & ~(score_bounds < thresholds[:, None])
        )
        probe_idx, shard_idx = expand_segments(lists.shards[list_ids[list_idx]])
        query_idx = query_idx[probe_idx]
        probed_lists = list_ids[list_idx][probe_idx]
        bundle_ids = lists.first_bundle[probed_lists] + shard_idx
        offsets = run_offsets(bundle_ids * len(batch) + query_idx)
        if len(row_idx := query_idx[offsets[:-1]]):
            (norms, rotated), shard_sizes = (
                normalize_and_rotate(matrix),
                lists.sizes[probed_lists] / lists.shards[probed_lists],
            )
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"].take(row_idx),
                    "norm": norms[row_idx],
                    "rotated": matrix_to_list_array(rotated[row_idx]),
                    "floor": thresholds[row_idx],
                    "bundle": bundle_ids[offsets[:-1]],
                    "lists": to_list_array(probed_lists.astype(np.int32), offsets),
                    "candidates": np.add.reduceat(shard_sizes, offsets[:-1]),
                }
            )


def _scan_bundle(
    probes: pa.Table, blocks: pa.Table, k: int, block_columns: int, margin: float
) -> pa.Table:
    """Return each query's top ``k`` matches in a bundle, raising its threshold after each list."""
    rotated = to_matrix(probes["rotated"]).astype(np.float32)
    queries = Vectors(probes["vec_id"].to_numpy(), probes["norm"].to_numpy(), rotated)
    thresholds = probes["floor"].to_numpy().copy()
    top_k = Matches()
    probed_lists = pc.list_flatten(probes["lists"]).to_numpy()
    query_idx, _ = expand_segments(pc.list_value_length(probes["lists"]).to_numpy())
    for list_id, candidates in read_blocks(blocks):
        list_queries = query_idx[probed_lists == list_id]
        list_matches = [Matches()]
        for start in range(0, len(list_queries), _QUERY_BATCH_SIZE):
            batch_idx = list_queries[start : start + _QUERY_BATCH_SIZE]
            matches = scan_top_k(
                queries.part(batch_idx),
                thresholds[batch_idx],
                candidates,
                k,
                block_columns,
                margin,
            )
            list_matches.append(matches._replace(query=batch_idx[matches.query]))
        top_k, rank = top_k.merged(Matches(*map(np.concatenate, zip(*list_matches))), k)
        thresholds[top_k.query[rank == k - 1]] = top_k.score[rank == k - 1]
    return pa.Table.from_batches(
        [_matches_to_batch(top_k._replace(query=queries.ids[top_k.query]))]
    )


def _matches_to_batch(matches: Matches) -> pa.RecordBatch:
    return pa.record_batch(list(matches), ["query_id", "vec_id", "score"])


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k, "rank")
