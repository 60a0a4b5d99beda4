"""Near-duplicate document clustering, using an exact Jaccard self-join on word shingles.

Sets that share a signature are candidates. To avoid generating every pair in a large cluster of
near duplicates, each set is first verified against one pivot, its most typical candidate. Sets
similar to the same pivot are connected and never compared again. The remaining candidates are
verified tile by tile: a set probes each tile that contains a candidate, and each task emits only a
spanning forest. Sets are shuffled as their symmetric difference from the tile's pivot, so documents
generated from one template need few tiles.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    first,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from threadlens.llm.arrays import (
    to_list_array,
    flatten_bytes,
    sizes_to_offsets,
    expand_segments,
)
from threadlens.llm.components import find_roots, connected_components
from threadlens.llm.shingles import flatten_shingle_lists, build_ordered_shingle_sets
from threadlens.llm.signatures import prefix_signatures
from threadlens.llm.tasks import map_groups, map_texts, split_groups, stored
from threadlens.operators.joins import lookup
from threadlens.operators.ranking import first_per_group

_PIVOT_GROUP_KEYS = ["pivot", "is_close"]
_TILE_KEYS = [*_PIVOT_GROUP_KEYS, "tile"]
# Added to every set's weight to bound the number of tiny sets in a tile.
_SET_OVERHEAD_WEIGHT = 64
_PROBE_BATCH_SIZE = 256


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: Fraction = Fraction(3, 4),
    pairs_from: int = 64,
    triples_from: int = 4096,
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``.

    ``text`` is split into words on ASCII whitespace, with A-Z lowercased. A document's set holds
    its distinct shingles of ``width`` words, or one shingle of all its words if it has fewer. Two
    documents are linked if their Jaccard similarity is at least ``threshold``, and ``component_id``
    is the minimum id in the connected component. A null or wordless text has an empty set and is
    its own component. Rows with the same id and text count as one document; an id with several
    texts gets a row for each and is linked through all of them. A null id has a null component.

    The other arguments affect performance only. Shingles with a document frequency of at least
    ``pairs_from`` are indexed in pairs, and those with at least ``triples_from`` in triples; both
    limits are rounded up to a power of two. Each task verifies about ``tile_shingles`` shingles
    against as many others.
    """
    threshold = Fraction(threshold).limit_denominator(10_000)
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the width positive"
        )
    sets = build_ordered_shingle_sets(docs, width, threshold)
    linkable = sets.where(col("digest").isNotNull())
    distinct_sets = _deduplicate_sets(
        linkable, threshold, np.log2(sorted([pairs_from, triples_from]))
    )
    assignments = _compare_with_pivots(distinct_sets, threshold)
    canonical_ids = distinct_sets.select("digest", col("doc_id").alias("original"))
    edges = (
        lookup(linkable.select("doc_id", "digest"), canonical_ids, ["digest"])
        .selectExpr("doc_id AS src", "original AS dst")
        .union(assignments.where("is_close").select("doc_id", "pivot"))
        .union(
            _find_remaining_edges(distinct_sets, assignments, threshold, tile_shingles)
        )
    )
    components = connected_components(edges.where("src <> dst")).withColumnRenamed(
        "node", "doc_id"
    )
    labelled = sets.select("doc_id", "n_shingles").join(components, "doc_id", "left")
    return labelled.withColumn("component_id", coalesce("component_id", "doc_id"))


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the row of ``docs`` with the minimum id in each group, preserving all columns.

    If several rows share that id, keep the one whose text sorts first. Rows with a null id are
    deduplicated by text.
    """
    duplicates = stored(
        groups.where("doc_id <> component_id").select("doc_id"), "near-copies"
    )
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    repeated_ids = stored(
        rows.groupBy("doc_id").count().where("count > 1"), "repeated-ids"
    )
    unique_id_rows, repeated_id_rows = (
        lookup(rows, repeated_ids, ["doc_id"], how, match_nulls=True)
        for how in ("anti", "semi")
    )
    keyed_rows = repeated_id_rows.withColumn(
        "text", when(isnull("doc_id"), col("row.text"))
    )
    first_rows = first_per_group(keyed_rows, ["doc_id", "text"], ["row.text"]).drop(
        "text"
    )
    deduplicated = lookup(
        unique_id_rows.union(first_rows),
        duplicates,
        ["doc_id"],
        "anti",
        sample_from=rows,
    )
    return deduplicated.select("row.*")


def _deduplicate_sets(
    sets: DataFrame, threshold: Fraction, class_limits: np.ndarray
) -> DataFrame:
    """Return one row per distinct set, with its minimum ``doc_id`` and its signatures.

    ``room`` holds the maximum set size that each signature can match.
    """
    set_columns = ["n_shingles", "typicality", "shingles", "frequencies"]
    merged = sets.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        *(first(name).alias(name) for name in set_columns),
    )
    schema = (
        merged.drop("frequencies").schema.toDDL()
        + ", signature array<long>, room array<long>"
    )
    add_signatures = partial(_sign, threshold, class_limits)
    return stored(
        map_texts(merged, add_signatures, schema, text="frequencies"), "signed-sets"
    )


def _sign(
    threshold: Fraction, class_limits: np.ndarray, sets: pa.RecordBatch
) -> pa.RecordBatch:
    tokens, offsets = flatten_shingle_lists(sets["shingles"])
    classes = 1 + np.searchsorted(
        class_limits, flatten_bytes(sets["frequencies"])[0], side="right"
    )
    results = [
        prefix_signatures(
            tokens[start:end].view(np.uint64), classes[start:end], size, threshold
        )
        for size, (start, end) in zip(sets["n_shingles"].to_pylist(), pairwise(offsets))
    ]
    signature_offsets = sizes_to_offsets(
        np.array([len(max_sizes) for _, max_sizes in results])
    )
    signatures, max_sizes = (
        np.concatenate(parts).view(np.int64) for parts in zip(*results)
    )
    batch = sets.drop_columns("frequencies")
    batch = batch.append_column(
        "signature", to_list_array(signatures, signature_offsets)
    )
    return batch.append_column("room", to_list_array(max_sizes, signature_offsets))


def _build_postings(sets: DataFrame, *columns: str) -> DataFrame:
    """Explode to one row per signature, marked as indexed if ``room`` is at least the set size."""
    signatures = inline(arrays_zip("signature", "room"))
    rows = sets.select("doc_id", "n_shingles", *columns, signatures)
    return rows.withColumn("is_indexed", col("room") >= col("n_shingles"))


def _compare_with_pivots(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``pivot``, ``is_close`` flag and ``weight`` of every set that has a candidate."""
    pivot_score = col("typicality") + F.hash("doc_id") * 2.0**-50
    postings = _build_postings(sets.withColumn("merit", pivot_score), "merit")
    best_pivot_aggs = max_by("pivot", "merit").alias("pivot"), F.max("merit").alias(
        "merit"
    )
    candidates = postings.selectExpr(
        "signature", "doc_id AS pivot", "if(is_indexed, merit, NULL) AS merit"
    )
    by_signature = candidates.groupBy("signature").agg(
        *best_pivot_aggs, count("*").alias("sets")
    )
    signature_pivots = stored(
        by_signature.where("sets > 1 AND merit IS NOT NULL").drop("sets"), "pivots"
    )
    doc_candidates = lookup(
        postings.select("doc_id", "signature"), signature_pivots, ["signature"]
    )
    doc_pivots = stored(
        doc_candidates.groupBy("doc_id").agg(best_pivot_aggs[0]), "pivot-choices"
    )

    doc_shingles = sets.select("doc_id", "n_shingles", "shingles")
    pivots = doc_shingles.toDF("pivot", "pivot_size", "pivot_shingles")
    pairs = lookup(
        doc_pivots.join(doc_shingles, "doc_id"),
        pivots,
        ["pivot"],
        sample_from=doc_pivots,
    )
    overlap = F.size(array_intersect("shingles", "pivot_shingles")).cast("long")
    is_close = _is_similar(overlap, col("n_shingles") + col("pivot_size"), threshold)
    weight = (
        F.size("shingles")
        + F.size("pivot_shingles")
        - 2 * overlap
        + _SET_OVERHEAD_WEIGHT
    )
    assignments = pairs.select(
        "doc_id", "pivot", is_close.alias("is_close"), weight.alias("weight")
    )
    return stored(assignments, "cohorts")


def _find_remaining_edges(
    sets: DataFrame, assignments: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Return enough verified edges to connect all similar sets not already connected by a pivot."""
    tile_members = split_groups(
        assignments, _PIVOT_GROUP_KEYS, "doc_id", "weight", tile_shingles, "tile"
    )
    probes = stored(_visits(sets, tile_members), "visits")
    join_keys = ["doc_id", "pivot"]
    targets = tile_members.join(probes.select(_TILE_KEYS).distinct(), _TILE_KEYS)
    diffs = _diff_against_pivots(
        sets, probes.select(join_keys).union(targets.select(join_keys)).distinct()
    )
    weights = diffs.groupBy(join_keys).agg(
        F.sum(F.size("shingles") + _SET_OVERHEAD_WEIGHT).alias("weight")
    )
    weighted_probes = probes.join(weights, join_keys)
    probe_side = split_groups(
        weighted_probes, _TILE_KEYS, "doc_id", "weight", tile_shingles, "shift"
    )
    build_side = tile_members.join(
        probe_side.select(*_TILE_KEYS, "shift").distinct(), _TILE_KEYS
    )
    both_sides = build_side.withColumn("is_host", lit(True)).unionByName(
        probe_side.withColumn("is_host", lit(False))
    )
    tile_rows = both_sides.join(diffs, join_keys)
    return map_groups(
        tile_rows,
        [*_TILE_KEYS, "shift"],
        partial(_verify, threshold),
        "src long, dst long",
    )


def _diff_against_pivots(sets: DataFrame, doc_pivots: DataFrame) -> DataFrame:
    """Compute the symmetric difference of ``shingles`` for each (``doc_id``, ``pivot``) pair."""
    doc_pivots = stored(doc_pivots, "meetings")
    pivot_sets = (
        doc_pivots.select("pivot").distinct().join(sets, col("pivot") == col("doc_id"))
    )
    # An id can have several sets. Any of them works, as long as the whole tile uses the same one.
    pivots = pivot_sets.groupBy("pivot").agg(F.min("shingles").alias("theirs"))
    doc_sets = doc_pivots.join(
        sets.select("doc_id", "n_shingles", "shingles"), "doc_id"
    )
    symmetric_diff = expr(
        "array_except(shingles, theirs) || array_except(theirs, shingles)"
    )
    pairs = lookup(doc_sets, pivots, ["pivot"], sample_from=doc_pivots)
    diffs = pairs.withColumns(
        {"n_shared": F.size("shingles"), "shingles": symmetric_diff}
    )
    return stored(diffs.drop("theirs"), "departures")


def _visits(sets: DataFrame, residents: DataFrame) -> DataFrame:
    """Find the tiles each set must probe: those with an unconnected candidate no larger than it.

    Pivot groups are joined before tiles, so a set that is close to its pivot never generates rows
    for the tiles of its own group.
    """
    tiled_sets = sets.select("doc_id", "n_shingles", "signature", "room").join(
        residents, "doc_id"
    )
    postings = _build_postings(tiled_sets, *_TILE_KEYS)
    bounds = F.min("n_shingles").alias("least_size"), F.max("room").alias("most_room")
    tile_index = stored(
        postings.where("is_indexed").groupBy("signature", *_TILE_KEYS).agg(*bounds),
        "index",
    )
    pivot_groups = tile_index.select("signature", *_PIVOT_GROUP_KEYS).distinct()
    probes = postings.selectExpr(
        "doc_id",
        "signature",
        "n_shingles",
        "room",
        "if(is_close, pivot, NULL) AS joined",
    )
    unconnected = lookup(
        probes, pivot_groups, ["signature"], sample_from=_build_postings(sets)
    ).where("NOT (is_close AND pivot <=> joined)")
    size_filter = "n_shingles <= most_room AND least_size <= least(n_shingles, room)"
    matched = unconnected.join(tile_index, ["signature", *_PIVOT_GROUP_KEYS]).where(
        size_filter
    )
    return matched.select("doc_id", *_TILE_KEYS).distinct()


def _verify(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Compare probe-side sets with build-side sets and return a spanning forest of similar pairs.

    Two sets differ on the shingles that appear in exactly one of their diffs, whether these are
    taken against the pivot or the tile's majority set. An inverted index of the build-side diffs
    therefore gives exact overlaps without scanning the shingles that nearly all sets agree on.
    """
    tile = tile.sort_by([("is_host", "descending")])
    n_build = np.count_nonzero(tile["is_host"].to_numpy())
    ids = tile["doc_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    shingles, shingle_offsets = flatten_shingle_lists(tile["shingles"])
    set_ids, diffs = _diff_against_majority(shingles, shingle_offsets)
    offsets = sizes_to_offsets(np.bincount(set_ids, minlength=len(tile)))
    size_minus_diff = tile["n_shared"].to_numpy() - np.diff(offsets)
    build_diffs = diffs[: offsets[n_build]]
    postings = set_ids[np.argsort(build_diffs)]
    posting_offsets = sizes_to_offsets(
        np.bincount(build_diffs, minlength=diffs.max(initial=0) + 1)
    )

    def find_matches(probe_idx: int) -> np.ndarray:
        probe_diff = diffs[offsets[probe_idx] : offsets[probe_idx + 1]]
        segment, position = expand_segments(
            posting_offsets[probe_diff + 1] - posting_offsets[probe_diff]
        )
        diff_overlaps = np.bincount(
            postings[posting_offsets[probe_diff][segment] + position], minlength=n_build
        )
        overlaps = (
            size_minus_diff[:n_build] + size_minus_diff[probe_idx]
        ) // 2 + diff_overlaps
        return _is_similar(overlaps, sizes[:n_build] + sizes[probe_idx], threshold)

    forest = np.arange(len(tile))
    for start in range(n_build, len(tile), _PROBE_BATCH_SIZE):
        probe_batch = range(start, min(start + _PROBE_BATCH_SIZE, len(tile)))
        probe_idx, build_idx = np.nonzero(
            [find_matches(probe_idx) for probe_idx in probe_batch]
        )
        forest = find_roots(len(tile), forest[start + probe_idx], forest[build_idx])[
            forest
        ]
    roots = ids[forest]
    return pa.table({"src": ids, "dst": roots}).filter(ids != roots)


def _diff_against_majority(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each set's symmetric difference from the shingles that most sets contain.

    Returns parallel arrays of set ids and factorized shingle ids, sorted by set. The output never
    has more entries than ``shingles``.
    """
    n_sets = len(offsets) - 1
    codes = pd.factorize(shingles)[0]
    set_ids = np.repeat(np.arange(n_sets), np.diff(offsets))
    is_majority_code = 2 * np.bincount(codes) > n_sets
    majority = np.flatnonzero(is_majority_code)
    in_majority = is_majority_code[codes]
    is_missing = np.ones((n_sets, len(majority)), bool)
    is_missing[
        set_ids[in_majority], np.cumsum(is_majority_code)[codes[in_majority]] - 1
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    packed = np.concatenate(
        [
            (set_ids << 32 | codes)[~in_majority],
            missing_rows << 32 | majority[missing_cols],
        ]
    )
    packed.sort()
    return packed >> 32, packed & 0xFFFFFFFF


def _is_similar(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, threshold: Fraction
) -> Column | np.ndarray:
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator
