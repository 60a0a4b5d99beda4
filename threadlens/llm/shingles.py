"""Word shingle sets, each ordered by ascending document frequency.

Shingles are stored as 64-bit hashes. Documents are hash-partitioned into blocks; each block sends
the counts of its distinct shingles to buckets, and each bucket returns the totals of the non-unique
ones. With this pre-aggregation, even a shingle found in a third of all documents costs only one
entry per block. Entries are packed into about five bytes each for the shuffle.

With very many buckets, a block would have only one or two entries per bucket. Counts then pass
through intermediate aggregators (*relays*), each summing a span of blocks for a span of buckets.
The span is the square root of the block count, which keeps about 100 entries per row up to 100 TB.
"""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, pmod, xxhash64

from threadlens.llm.arrays import (
    GOLDEN_RATIO,
    to_binary_array,
    to_list_array,
    find_word_spans,
    flatten_bytes,
    hash_spans,
    mix,
    sizes_to_offsets,
    run_offsets,
    expand_segments,
)
from threadlens.llm.tasks import SLICE_BYTES, map_groups, stored

_DOCUMENT_OVERHEAD_BYTES = 64
_BUCKETS_WITHOUT_RELAYS = 2**14
_COUNTS_SCHEMA = "block int, bucket int, slots binary, counts binary"
_SETS_SCHEMA = """doc_id long, n_shingles long, digest binary, typicality double,
    shingles array<long>, frequencies binary"""


def build_ordered_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Materialize a table with ``doc_id`` and ``n_shingles`` for each distinct (id, text) pair.

    Documents that share enough shingles with the corpus to reach ``threshold`` also get a set
    ``digest``, their shared ``shingles`` in global order, ``frequencies`` (each shingle's log2
    document frequency as one byte) and ``typicality`` (the mean log2 document frequency).
    """
    text = coalesce(col("text").cast("string"), lit("")).cast("binary")
    texts = docs.select(col("doc_id").cast("long"), text.alias("text"))
    n_bytes = (
        texts.agg(
            F.sum(length("text").cast("long") + _DOCUMENT_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    n_blocks = max(
        n_bytes // SLICE_BYTES + 1, docs.sparkSession.sparkContext.defaultParallelism
    )
    span = math.isqrt(n_blocks) if n_blocks > _BUCKETS_WITHOUT_RELAYS else 1

    def partition_by_block() -> DataFrame:
        """Build the same plan with fresh column ids, so that both passes reuse one shuffle."""
        block = pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int")
        rows = texts.select("*", block).toDF("doc_id", "text", "block")
        return rows.repartition("block").distinct()

    counts = map_groups(
        partition_by_block(),
        ["block"],
        lambda rows: _count_block_slots(rows, width, n_blocks, span),
        _COUNTS_SCHEMA,
    )
    totals = _aggregate_slot_totals(counts, span)
    cogrouped = partition_by_block().groupBy("block").cogroup(totals.groupBy("block"))
    ordered_sets = cogrouped.applyInArrow(
        lambda rows, answers: _order_shingles(
            rows, answers, width, n_blocks, span, threshold
        ),
        _SETS_SCHEMA,
    )
    return stored(ordered_sets, "shingle-sets")


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, with their text indices."""
    data, offsets = flatten_bytes(texts)
    data = data | ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5
    starts, ends = find_word_spans(data, offsets)
    word_hashes = hash_spans(data, starts, ends)
    word_offsets = np.searchsorted(starts, offsets)
    word_counts = np.diff(word_offsets)
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    text_idx, position = expand_segments(sizes)
    first_word = word_offsets[text_idx] + position
    available_words = word_counts[text_idx]
    shingles = word_hashes[first_word]
    for step in range(1, width):
        extended = shingles * GOLDEN_RATIO + word_hashes.take(
            first_word + step, mode="clip"
        )
        shingles = np.where(step < available_words, extended, shingles)
    shingles = mix(shingles)
    for start, end in pairwise(sizes_to_offsets(sizes).tolist()):
        shingles[start:end].sort()
    is_first = position == 0
    is_first[1:] |= shingles[1:] != shingles[:-1]
    return shingles[is_first], text_idx[is_first]


def flatten_shingle_lists(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of shingle lists into values and offsets."""
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def _slots(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Map each shingle to a slot: its bucket id in the high 32 bits, plus its own low 32 bits.

    Slot collisions are rare. A collision inflates both shingles' frequencies consistently across
    documents, which changes the global order but causes no false negatives.
    """
    return (shingles >> 32) * np.uint64(buckets) >> 32 << 32 | shingles & 0xFFFFFFFF


def _aggregate_slot_totals(counts: DataFrame, span: int) -> DataFrame:
    """Return the global totals of shared slots, with one row per block and ``span`` of buckets."""
    if span == 1:
        return map_groups(counts, ["bucket"], _total, _COUNTS_SCHEMA)
    relay_keys = ["block_span", "bucket_span"]
    block_counts = stored(counts, "shingle-counts").selectExpr(
        "*", f"block div {span} AS block_span", "bigint(bucket) AS bucket_span"
    )
    totals = _aggregate_slot_totals(
        map_groups(
            block_counts,
            relay_keys,
            lambda rows: _combine_relay_counts(rows, span),
            _COUNTS_SCHEMA,
        ),
        1,
    )
    totals = totals.selectExpr(
        "*", "bigint(block) AS block_span", f"bucket div {span} AS bucket_span"
    )
    cogrouped = block_counts.groupBy(relay_keys).cogroup(totals.groupBy(relay_keys))
    return cogrouped.applyInArrow(
        lambda rows, answers: _distribute_relay_totals(rows, answers, span),
        _COUNTS_SCHEMA,
    )


def _count_block_slots(rows: pa.Table, width: int, buckets: int, span: int) -> pa.Table:
    """Compute the document frequency of each slot within one block."""
    slots = np.sort(_slots(shingle_sets(rows["text"], width)[0], buckets))
    offsets = run_offsets(slots)
    return _split_by_bucket(
        rows["block"][0].as_py(), slots[offsets[:-1]], np.diff(offsets), span
    )


def _combine_relay_counts(rows: pa.Table, span: int) -> pa.Table:
    """Sum one relay's slot counts per bucket. The buckets treat the relay as a single block."""
    slots, counts, _ = _unpack_slot_counts(rows, span)
    slots, slot_idx = np.unique(slots, return_inverse=True)
    return _split_by_bucket(
        rows["block_span"][0].as_py(), slots, np.bincount(slot_idx, counts), 1
    )


def _total(rows: pa.Table) -> pa.Table:
    """Sum one bucket's counts and return the totals of each block's shared slots."""
    slots, counts, slot_offsets = _unpack_slot_counts(rows, 1)
    slot_idx, _ = pd.factorize(slots)
    totals = np.minimum(np.bincount(slot_idx, counts), 2**32 - 1)[slot_idx]
    return _filter_shared_slots(rows, slots, totals, slot_offsets, 1)


def _distribute_relay_totals(rows: pa.Table, answers: pa.Table, span: int) -> pa.Table:
    """Join the bucket totals in ``answers`` back to each block of one relay."""
    (slots, _, slot_offsets), (shared_slots, totals, _) = _unpack_slot_counts(
        rows, span
    ), _unpack_slot_counts(answers, 1)
    totals = np.append(totals, 1)[pd.Index(shared_slots).get_indexer(slots)]
    return _filter_shared_slots(rows, slots, totals, slot_offsets, span)


def _order_shingles(
    rows: pa.Table,
    answers: pa.Table,
    width: int,
    buckets: int,
    span: int,
    threshold: Fraction,
) -> pa.Table:
    shingles, text_idx = shingle_sets(rows["text"], width)
    slots, totals, _ = _unpack_slot_counts(answers, span)
    slot_idx = pd.Index(slots).get_indexer(_slots(shingles, buckets))
    sizes = np.bincount(text_idx, minlength=len(rows))
    n_shared = np.bincount(text_idx[slot_idx >= 0], minlength=len(rows))
    is_candidate = (n_shared * threshold.denominator >= sizes * threshold.numerator) & (
        sizes > 0
    )
    is_candidate &= rows["doc_id"].is_valid().to_numpy()

    bounds = pairwise(sizes_to_offsets(sizes).tolist())
    digests = [
        xxhash.xxh128_digest(shingles[start:end]) if needs_digest else None
        for needs_digest, (start, end) in zip(is_candidate, bounds)
    ]
    shared_idx = np.flatnonzero((slot_idx >= 0) & is_candidate[text_idx])
    log_freqs = np.log2(totals[slot_idx[shared_idx]])
    freq_bins = log_freqs.astype(np.uint8)
    order = np.argsort(text_idx[shared_idx] << 8 | freq_bins, kind="stable")
    shared_offsets = sizes_to_offsets(n_shared * is_candidate)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "typicality": np.bincount(text_idx[shared_idx], log_freqs, len(rows))
            / np.maximum(sizes, 1),
            "shingles": to_list_array(
                shingles[shared_idx[order]].view(np.int64), shared_offsets
            ),
            "frequencies": to_binary_array(freq_bins[order], shared_offsets),
        }
    )


def _split_by_bucket(
    block: int, slots: np.ndarray, counts: np.ndarray, span: int
) -> pa.Table:
    """Pack sorted slots and their counts into one row per ``span`` of buckets."""
    buckets = (slots >> 32).astype(np.int32) // span
    slot_offsets = run_offsets(buckets)
    bucket = buckets[slot_offsets[:-1]]
    key_cols = {"block": np.full_like(bucket, block), "bucket": bucket}
    return pa.table(key_cols | _pack_slot_counts(slots, counts, slot_offsets, span))


def _filter_shared_slots(
    rows: pa.Table,
    slots: np.ndarray,
    totals: np.ndarray,
    slot_offsets: np.ndarray,
    span: int,
) -> pa.Table:
    """Repack the rows with totals for only the slots that occur in more than one document."""
    shared_idx = np.flatnonzero(totals > 1)
    shared_offsets = np.searchsorted(shared_idx, slot_offsets)
    key_cols = {"block": rows["block"], "bucket": rows["bucket"]}
    packed = pa.table(
        key_cols
        | _pack_slot_counts(slots[shared_idx], totals[shared_idx], shared_offsets, span)
    )
    return packed.filter(np.diff(shared_offsets) > 0)


def _pack_slot_counts(
    slots: np.ndarray, counts: np.ndarray, offsets: np.ndarray, span: int
) -> dict[str, pa.Array]:
    """Pack slots and counts into binary columns, omitting the bucket id for single-bucket rows."""
    slots = slots.astype("<u4" if span == 1 else "<u8")
    return {
        "slots": to_binary_array(slots, offsets),
        "counts": to_binary_array(counts.astype("<u4"), offsets),
    }


def _unpack_slot_counts(
    rows: pa.Table, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (slots, _), (counts, offsets) = flatten_bytes(rows["slots"]), flatten_bytes(
        rows["counts"]
    )
    counts, offsets = counts.view("<u4"), offsets // 4
    if span > 1:
        return slots.view("<u8"), counts, offsets
    buckets = rows["bucket"].to_numpy().astype(np.uint64) << 32
    return buckets.repeat(np.diff(offsets)) | slots.view("<u4"), counts, offsets
