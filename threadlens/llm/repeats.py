"""Exact substring deduplication across a corpus (Lee et al., 2022).

A byte window is a duplicate if the suffix starting there shares a prefix of that length with a
neighbour in the suffix array. Instead of building one corpus-wide array, windows are sharded by
their :mod:`anchors <threadlens.llm.anchors>` so that equal windows are co-located, and each task
sorts one shard with :mod:`external induced sorting <threadlens.llm.induced_sort>`. Text with only
unique anchors is never sent to a shard, and a shard gets at most two copies of any text segment.

Initially all anchors of a passage share one partition key (``home``), chosen from the texts that
contain it, so the passage is shuffled in one piece. Segments under a skewed key that exceeds the
shard size are repartitioned by longer anchors, each its own key, and finally by individual windows.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    least,
    left,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from threadlens.llm.anchors import anchor_windows
from threadlens.llm.arrays import flatten_bytes, sizes_to_offsets, expand_segments
from threadlens.llm.disk_queue import SpillWorkspace
from threadlens.llm.induced_sort import MAX_PREFIX_LENGTH, sort_suffixes
from threadlens.llm.tasks import (
    Batches,
    slice_batches,
    map_partitions,
    map_texts,
    stored,
)
from threadlens.operators.joins import lookup
from threadlens.operators.sizing import repartition_small_input
from threadlens.sources.scratch import create_mounted_scratch_dir

_SPANS_SCHEMA = "spans array<struct<start: int, end: int>>"
# Shard alphabet: 0 is the final sentinel, 1 terminates each segment, and byte values start at 2.
_SEPARATOR = 1
_ALPHABET_SIZE = 258
_MIN_SHARD_BYTES = 2**18


class _ShardingStrategy(NamedTuple):
    """Anchor slack (window length minus anchor length) and whether to co-locate whole passages."""

    slack: int
    by_passage: bool


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 200,
    shard_bytes: int = 2 * 2**20,
    queue_items: int = 2**18,
    spill_dir: str | None = None,
) -> DataFrame:
    """Remove from each ``text`` every ``length``-byte substring that is repeated in the corpus.

    Texts are compared as UTF-8 bytes, with null treated as empty. Matches may overlap or fall in
    the same text but never span texts, and every occurrence is removed. Returns one row per input
    row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (zero-based ``start``, exclusive
    ``end``) and the ``kept`` bytes, which may start or end mid-character. Ids are not used for
    matching, so they may be null or duplicated; a duplicate row is another occurrence of its text.

    Each task sorts about ``shard_bytes`` and buffers ``queue_items`` tuples per queue in memory.
    The rest spills to ``spill_dir``, which defaults to the shared scratch directory. If that
    default is not a mounted file system, spills stay in memory, at about 20 times ``shard_bytes``.
    """
    if not 0 < length <= MAX_PREFIX_LENGTH:
        raise ValueError(
            f"length must be between 1 and {MAX_PREFIX_LENGTH}, not {length}"
        )
    text = coalesce(col("text").cast("string"), lit("")).cast("binary")
    texts = repartition_small_input(
        docs.select(col("doc_id").cast("long"), text.alias("text"))
    )
    keyed_texts = texts.withColumn("key", _digest("text"))
    workspace = SpillWorkspace(
        spill_dir or create_mounted_scratch_dir(docs.sparkSession), queue_items
    )
    strategies = [
        _ShardingStrategy(length * 3 // 4, True),
        _ShardingStrategy(length // 2, False),
        _ShardingStrategy(0, False),
    ]
    spans = _RepeatFinder(length, shard_bytes, workspace).repeated_spans(
        keyed_texts, strategies
    )
    with_spans = lookup(keyed_texts, spans, ["key"], "left").drop("key")
    return map_texts(
        with_spans,
        _remove_spans,
        f"doc_id long, n_bytes long, {_SPANS_SCHEMA}, kept binary",
    )


@dataclass(frozen=True)
class _RepeatFinder:
    length: int
    shard_bytes: int
    workspace: SpillWorkspace

    def repeated_spans(
        self, texts: DataFrame, strategies: list[_ShardingStrategy]
    ) -> DataFrame:
        """Return the ``key`` and exact duplicate ``spans`` of each ``text`` that has any."""
        strategy, *fallbacks = strategies
        texts = texts.select("key", "text")
        segments = stored(self._shared_stretches(texts, strategy), "stretches")
        segment_counts = segments.groupBy(
            "home", col("digest").alias("key"), "text"
        ).count()
        capped_copies = explode(
            array_repeat("text", least("count", lit(2)).cast("int"))
        )
        candidates = stored(
            segment_counts.select("home", "key", capped_copies.alias("text")), "dealt"
        )
        sizes = candidates.groupBy("home").agg(
            F.sum(octet_length("text")).alias("bytes")
        )
        skewed_keys = stored(
            sizes.filter(col("bytes") > self.shard_bytes).drop("bytes"), "crowded"
        )
        if fallbacks and not skewed_keys.isEmpty():
            repeats = self._sort_in_shards(
                lookup(candidates, skewed_keys, ["home"], "anti")
            ).union(
                self.repeated_spans(
                    lookup(candidates, skewed_keys, ["home"], "semi"), fallbacks
                )
            )
        else:
            repeats = self._sort_in_shards(candidates)
        with_offsets = lookup(
            segments.select("key", "offset", "digest"), repeats, {"digest": "key"}
        )
        span = struct(
            *((col(name) + col("offset")).alias(name) for name in ("start", "end"))
        )
        exploded = with_offsets.select("key", "offset", inline("spans"))
        return stored(
            exploded.groupBy("key").agg(collect_set(span).alias("spans")), "spans"
        )

    def _shared_stretches(
        self, texts: DataFrame, strategy: _ShardingStrategy
    ) -> DataFrame:
        """Extract candidate duplicate segments whose windows share a partition key (``home``)."""
        schema = (
            "key binary, start int, windows int, anchor long, may_repeat_inside boolean"
        )
        find_runs = partial(_find_anchors_batch, self.length, strategy.slack)
        runs = stored(map_texts(texts, find_runs, schema), "anchors")
        partition_key = F.min(xxhash64("key")) if strategy.by_passage else col("anchor")
        is_shared = (count("*") > 1) | bool_or("may_repeat_inside")
        anchors = runs.groupBy("anchor").agg(
            partition_key.alias("home"), is_shared.alias("is_shared")
        )
        shared_anchors = stored(anchors.filter("is_shared").drop("is_shared"), "homes")
        run = struct("start", "windows", "home", "may_repeat_inside")
        sorted_runs = sort_array(collect_set(run)).alias("runs")
        shared_runs = stored(
            lookup(runs, shared_anchors, ["anchor"]).groupBy("key").agg(sorted_runs),
            "runs",
        )
        schema = "key binary, offset int, home long, text binary"
        segments = map_texts(
            lookup(texts, shared_runs, ["key"]),
            partial(_extract_runs, self.length),
            schema,
        )
        return segments.withColumn("digest", _digest("text"))

    def _sort_in_shards(self, segments: DataFrame) -> DataFrame:
        n_bytes = segments.agg(F.sum(octet_length("text"))).first()[0] or 0
        cores = segments.sparkSession.sparkContext.defaultParallelism
        n_shards = max(
            n_bytes // self.shard_bytes + 1, min(n_bytes // _MIN_SHARD_BYTES, cores)
        )
        shards = segments.repartition(n_shards, "home").drop("home")
        search = partial(search_shard, self.length, self.workspace)
        return stored(
            map_partitions(shards, search, f"key binary, {_SPANS_SCHEMA}").distinct(),
            "repeats",
        )


def search_shard(length: int, workspace: SpillWorkspace, batches: Batches) -> Batches:
    """Yield the ``key`` and duplicate ``spans`` of each ``text`` with repeats in this shard."""
    schema = pa.schema({"key": pa.binary(), "text": pa.binary()})
    with workspace.file() as spill_file:
        size = 1
        with pa.ipc.new_stream(spill_file, schema) as writer:
            for batch in slice_batches(batches):
                writer.write_batch(batch.cast(schema))
                size += len(flatten_bytes(batch["text"])[0]) + len(batch)

        def read_spilled_batches():
            """Yield each spilled batch with its bytes, offsets and slice of the shard."""
            spill_file.seek(0)
            end = 0
            for batch in pa.ipc.open_stream(spill_file):
                data, offsets = flatten_bytes(batch["text"])
                yield batch, data, offsets, slice(
                    end, end := end + len(data) + len(batch)
                )

        symbols = workspace.array(size, np.uint16)
        for _, data, offsets, shard_slice in read_spilled_batches():
            symbols[shard_slice] = np.insert(
                data + np.uint16(_SEPARATOR + 1), offsets[1:], _SEPARATOR
            )
        is_repeated, last_position = workspace.array(size, bool), size - 1
        suffixes = sort_suffixes(
            symbols, _ALPHABET_SIZE, length, workspace, descending=True
        )
        for positions, lcp in suffixes:
            matches, previous = np.flatnonzero(lcp == length), np.append(
                last_position, positions
            )
            is_repeated[positions[matches]] = is_repeated[previous[matches]] = True
            last_position = positions[-1]
        for batch, _, offsets, shard_slice in read_spilled_batches():
            yield _merge_windows_into_spans(
                batch["key"], offsets, is_repeated[shard_slice], length
            )


def _merge_windows_into_spans(
    keys: pa.Array, offsets: np.ndarray, is_repeated: np.ndarray, length: int
) -> pa.RecordBatch:
    """Merge repeated windows into spans, dropping windows that run past the end of their text."""
    sizes = np.diff(offsets)
    text_starts = offsets + np.arange(len(offsets))
    n_windows = np.maximum(sizes - length + 1, 0)
    mask_lengths = np.column_stack([n_windows, sizes + 1 - n_windows]).ravel()
    is_valid_repeat = is_repeated & np.tile([True, False], len(sizes)).repeat(
        mask_lengths
    )
    starts, ends = (
        np.flatnonzero(np.diff(is_valid_repeat, prepend=False)).reshape(-1, 2).T
    )
    span_offsets = np.searchsorted(starts, text_starts)
    base = text_starts[:-1].repeat(np.diff(span_offsets))
    spans = _to_span_array(starts - base, ends - base + length - 1, span_offsets)
    return pa.record_batch({"key": keys, "spans": spans}).filter(
        np.diff(span_offsets) > 0
    )


def _digest(col_name: str) -> Column:
    return unhex(left(sha2(col_name, 256), lit(32)))


def _find_anchors_batch(
    length: int, slack: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    runs = anchor_windows(*flatten_bytes(batch["text"]), length, slack)
    return pa.record_batch(
        {
            "key": batch["key"].take(runs.text),
            "start": runs.start.astype(np.int32),
            "windows": runs.windows.astype(np.int32),
            "anchor": runs.anchor,
            "may_repeat_inside": runs.may_repeat_inside,
        }
    )


def _extract_runs(length: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge consecutive runs with the same partition key and extract their bytes.

    Periodic text is left as short segments, most of which are duplicates of each other.
    """
    row_idx, (start, n_windows, partition_key, is_periodic) = _flatten_struct_lists(
        batch["runs"]
    )
    is_boundary = np.ones(len(row_idx) + 1, bool)
    is_boundary[1:-1] = (
        (np.diff(row_idx) > 0)
        | (partition_key[1:] != partition_key[:-1])
        | (np.diff(start) > n_windows[:-1])
    )
    is_boundary[1:-1] |= is_periodic[1:] & is_periodic[:-1]
    is_first = is_boundary[:-1]
    ends = (start + n_windows + length - 1)[is_boundary[1:]]
    texts = batch["text"].to_pylist()
    ranges = zip(row_idx[is_first].tolist(), start[is_first].tolist(), ends.tolist())
    return pa.record_batch(
        {
            "key": batch["key"].take(row_idx[is_first]),
            "offset": start[is_first],
            "home": partition_key[is_first],
            "text": pa.array(
                [texts[i][begin:end] for i, begin, end in ranges], pa.binary()
            ),
        }
    )


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans and remove their bytes from each text."""
    texts, (row_idx, (start, end)) = batch["text"].to_pylist(), _flatten_struct_lists(
        batch["spans"]
    )
    sizes = np.array([len(text) for text in texts], np.int64)
    base = sizes_to_offsets(sizes + 1)[row_idx]
    starts = np.sort(base + start)
    ends = np.sort(base + end)
    is_boundary = np.ones(len(row_idx) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    row_idx = row_idx[is_boundary[1:]]
    starts = (starts - base)[is_boundary[:-1]]
    ends = (ends - base)[is_boundary[1:]]
    span_offsets = np.searchsorted(row_idx, np.arange(len(texts) + 1))
    for i in np.unique(row_idx).tolist():
        row_slice = slice(span_offsets[i], span_offsets[i + 1])
        gaps = zip([0, *ends[row_slice].tolist()], [*starts[row_slice].tolist(), None])
        texts[i] = b"".join(texts[i][gap_start:gap_end] for gap_start, gap_end in gaps)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": sizes,
            "spans": _to_span_array(starts, ends, span_offsets),
            "kept": pa.array(texts, pa.binary()),
        }
    )


def _flatten_struct_lists(lists: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten a column of nullable struct lists into parent row indices and one array per field."""
    row_idx, _ = expand_segments(lists.value_lengths().fill_null(0).to_numpy())
    return row_idx, [np.asarray(field) for field in lists.flatten().flatten()]


def _to_span_array(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    fields = [pa.array(values, pa.int32()) for values in (starts, ends)]
    spans = pa.StructArray.from_arrays(fields, ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)
