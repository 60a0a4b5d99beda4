"""Parallel reader for large CSV files with multiline quoted fields.

A newline ends a record only outside a quoted field, so a task that starts mid-file cannot locate
record boundaries. The first pass therefore collects statistics for each split under both initial
quote states: outside and inside a quoted field. Prefix sums of the splits' quote parities resolve
the actual state, and the second pass assembles lines into records within each task. Only records
that span a split or batch boundary are shuffled. Both passes must see the same splits, so the split
size is pinned against changes in executor count and the passes' line counts are compared.

A quote within an unquoted field, as in ``5" disk``, is a literal and does not affect the quote
state. Files with text after a closing quote, or with an unterminated quoted field, must fall back
to a sequential reader.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    broadcast,
    col,
    collect_list,
    get,
    lit,
    make_valid_utf8,
    max_by,
    min_by,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from threadlens.functions.csv_text import split_raw_fields, unquote
from threadlens.functions.numbers import null_as_zero
from threadlens.session import session_settings
from threadlens.sources.folders import literal_path, path_of
from threadlens.sources.scratch import materialize_and_measure
from threadlens.workers import ship_library

_Batches = Iterator[pa.RecordBatch]

_SPLIT_KEYS = ["file", "start"]
# Unless this is set, Spark derives each scan's split size from the cores currently available.
_MIN_PARTITION_NUM_CONF = "spark.sql.files.minPartitionNum"
_QUOTED_CONTENT_PATTERN = '(?:[^"]|"")*'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",][^,]*)?'
# Match lines that end inside a quoted field, and lines that end a record. Each pair is indexed by
# the initial quote state: 0 for outside a quoted field, 1 for inside.
_OPEN_QUOTE_PATTERNS = (
    f'(?:{_FIELD_PATTERN},)*"{_QUOTED_CONTENT_PATTERN}',
    f'{_QUOTED_CONTENT_PATTERN}(?:"(?:,{_FIELD_PATTERN})*,"{_QUOTED_CONTENT_PATTERN})?',
)
_RECORD_END_PATTERNS = (
    rf"(?:{_FIELD_PATTERN},)*{_FIELD_PATTERN}\r?",
    rf'{_QUOTED_CONTENT_PATTERN}"(?:,{_FIELD_PATTERN})*\r?',
)


def read_in_splits(
    spark: SparkSession, files: Sequence[str], names: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Read uncompressed CSV files as string columns, also returning any unsplittable files.

    ``files`` are URIs as listed by a scan. Files with malformed quoting, or whose header does not
    match ``names``, are returned unparsed. Empty lines are skipped, missing fields become null and
    extra fields are dropped. If a file's header ends in a carriage return, the trailing carriage
    return is stripped from each of its lines.
    """
    min_partitions = (
        spark.conf.get(_MIN_PARTITION_NUM_CONF, None)
        or spark.sparkContext.defaultParallelism
    )
    with session_settings(spark, {_MIN_PARTITION_NUM_CONF: str(min_partitions)}):
        records_df, split_paths = _read_records(spark, files, names)
    fields_df = records_df.select(split_raw_fields("record").alias("fields"))
    columns = (
        unquote(get("fields", index)).alias(name) for index, name in enumerate(names)
    )
    return fields_df.select(*columns), [
        file for file in files if path_of(file) not in split_paths
    ]


def _read_records(
    spark: SparkSession, files: Sequence[str], names: Sequence[str]
) -> tuple[DataFrame, set[str]]:
    """Run both passes and return the raw ``record`` strings and their source file paths."""
    scan = spark.read.text(
        [literal_path(path_of(file)) for file in files], lineSep="\n"
    )
    path = col("_metadata.file_path")
    start = col("_metadata.file_block_start")
    lines = scan.select(
        xxhash64(path).alias("file"),
        start.alias("start"),
        col("value").cast("binary").alias("line"),
        when(start == 0, path).alias("path"),
    )
    ship_library(spark)
    states_df = _resolve_split_states(_collect_split_stats(lines), names)
    splits_df, metrics = materialize_and_measure(
        states_df, "csv-splits", lines=null_as_zero(F.sum("lines"))
    )
    # Collect one row per file and broadcast one per split, the same scale as Spark's scan metadata.
    split_paths = {
        path_of(file)
        for (file,) in splits_df.filter("start = 0").select("path").collect()
    }
    lines_with_state = lines.drop("path").join(
        broadcast(splits_df.drop("path", "lines")), _SPLIT_KEYS
    )
    return _assemble_records(lines_with_state, metrics["lines"]), split_paths


def _collect_split_stats(lines: DataFrame) -> DataFrame:
    """Compute each split's final quote state, record count and validity for both initial states."""
    per_state_fields = (
        "ends_inside array<long>, records array<long>, is_sound array<boolean>"
    )
    schema = f"file long, start long, path string, first_line binary, lines long, {per_state_fields}"
    return lines.mapInArrow(_compute_split_stats_batches, schema)


def _resolve_split_states(stats_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Resolve the initial quote state and record number for each split of a well-formed file.

    This is the split-level equivalent of :func:`_track_quote_state`, which operates on lines.
    """
    file_window = Window.partitionBy("file")
    preceding_splits = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    header = min_by(make_valid_utf8(col("first_line").cast("string")), "start").over(
        file_window
    )
    from_outside = get("ends_inside", 0)
    from_inside = get("ends_inside", 1)
    stats_df = stats_df.withColumn(
        "flips", null_as_zero(F.sum(from_outside).over(preceding_splits))
    )
    reset_offset = null_as_zero(
        F.max(when(from_outside == from_inside, col("flips"))).over(preceding_splits)
    )
    inside = ((col("flips") - reset_offset) % 2).cast("int")
    header_names = transform(
        split_raw_fields(regexp_replace("header", r"\r\z", "")), unquote
    )
    is_well_formed = (
        bool_and(get("is_sound", "inside")).over(file_window)
        & (max_by(get("ends_inside", "inside"), "start").over(file_window) == 0)
        & (header_names == lit(list(names)))
    )
    states_df = stats_df.withColumns({"inside": inside, "header": header}).select(
        *_SPLIT_KEYS,
        "path",
        "lines",
        "inside",
        null_as_zero(F.sum(get("records", "inside")).over(preceding_splits)).alias(
            "number"
        ),
        col("header").endswith("\r").alias("has_returns"),
        is_well_formed.alias("is_sound"),
    )
    return states_df.filter("is_sound").drop("is_sound")


def _assemble_records(lines: DataFrame, expected_line_count: int) -> DataFrame:
    """Assemble lines into data records. Materializing pins them to the first pass's splits."""
    position_fields = "file long, number long, start long, piece long"
    schema = f"{position_fields}, lines long, has_returns boolean, is_whole boolean, text binary"
    fragments_df = lines.mapInArrow(_assemble_record_batches, schema)
    text = make_valid_utf8(col("text").cast("string"))
    normalized_text = when(
        col("has_returns"), regexp_replace(text, r"\r(?=\n|\z)", "")
    ).otherwise(text)
    fragments_df = fragments_df.withColumn("text", normalized_text)
    fragments_df, metrics = materialize_and_measure(
        fragments_df, "csv-records", lines=null_as_zero(F.sum("lines"))
    )
    if metrics["lines"] != expected_line_count:
        message = (
            f"{expected_line_count} lines were surveyed but {metrics['lines']} read"
        )
        raise RuntimeError(
            f"{message}; did the files or the session's split size change meanwhile?"
        )
    fragments_df = fragments_df.filter("number > 0")
    sorted_fragments = sort_array(collect_list(struct("start", "piece", "text"))).alias(
        "parts"
    )
    spanning_df = (
        fragments_df.filter("NOT is_whole")
        .groupBy("file", "number")
        .agg(sorted_fragments)
    )
    reassembled_df = spanning_df.select(array_join("parts.text", "\n"))
    records_df = fragments_df.filter("is_whole").select("text").union(reassembled_df)
    return records_df.filter("text <> ''").toDF("record")


def _compute_split_stats_batches(batches: _Batches) -> _Batches:
    for split_batches in _group_by_split(batches):
        first_row, line_count, inside, record_counts, is_well_formed = (
            None,
            0,
            [0, 1],
            [0, 0],
            [True, True],
        )
        for batch in split_batches:
            first_row, line_count = first_row or batch.take([0]), line_count + len(
                batch
            )
            open_quote_matches = _match_lines(batch, _OPEN_QUOTE_PATTERNS)
            is_valid = open_quote_matches | _match_lines(batch, _RECORD_END_PATTERNS)
            for initial_state in (0, 1):
                ends_inside = _track_quote_state(
                    open_quote_matches, inside[initial_state]
                )
                is_well_formed[initial_state] &= bool(
                    np.append(inside[initial_state], ends_inside[:-1])
                    .choose(is_valid)
                    .all()
                )
                record_counts[initial_state] += np.count_nonzero(ends_inside == 0)
                inside[initial_state] = int(ends_inside[-1])
        stats = {
            "ends_inside": [inside],
            "records": [record_counts],
            "is_sound": [is_well_formed],
        }
        metadata = {name: first_row[name] for name in [*_SPLIT_KEYS, "path"]} | {
            "first_line": first_row["line"]
        }
        yield pa.record_batch(metadata | {"lines": [line_count]} | stats)


def _assemble_record_batches(batches: _Batches) -> _Batches:
    """Concatenate the lines in each batch into complete records or record fragments."""
    for split_batches in _group_by_split(batches):
        for batch_index, batch in enumerate(split_batches):
            if not batch_index:
                inside = batch["inside"][0].as_py()
                record_number = batch["number"][0].as_py()
            ends_inside = _track_quote_state(
                _match_lines(batch, _OPEN_QUOTE_PATTERNS), inside
            )
            record_starts = np.flatnonzero(np.append(True, ends_inside[:-1] == 0))
            is_complete = np.ones(len(record_starts), bool)
            is_complete[0] &= not inside
            is_complete[-1] &= not ends_inside[-1]
            offsets = pa.array(np.append(record_starts, len(batch)), pa.int32())
            yield pa.record_batch(
                {
                    "file": batch["file"].take(record_starts),
                    "number": record_number + np.arange(len(record_starts)),
                    "start": batch["start"].take(record_starts),
                    "piece": np.full(len(record_starts), batch_index),
                    "lines": np.diff(record_starts, append=len(batch)),
                    "has_returns": batch["has_returns"].take(record_starts),
                    "is_whole": is_complete,
                    "text": pc.binary_join(
                        pa.ListArray.from_arrays(offsets, batch["line"]), b"\n"
                    ),
                }
            )
            inside = int(ends_inside[-1])
            record_number = record_number + np.count_nonzero(ends_inside == 0)


def _group_by_split(batches: _Batches) -> Iterator[_Batches]:
    """Group a task's batches by file split, slicing any batch that spans a split boundary."""

    def slice_batches() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            file_ids, starts = (batch[name].to_numpy() for name in _SPLIT_KEYS)
            boundaries = (
                np.flatnonzero(
                    (file_ids[1:] != file_ids[:-1]) | (starts[1:] != starts[:-1])
                )
                + 1
            )
            for begin, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield (file_ids[begin], starts[begin]), batch.slice(begin, end - begin)

    for _, group in groupby(slice_batches(), itemgetter(0)):
        yield map(itemgetter(1), group)


def _match_lines(piece: pa.RecordBatch, patterns: Sequence[str]) -> np.ndarray:
    """Return one boolean mask per pattern, marking the lines that fully match it."""
    masks = (
        pc.match_substring_regex(piece["line"], rf"\A(?:{pattern})\z")
        for pattern in patterns
    )
    return np.stack([mask.to_numpy(zero_copy_only=False) for mask in masks])


def _track_quote_state(open_quote_matches: np.ndarray, inside: int) -> np.ndarray:
    """Return 1 for each line that ends inside a quoted field, given the initial state ``inside``.

    Each line preserves, flips or resets the quote state. A line resets it if it ends in the same
    state regardless of how it starts, in which case earlier flips are discarded.
    """
    from_outside, from_inside = open_quote_matches
    flips = np.cumsum(from_outside)
    reset_offsets = np.where(from_outside == from_inside, flips - from_outside, -inside)
    return (flips - np.maximum.accumulate(reset_offsets)) % 2
