"""Custom Python aggregations, using plain functions or combiners with mergeable state.

A plain function receives all of a group's values. They are shuffled as (value, count) pairs, so
low-cardinality data, such as a billion votes over a few thousand dates, stays cheap. Values stream
through the task in sorted order, and high-cardinality groups spill to the shared directory.
A :class:`Combiner` also parallelizes the work within a group. Its partial aggregation runs
map-side, and only the resulting states are shuffled.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    lead,
    spark_partition_id,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from threadlens.operators.value_lists import PagedValues
from threadlens.sources.scratch import create_mounted_scratch_dir
from threadlens.workers import ship_library

_Batches = Iterator[pa.RecordBatch]

# Groups with up to this many values are passed as a list; larger ones are passed as PagedValues.
MAX_LIST_LENGTH = 2**20
# A task aggregates its buffered input as soon as it reaches either limit.
_MAX_BATCH_ROWS = 2**20
_MAX_BATCH_BYTES = 32 * 2**20
# Each group's partial states are merged in this many buckets before the final merge.
_MERGE_BUCKETS = 256
_TYPE_INFERENCE_SAMPLES = ([1], [1, 2], [2, 2, 5], [1, 2, 4, 8])


@dataclass(frozen=True)
class PythonReducer:
    """An aggregation that receives all of a group's values, sorted ascending with nulls last.

    ``returns`` is the SQL return type. By default, it is inferred by running on sample values.
    """

    function: Callable[[Sequence], Any]
    returns: str | None = None

    def __call__(self, values: Sequence) -> Any:
        return _call_or_none(self.function, values, is_empty=not len(values))


@dataclass(frozen=True)
class Combiner:
    """A three-phase aggregation for groups of any size.

    ``partial`` converts a possibly empty list of some of a group's values into a picklable state.
    ``merge`` combines two states, and ``finish`` converts the final state into the result, which
    must not depend on partitioning or order. See :class:`PythonReducer` for ``returns``.

    If ``takes_series`` is set, ``partial`` receives a pandas Series instead of a list. Use this to
    apply pandas or NumPy to a group too large for one task. To aggregate multiple columns, wrap
    them in a struct, whose values are passed as dictionaries.
    """

    partial: Callable[[Any], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any] = lambda state: state
    returns: str | None = None
    takes_series: bool = False

    def __call__(self, values: Sequence) -> Any:
        return self.finish(self.start(pa.array(list(values))))

    def start(self, values: pa.Array) -> Any:
        """Compute the partial state for ``values``. Nulls do not coerce integers to floats."""
        if self.takes_series:
            return self.partial(values.to_pandas(integer_object_nulls=True))
        return self.partial(values.to_pylist())


def apply_python_reducers(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    rules: Mapping[str, PythonReducer],
    keep_nulls: bool,
) -> DataFrame:
    """Apply each reducer to every group's values, returning one row per group."""
    count = F.count("*" if keep_nulls else column).alias("_rows")
    value_counts_df = df.groupBy(*keys, col(column).alias("_value")).agg(count)
    if not keys:
        # A global aggregation must return one row even if the input is empty.
        value_counts_df = value_counts_df.union(df.sparkSession.sql("SELECT NULL, 0L"))
    window = Window.partitionBy(*keys).orderBy(asc_nulls_last("_value"))
    sorted_df = value_counts_df.withColumn(
        "_is_last", lead("_rows").over(window).isNull()
    )
    result_schema = _infer_result_schema(
        rules, value_counts_df.schema["_value"].dataType
    )
    spill_dir = create_mounted_scratch_dir(df.sparkSession)
    batch_fn = partial(
        _reduce_sorted_batches, list(rules.values()), result_schema, spill_dir
    )
    return _map_batches(sorted_df, keys, batch_fn, result_schema)


def apply_combiners(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    rules: Mapping[str, Combiner],
    keep_nulls: bool,
) -> DataFrame:
    """Apply each combiner, returning one row per group. Only partial states are shuffled."""
    # All of a task's states share a merge bucket, so a retry can safely batch its rows differently.
    merge_bucket = (spark_partition_id() % _MERGE_BUCKETS).alias("_lane")
    values_df = df.select(*keys, merge_bucket, col(column).alias("_value"))
    result_schema = _infer_result_schema(rules, values_df.schema["_value"].dataType)
    combiners = list(rules.values())
    bucket_keys = [*keys, "_lane"]
    state_fields = {"_state": pa.binary()}
    collect_states = collect_list("_state").alias("_states")
    states_df = _map_batches(
        values_df,
        bucket_keys,
        partial(_start, combiners, keep_nulls),
        pa.schema(state_fields),
    )
    buckets_df = states_df.groupBy(*bucket_keys).agg(collect_states).drop("_lane")
    merged_df = _map_batches(
        buckets_df,
        keys,
        partial(_merge_state_batches, combiners),
        pa.schema(state_fields),
    )
    groups_df = merged_df.groupBy(*keys).agg(collect_states)
    return _map_batches(
        groups_df,
        keys,
        partial(_finalize_batches, combiners, result_schema),
        result_schema,
    )


def _map_batches(
    df: DataFrame,
    key_columns: Sequence[str],
    batch_fn: Callable[[_Batches], _Batches],
    added_schema: pa.Schema,
) -> DataFrame:
    ship_library(df.sparkSession)
    fields = [
        *df.select(*key_columns).schema,
        *from_arrow_schema(added_schema, prefer_timestamp_ntz=True),
    ]
    return df.mapInArrow(batch_fn, StructType(fields).toNullable())


def _infer_result_schema(
    rules: Mapping[str, PythonReducer | Combiner], value_type: DataType
) -> pa.Schema:
    def infer_return_type(name: str, rule: PythonReducer | Combiner) -> pa.DataType:
        arrow_type = to_arrow_type(value_type)
        int_type = pa.int32() if pa.types.is_date32(arrow_type) else pa.int64()
        message = (
            f"cannot tell what type the rule {name} returns; state it with returns="
        )
        try:
            results = [
                rule(pa.array(sample, int_type).cast(arrow_type).to_pylist())
                for sample in _TYPE_INFERENCE_SAMPLES
            ]
            inferred_type = pa.array(results).type
        except Exception as error:
            raise TypeError(message) from error
        if pa.types.is_null(inferred_type):
            raise TypeError(message)
        return inferred_type

    return pa.schema(
        (
            name,
            (
                to_arrow_type(DataType.fromDDL(rule.returns))
                if rule.returns
                else infer_return_type(name, rule)
            ),
        )
        for name, rule in rules.items()
    )


def _reduce_sorted_batches(
    rules: Sequence[PythonReducer],
    results: pa.Schema,
    spill_dir: str | None,
    batches: _Batches,
) -> _Batches:
    """Reduce the groups that end in each batch, carrying any incomplete group into the next."""
    group = PagedValues(spill_dir)
    for batch in batches:
        values = batch["_value"].to_pylist()
        counts = batch["_rows"].to_pylist()
        result_rows = []
        last_indices = pc.indices_nonzero(batch["_is_last"])
        offsets = [0, *(index + 1 for index in last_indices.to_pylist())]
        for start, end in pairwise(offsets):
            with closing(group):
                group.extend(values[start:end], counts[start:end])
                fits_in_list = len(group) <= MAX_LIST_LENGTH
                result_rows.append(
                    [rule(list(group) if fits_in_list else group) for rule in rules]
                )
            group = PagedValues(spill_dir)
        group.extend(values[offsets[-1] :], counts[offsets[-1] :])
        keys = (
            batch.drop_columns(["_value", "_rows"])
            .take(last_indices)
            .drop_columns("_is_last")
        )
        yield _append_result_columns(keys, result_rows, results)


def _start(rules: Sequence[Combiner], keep_nulls: bool, batches: _Batches) -> _Batches:
    def build_pickled_states(values: pa.Array) -> bytes:
        inputs = values if keep_nulls or not values.null_count else values.drop_null()
        return cloudpickle.dumps((len(inputs), [rule.start(inputs) for rule in rules]))

    for table in _coalesce_batches(batches):
        key_table = table.drop_columns("_value")
        group_indices = _group_row_indices(key_table)
        values = table["_value"].take(group_indices.values).combine_chunks()
        states = (
            build_pickled_states(values[start:end])
            for start, end in pairwise(group_indices.offsets.tolist())
        )
        group_keys = key_table.take(
            group_indices.values.take(group_indices.offsets[:-1])
        )
        yield from group_keys.append_column(
            "_state", pa.array(states, pa.binary())
        ).to_batches()


def _group_row_indices(keys: pa.Table) -> pa.ListArray:
    """Return the row indices of each group.

    Arrow cannot group by nested keys, so they are pickled first. If equal keys serialize
    differently, their states are still merged after the shuffle.
    """

    def encode_key(key: pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
        is_nested = pa.types.is_nested(key.type)
        return (
            pa.array(map(pickle.dumps, key.to_pylist()), pa.binary())
            if is_nested
            else key
        )

    columns = {
        f"key_{index}": encode_key(key) for index, key in enumerate(keys.columns)
    }
    indexed_table = pa.table(columns | {"row": np.arange(len(keys))})
    groups = indexed_table.group_by(list(columns), use_threads=False).aggregate(
        [("row", "list")]
    )
    return groups["row_list"].combine_chunks()


def _merge_state_batches(rules: Sequence[Combiner], batches: _Batches) -> _Batches:
    for batch in batches:
        merged = (
            cloudpickle.dumps(_merge_states(rules, states))
            for states in batch["_states"].to_pylist()
        )
        yield batch.append_column("_state", pa.array(merged, pa.binary())).drop_columns(
            "_states"
        )


def _finalize_batches(
    rules: Sequence[Combiner], results: pa.Schema, batches: _Batches
) -> _Batches:
    def finalize_group(pickled_states: list[bytes]) -> list:
        value_count, states = _merge_states(rules, pickled_states)
        return [
            _call_or_none(rule.finish, state, not value_count)
            for rule, state in zip(rules, states)
        ]

    for batch in batches:
        result_rows = list(map(finalize_group, batch["_states"].to_pylist()))
        yield _append_result_columns(
            batch.drop_columns("_states"), result_rows, results
        )


def _merge_states(
    rules: Sequence[Combiner], pickled_states: Sequence[bytes]
) -> tuple[int, list]:
    """Merge pickled partial states into a total value count and one state per combiner."""

    def merge(left: tuple[int, list], right: tuple[int, list]) -> tuple[int, list]:
        return left[0] + right[0], [
            rule.merge(a, b) for rule, a, b in zip(rules, left[1], right[1])
        ]

    if not pickled_states:
        return 0, [rule.start(pa.array([])) for rule in rules]
    return reduce(merge, map(pickle.loads, pickled_states))


def _call_or_none(function: Callable[[Any], Any], argument: Any, is_empty: bool) -> Any:
    """Call ``function``, returning None if it is undefined for an empty group (e.g. a mean)."""
    try:
        return function(argument)
    except (ValueError, LookupError, ZeroDivisionError):
        if not is_empty:
            raise
        return None


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in filter(len, batches):
        buffer.append(batch)
        num_rows = num_rows + len(batch)
        num_bytes = num_bytes + batch.nbytes
        if num_rows >= _MAX_BATCH_ROWS or num_bytes >= _MAX_BATCH_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows, num_bytes = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _append_result_columns(
    keys: pa.RecordBatch, result_rows: list[list], results: pa.Schema
) -> pa.RecordBatch:
    result_columns = (
        _to_arrow_array([row[i] for row in result_rows], dtype)
        for i, dtype in enumerate(results.types)
    )
    return pa.record_batch(
        [*keys.columns, *result_columns], names=[*keys.column_names, *results.names]
    )


def _to_arrow_array(values: list, dtype: pa.DataType) -> pa.Array:
    if pa.types.is_floating(dtype):
        values = [None if value is None else float(value) for value in values]
    # Casting to an integer type rejects fractional values; direct construction would truncate them.
    return (
        pa.array(values).cast(dtype)
        if pa.types.is_integer(dtype)
        else pa.array(values, dtype)
    )
