"""Keyed stateful operators whose per-batch cost does not depend on the stream's history.

No watermark is set, because late rows must always be counted. State therefore grows with the number
of keys and is kept in Spark's on-disk state store, where each batch accesses only its own keys.
Rows are pre-aggregated map-side so that many duplicates or versions of one key do not cause skew.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    instr,
    lit,
    lpad,
    shiftright,
    struct,
    substr,
    to_json,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from threadlens.workers import ship_library

# IDs increase over time, so grouping 2**8 consecutive IDs per state entry avoids most Python calls.
_BLOCK_BITS = 8


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, emitting the first occurrence. Rows sharing a key must be equal."""
    return _pre_aggregate(stream, stream.columns).dropDuplicates(list(keys))


def track_versions(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Emit a changelog of each key's current row, the one with the highest ``order_by`` values.

    A new current row is emitted with ``sign`` 1 and the row it replaces is retracted with -1, so
    signed sums over the changelog equal sums over the current rows. Stale and duplicate rows are
    ignored. The ``order_by`` columns, where nulls sort lowest, and the first key must be integers.
    """
    # Encode each version as a sortable string so Python can compare rows without parsing them.
    version = concat(*map(_to_sortable_hex, order_by), to_json(struct("*")))
    versions = stream.select(
        shiftright(keys[0], _BLOCK_BITS).alias("block"),
        to_json(struct(*keys)).alias("key"),
        version.alias("version"),
    )
    blocks = _pre_aggregate(versions, ["block", "key"]).groupBy("block")
    changes = blocks.applyInPandasWithState(
        _update_version_state,
        "version string, sign int",
        "keys array<string>, versions array<string>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    row = from_json(
        substr("version", instr("version", "{")), stream.schema.toNullable()
    )
    return changes.select(row.alias("row"), "sign").select("row.*", "sign")


def _pre_aggregate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reduce each Arrow batch to one row per key, taking the maximum of each non-key column."""
    ship_library(df.sparkSession)
    return df.mapInArrow(
        partial(_pre_aggregate_batches, list(keys)), df.schema.toNullable()
    )


def _pre_aggregate_batches(
    keys: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        value_columns = batch.column_names[len(keys) :]
        groups = pa.Table.from_batches([batch]).group_by(keys, use_threads=False)
        aggregated = groups.aggregate([(name, "max") for name in value_columns])
        reordered = aggregated.select(
            [*keys, *(f"{name}_max" for name in value_columns)]
        )
        yield from reordered.rename_columns(batch.column_names).to_batches()


def _to_sortable_hex(number: Column) -> Column:
    unsigned = number.cast("long").bitwiseXOR(lit(-(2**63)))
    return coalesce(lpad(F.hex(unsigned), 16, "0"), lit("-"))


def _update_version_state(
    _block: tuple, arrived: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    current_versions = dict(zip(*state.get)) if state.exists else {}
    updates: dict[str, str] = {}
    for pdf in arrived:
        for key, version in zip(pdf["key"], pdf["version"]):
            if version > updates.get(key, current_versions.get(key, "")):
                updates[key] = version
    if updates:
        retractions = [
            current_versions[key] for key in updates if key in current_versions
        ]
        current_versions |= updates
        state.update((list(current_versions), list(current_versions.values())))
        signs = [-1] * len(retractions) + [1] * len(updates)
        yield pd.DataFrame(
            {"version": [*retractions, *updates.values()], "sign": signs}
        )
