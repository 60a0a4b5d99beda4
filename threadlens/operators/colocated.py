"""Aggregate and join bucketed tables without shuffling their rows.

Each bucket is processed independently, with no exchange. Rows with hot keys are not shuffled
either: they join to a broadcast of one row per hot key, with at most four hot keys per bucket.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col

from threadlens.functions.base import quoted
from threadlens.operators.columns import alias_all, rename
from threadlens.operators.joins import require_equal_types
from threadlens.sources.buckets import BucketedTable

_JOIN_TYPES = ("inner", "left", "semi", "anti")
_RIGHT_KEY = "_their_key"


def with_key_aggregates(
    table: BucketedTable, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add per-key aggregates to every row. Null keys form one group."""
    key = col(quoted(table.key))
    key_window = Window.partitionBy(key)
    result = table.bucketed.withColumns(
        {name: agg.over(key_window) for name, agg in aggregates.items()}
    )
    if not table.hot:
        return result
    hot_aggregates = broadcast(
        table.spread.groupBy(key.alias(_RIGHT_KEY)).agg(*alias_all(aggregates))
    )
    hot_rows = table.spread.join(hot_aggregates, key.eqNullSafe(col(_RIGHT_KEY))).drop(
        _RIGHT_KEY
    )
    return result.union(hot_rows)


def are_colocated(source: BucketedTable | None, table: BucketedTable | None) -> bool:
    """Return True if all matches of each bucketed source row are in the same ``table`` bucket."""
    return bool(source and table and source.buckets == table.buckets and not table.hot)


def lookup_in_buckets(
    source: BucketedTable, table: BucketedTable, how: str = "inner"
) -> DataFrame:
    """Join ``source`` to a colocated lookup table that has few rows per key."""
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {', '.join(_JOIN_TYPES)}, not {how!r}")
    if not are_colocated(source, table):
        raise ValueError(
            "the table must have as many buckets as the rows, and no hot keys"
        )
    require_equal_types(source.bucketed, table.bucketed, {source.key: table.key})
    lookup_df = rename(table.bucketed, {table.key: _RIGHT_KEY})
    condition = col(quoted(source.key)) == col(_RIGHT_KEY)
    result = source.bucketed.join(lookup_df, condition, how)
    if source.hot:
        hot_lookup_df = broadcast(lookup_df.filter(source.hot.includes([_RIGHT_KEY])))
        result = result.union(source.spread.join(hot_lookup_df, condition, how))
    return result.drop(_RIGHT_KEY)
