"""Salted inner and outer joins of unaggregated rows, with skew on either or both sides.

The cross product of a hot key's rows is split into a grid of salt cells. Each left row is
replicated across one grid row and each right row across one grid column, so every pair joins in
exactly one cell. A replica that is unmatched in its cell does not mean the key is unmatched, so it
is dropped. Rows of a hot key with no match at all, such as null, are salted but never replicated,
so an outer join returns each of them once.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from threadlens.functions.base import quoted
from threadlens.operators import skew
from threadlens.operators.columns import rename
from threadlens.operators.joins import normalize_join_keys, require_equal_types
from threadlens.operators.sizing import fits_broadcast
from threadlens.session import get_shuffle_partitions
from threadlens.sources.scratch import materialize

_JOIN_TYPES = ("inner", "left", "right", "full")


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Return the rows of ``left.join(right, on, how)``, salting hot keys across multiple tasks.

    ``on`` lists shared key names or maps left names to right names. The join keys come first in the
    result, under their left names and coalesced from both sides. Null keys never match.
    Hot key detection evaluates the key columns of both sides two extra times.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {', '.join(_JOIN_TYPES)}, not {how!r}")
    key_map = normalize_join_keys(on)
    require_equal_types(left, right, key_map)
    keys = list(key_map)
    right = rename(
        right, {right_key: left_key for left_key, right_key in key_map.items()}
    )
    is_small = fits_broadcast(left) and fits_broadcast(right)
    if is_small or (grids := _plan_salt_grids(left, right, keys)) is None:
        return left.join(right, keys, how)

    grid_rows = col("_grid_rows")
    grid_cols = col("_grid_columns")
    salted_left = _salt_and_replicate(
        left, grids, keys, "_left_has_partner", grid_rows, grid_cols, (grid_cols, 1)
    )
    salted_right = _salt_and_replicate(
        right, grids, keys, "_right_has_partner", grid_cols, grid_rows, (1, grid_cols)
    )
    joined = salted_left.join(salted_right, [*keys, "_cell"], how)
    flag_cols = "_left_has_partner", "_right_has_partner"
    left_flag, right_flag = (col(name).eqNullSafe(True) for name in flag_cols)
    return joined.filter(left_flag == right_flag).drop("_cell", *flag_cols)


def _plan_salt_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return a salt grid per hot key (at most four keys per partition), or None if no key is hot.

    Hot keys are detected from a sample. Their rows are then counted exactly, because whether a key
    has a match affects correctness as well as load balancing.
    """
    key_cols = [quoted(key) for key in keys]
    combined_keys = left.select(*key_cols, lit(True).alias("_is_left")).union(
        right.select(*key_cols, lit(False))
    )
    num_partitions = get_shuffle_partitions(left.sparkSession)
    fraction = skew.sample_fraction()
    estimates = _estimate_key_load(
        combined_keys.sample(fraction=fraction, seed=0), key_cols, 1 / fraction
    )
    # The rollup's grand total sorts before the per-key rows.
    is_large = col("_work") >= skew.MIN_HOT_ROWS
    top_loads = (
        estimates.select(
            when(is_large, xxhash64(*key_cols)).otherwise(0).alias("key"), "_work"
        )
        .rollup("key")
        .agg(F.sum("_work").alias("work"))
        .filter("key IS DISTINCT FROM 0")
        .orderBy(desc("work"), asc_nulls_first("key"))
        .take(math.ceil(num_partitions / skew.HOT_KEY_PARTITION_FRACTION) + 1)
    )
    partition_load = top_loads[0].work / num_partitions if top_loads else 0
    if not (
        hot_hashes := [
            key_hash
            for key_hash, load in top_loads[1:]
            if load >= skew.HOT_KEY_PARTITION_FRACTION * partition_load
        ]
    ):
        return None

    exact_loads = _estimate_key_load(
        combined_keys.filter(skew.key_hash_in(keys, hot_hashes)), key_cols, 1
    )
    num_cells = ceil(col("_work") / (skew.SALT_PARTITION_FRACTION * partition_load))
    # Square cells (equal row counts from both sides) minimize replication.
    ideal_grid_rows = F.round(
        sqrt(num_cells * col("_left") / greatest("_right", lit(1)))
    )
    grid_rows = when(
        col("_has_partner"), least(greatest(ideal_grid_rows, lit(1)), num_cells)
    )
    grids = exact_loads.select(
        *(col(name).alias(f"_grid_key_{i}") for i, name in enumerate(key_cols)),
        "_has_partner",
        coalesce(grid_rows, num_cells).cast("int").alias("_grid_rows"),
        coalesce(ceil(num_cells / grid_rows), num_cells)
        .cast("int")
        .alias("_grid_columns"),
    )
    return materialize(grids, "join-grids")


def _estimate_key_load(
    combined_keys: DataFrame, key_cols: Sequence[str], scale: float
) -> DataFrame:
    """Estimate each key's row count per side and its load (input rows plus matched pairs)."""
    left_count = col("_left")
    right_count = col("_right")
    counts = combined_keys.groupBy(*key_cols).agg(
        (count_if("_is_left") * float(scale)).alias("_left"),
        (count_if(~col("_is_left")) * float(scale)).alias("_right"),
    )
    has_match = reduce(
        and_, map(isnotnull, key_cols), (left_count > 0) & (right_count > 0)
    )
    load = (
        left_count
        + right_count
        + when(has_match, left_count * right_count).otherwise(0)
    )
    return counts.withColumns({"_has_partner": has_match, "_work": load})


def _salt_and_replicate(
    df: DataFrame,
    grids: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    num_salts: Column,
    num_replicas: Column,
    strides: tuple[Column | int, Column | int],
) -> DataFrame:
    """Salt each row of a hot key, and replicate it across the grid if the key has a match."""
    conditions = [
        col(quoted(key)).eqNullSafe(col(f"_grid_key_{i}")) for i, key in enumerate(keys)
    ]
    first_cell = coalesce(pmod(skew.row_hash(df), num_salts) * strides[0], lit(0))
    salted = df.join(broadcast(grids), conditions, "left").withColumn(
        "_first", first_cell
    )
    first_cell = col("_first")
    step = lit(strides[1])
    replica_cells = sequence(first_cell, first_cell + (num_replicas - 1) * step, step)
    cells = when(col("_has_partner"), replica_cells).otherwise(array(first_cell))
    input_cols = map(quoted, df.columns)
    return salted.select(
        *input_cols, col("_has_partner").alias(flag_col), explode(cells).alias("_cell")
    )
