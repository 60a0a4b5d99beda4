"""Grouped operators that pre-aggregate before shuffling, so no task holds an entire group."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from threadlens.functions.base import ColumnOrName, as_column
from threadlens.operators.columns import alias_all
from threadlens.operators.joins import lookup


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    sample_from: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Add group-level aggregates to each row. Null keys form their own group.

    A window function gives the same result, but sends all rows of a group through one task.
    See :func:`lookup` for ``packed``.
    """
    aggregates_df = df.groupBy(*keys).agg(*alias_all(aggregates))
    return lookup(
        df,
        aggregates_df,
        keys,
        "left",
        match_nulls=True,
        sample_from=sample_from,
        packed=packed,
    )


def rows_at_max(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Return the rows with the maximum value of ``column`` in each group, including ties."""
    with_max_df = with_group_aggregates(
        df, keys, {"_largest": F.max(column)}, sample_from
    )
    return with_max_df.filter(col(column) == col("_largest")).drop("_largest")


def compute_group_shares(
    df: DataFrame, group: Sequence[str], member: Sequence[str]
) -> DataFrame:
    """Compute each group member's row ``count`` and ``share`` of the group total."""
    counts_df = df.groupBy(*group, *member).count()
    totals_df = with_group_aggregates(
        counts_df, group, {"_total": F.sum("count")}, sample_from=df
    )
    return totals_df.withColumn("share", col("count") / col("_total")).drop("_total")


def pivot_counts(
    df: DataFrame, keys: Sequence[str], label: ColumnOrName, columns: Mapping[str, Any]
) -> DataFrame:
    """Count each group's rows per label in a single pass, returning 0 for missing labels.

    ``columns`` maps each output column name to the label it counts.
    """
    counts = {name: count_if(col("_label") == value) for name, value in columns.items()}
    return (
        df.withColumn("_label", as_column(label)).groupBy(*keys).agg(*alias_all(counts))
    )


def sum_by(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all other columns, preserving their names."""
    sums = {name: F.sum(name) for name in df.columns if name not in keys}
    return df.groupBy(*keys).agg(*alias_all(sums))
