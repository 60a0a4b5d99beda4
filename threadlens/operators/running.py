"""Running totals and lead values over groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, struct, when

from threadlens.functions.numbers import null_as_zero
from threadlens.operators.columns import alias_all
from threadlens.operators.skew import HotKeys


def compute_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: Column,
    *,
    sums_before: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
    next_order: str | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute running totals per group, sorted by ``order`` ascending with nulls first.

    ``bucket`` splits the sort order into ranges, such as the days of a timestamp, and must be
    non-decreasing in ``order``. One window runs within each bucket and another over one summary row
    per bucket, so no task processes an entire group. If ``hot`` is given, only those groups are
    split, which is cheaper when nearly all groups are small.

    ``sums_before`` adds sums over the group's strictly preceding rows, or 0 if there are none.
    ``totals`` adds sums over the entire group. ``next_order`` names an output column for the
    ``order`` value of the group's next row.
    """
    totals = totals or {}
    should_split = lit(True) if hot is None else hot.includes(keys)
    # Use one struct as both window key and join key, so null keys match and rows shuffle only once.
    bucketed_df = df.withColumn(
        "_piece", struct(*keys, when(should_split, bucket).alias("_number"))
    )
    bucket_window = Window.partitionBy(*keys, "_piece")
    ordered_bucket_window = bucket_window.orderBy(order)
    group_window = Window.partitionBy(*(col("_piece")[key] for key in keys))
    ordered_group_window = group_window.orderBy(col("_piece")["_number"])
    preceding_buckets_window = ordered_group_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    ties_window = ordered_bucket_window.rangeBetween(
        Window.currentRow, Window.currentRow
    )

    bucket_aggs = {}
    cross_bucket_columns = {}
    output_columns = {}
    for name, value in sums_before.items():
        bucket_aggs[name] = F.sum(value)
        cross_bucket_columns[name] = F.sum(name).over(preceding_buckets_window)
        sum_expr = F.sum(null_as_zero(value))
        output_columns[name] = (
            null_as_zero(name)
            + sum_expr.over(ordered_bucket_window)
            - sum_expr.over(ties_window)
        )
    for name, value in totals.items():
        bucket_aggs[name] = F.sum(value)
        cross_bucket_columns[name] = F.sum(name).over(group_window)
        output_columns[name] = coalesce(name, F.sum(value).over(bucket_window))
    if next_order:
        bucket_aggs[next_order] = F.min(order)
        cross_bucket_columns[next_order] = lead(next_order).over(ordered_group_window)
        output_columns[next_order] = coalesce(
            lead(order).over(ordered_bucket_window), next_order
        )

    summary_df = (
        bucketed_df.filter(should_split).groupBy("_piece").agg(*alias_all(bucket_aggs))
    )
    cross_bucket_df = summary_df.select("_piece", *alias_all(cross_bucket_columns))
    return (
        bucketed_df.join(cross_bucket_df, "_piece", "left")
        .withColumns(output_columns)
        .drop("_piece")
    )
