"""Exact column profiling and referential integrity checks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from threadlens.functions.base import quoted
from threadlens.functions.numbers import null_as_zero
from threadlens.operators.columns import union_by_name
from threadlens.operators.groups import pivot_counts


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null, empty string, distinct and top-value counts.

    The table is scanned once. It is unpivoted into one value column per data type, so values are
    compared exactly and duplicates are aggregated before the shuffle.
    """
    dtypes = dict(df.dtypes)
    value_columns = {
        dtype: f"slot_{i}" for i, dtype in enumerate(dict.fromkeys(dtypes.values()))
    }
    cell_structs = [
        struct(
            lit(index).alias("number"),
            *(
                (
                    col(quoted(name)) if dtype == column_type else lit(None).cast(dtype)
                ).alias(value_column)
                for dtype, value_column in value_columns.items()
            ),
        )
        for index, (name, column_type) in enumerate(dtypes.items())
    ]
    value_counts_df = (
        df.select(inline(array(*cell_structs)))
        .groupBy("number", *value_columns.values())
        .count()
    )
    # A zero-count row keeps each column in the result when the table is empty.
    placeholders_df = df.sparkSession.range(len(dtypes), numPartitions=1).select(
        col("id").cast("int").alias("number"), lit(0).alias("count")
    )
    count = col("count")
    non_null_count = coalesce(
        *(when(isnotnull(name), count) for name in value_columns.values())
    )
    is_empty = (
        col(value_columns["string"]) == "" if "string" in value_columns else lit(False)
    )
    return (
        union_by_name([value_counts_df, placeholders_df])
        .groupBy(lit(list(dtypes))[col("number")].alias("column_name"))
        .agg(
            F.sum(count).alias("total_rows"),
            F.sum(count - null_as_zero(non_null_count)).alias("null_rows"),
            F.sum(when(is_empty, count).otherwise(0)).alias("empty_rows"),
            F.count(non_null_count).alias("distinct_values"),
            null_as_zero(F.max(non_null_count)).alias("top_value_rows"),
        )
    )


def audit_foreign_keys(
    ids: DataFrame, foreign_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per foreign key with counts of null, matched and orphaned values.

    ``ids`` and each foreign key are single-column DataFrames. All are counted by value in one
    aggregation, avoiding a join that a hot key could skew.
    """
    pivot_columns = {"known": 0} | {
        f"link_{index}": index for index in range(1, len(foreign_keys) + 1)
    }
    values_df = union_by_name(
        df.toDF("value").withColumn("origin", lit(index))
        for index, df in enumerate([ids, *foreign_keys.values()])
    )
    is_null = col("value").isNull()
    is_matched = ~is_null & (col("known") > 0)
    is_orphan = ~is_null & (col("known") == 0)
    metrics = [
        struct(
            lit(name).alias("link"),
            null_as_zero(F.sum(when(is_null, ref_count))).alias("null_rows"),
            null_as_zero(F.sum(when(is_matched, ref_count))).alias("matched_rows"),
            null_as_zero(F.sum(when(is_orphan, ref_count))).alias("orphan_rows"),
            count_if(is_orphan & (ref_count > 0)).alias("orphan_ids"),
        )
        for name, ref_count in zip(foreign_keys, map(col, list(pivot_columns)[1:]))
    ]
    value_counts_df = pivot_counts(values_df, ["value"], "origin", pivot_columns)
    return value_counts_df.agg(array(*metrics).alias("findings")).select(
        inline("findings")
    )
