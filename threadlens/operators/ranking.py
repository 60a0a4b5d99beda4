"""Top-k and row numbering. End each sort order with a unique column for deterministic results."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from threadlens.functions.base import ColumnOrName
from threadlens.sources.scratch import checkpoint_partitions

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_ROW_BITS = 33


def top_rows(rows: DataFrame, order: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order``. Each task keeps its top k, avoiding a full sort."""
    return rows.orderBy(*order).limit(k)


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Each input partition contributes at most ``k`` rows per group, which limits skew. Spark does
    this automatically up to a threshold on ``k``; above it, the partial limit is applied explicitly.
    """

    def limit_per_group(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order)
        )
        return df.withColumn(rank_column, row_number).filter(col(rank_column) <= k)

    if k > int(rows.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        with_partition_id_df = rows.withColumn("_source", spark_partition_id())
        rows = limit_per_group(with_partition_id_df, [*keys, "_source"]).drop("_source")
    return limit_per_group(rows, keys)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group by ``order``, with all its columns."""
    return top_per_group(rows, keys, order, 1, "_place").drop("_place")


def number_rows(
    rows: DataFrame, order: Sequence[ColumnOrName], rank_column: str = "position"
) -> DataFrame:
    """Sort the rows and add a global row number as the first column.

    The rows are range-partitioned and checkpointed so that retries cannot change the partition
    boundaries. Each row number is the row's position within its partition plus the sizes of all
    preceding partitions.
    """
    sorted_df = rows.orderBy(*order).withColumn("_slot", monotonically_increasing_id())
    checkpointed_df = checkpoint_partitions(sorted_df)
    partition_id = shiftright("_slot", _ROW_BITS).cast("int")
    sizes = dict(checkpointed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    row_number = partition_offset + col("_slot").bitwiseAND(2**_ROW_BITS - 1)
    return checkpointed_df.select(row_number.alias(rank_column), "*").drop("_slot")
