"""Choose join strategies and partitioning from Spark's DataFrame size estimates."""

from pyspark.sql import DataFrame

_MIN_TASK_BYTES = 128 * 1024
_MAX_TASK_BYTES = 128 * 1024 * 1024
# A row of IDs takes a few bytes in Parquet but about 100 bytes in a join's hash table.
_DECOMPRESSION_FACTOR = 32


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, without reading any data."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame, packed: bool = False) -> bool:
    """Return whether the DataFrame is within the broadcast threshold, so a join needs no shuffle.

    Spark uses the on-disk size. Set ``packed`` for highly compressed data, such as IDs and counts,
    to use the estimated in-memory size instead.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) * (_DECOMPRESSION_FACTOR if packed else 1) <= threshold


def shuffle_if_large(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint unless the decompressed data is small enough to broadcast."""
    return rows if fits_broadcast(rows, packed=True) else rows.hint("merge")


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if a few small files would leave cores idle."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(rows)
    num_partitions = min(cores, size_bytes // _MIN_TASK_BYTES)
    if size_bytes >= cores * _MAX_TASK_BYTES or num_partitions <= max(
        len(rows.inputFiles()), 1
    ):
        return rows
    return rows.repartition(num_partitions)
