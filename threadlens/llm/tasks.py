"""Helpers for running NumPy code in Spark tasks and materializing results to scratch storage."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from threadlens.llm.arrays import runs
from threadlens.operators.joins import lookup
from threadlens.operators.sizing import repartition_small_input
from threadlens.session import session_settings
from threadlens.sources.scratch import materialize
from threadlens.workers import ship_library

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 4 * 2**20
_ROW_OVERHEAD_BYTES = 64
_BATCH_LIMIT_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def prepare_workers(spark: SparkSession) -> None:
    """Add this library to the executors' Python path and cap the Arrow batch size.

    Without a session-level limit, Spark buffers several copies of a 64 MB batch per task.
    """
    if spark.conf.get(_BATCH_LIMIT_SETTING, None) is None:
        spark.conf.set(_BATCH_LIMIT_SETTING, SLICE_BYTES * 3 // 4)
    ship_library(spark)


def sanitize_text(name: str = "text") -> Column:
    """Cast a column to string, replacing null with empty text and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def select_texts_to_score(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the full sanitized ``text``, repartitioning small inputs."""
    return repartition_small_input(
        docs.select(col("doc_id").cast("long"), sanitize_text())
    )


def score_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.RecordBatch],
    schema: str,
    with_rows: bool,
) -> DataFrame:
    """Score texts with ``func``, returning ``doc_id``, an optional ``row`` struct and the scores.

    Only the texts and scores are serialized to and from Python; the input rows stay in the JVM.
    """

    def score(texts: pa.Array) -> pa.Array:
        slices = slice_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [func(batch["text"]).to_struct_array() for batch in slices]
        )

    prepare_workers(docs.sparkSession)
    # Spark may evaluate a deterministic UDF twice: once for a filter and again for the projection.
    scores = arrow_udf(score, f"struct<{schema}>").asNondeterministic()(sanitize_text())
    passthrough_cols = [
        col("doc_id").cast("long"),
        *([struct("*").alias("row")] if with_rows else []),
    ]
    df = repartition_small_input(docs if with_rows else docs.select("doc_id", "text"))
    return (
        df.select(*passthrough_cols, scores.alias("found"))
        .select("*", "found.*")
        .drop("found")
    )


def slice_batches(batches: Iterable[pa.RecordBatch], text: str = "text") -> Batches:
    """Split batches into slices of about ``SLICE_BYTES`` of text. A single text is never split."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[text]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        for start, end in runs((np.cumsum(sizes) - sizes) // SLICE_BYTES):
            yield batch.slice(start, end - start)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    text: str = "text",
) -> DataFrame:
    """Like :func:`map_batches`, but slice batches to limit memory use that grows with text size."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, text)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that every group fits in task memory."""
    prepare_workers(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda table: func(table), schema)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and let Spark clean up its shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)


def split_groups(
    df: DataFrame,
    keys: Sequence[str],
    member_col: str,
    weight_col: str,
    limit: int,
    salt_col: str,
) -> DataFrame:
    """Salt skewed groups so that each subgroup's total weight is at most about ``limit``."""
    salt_counts = df.groupBy(*keys).agg(
        ceil(F.sum(weight_col) / limit).alias("_pieces")
    )
    skewed_groups = stored(salt_counts.filter("_pieces > 1"), "heavy-groups")
    salt = pmod(xxhash64(member_col, lit(salt_col)), coalesce("_pieces", lit(1)))
    return (
        lookup(df, skewed_groups, keys, "left")
        .withColumn(salt_col, salt)
        .drop("_pieces")
    )
