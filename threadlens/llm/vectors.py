"""Utilities for reading embedding tables."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, size, struct, when


def deduplicate_vectors(embeddings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per ``vec_id``, with its ``embedding`` as ``vector`` and any ``extra_cols``.

    ``vector`` is null if the embedding is null, empty or zero, contains a null or non-finite
    component, or has a null id. For duplicate ids, the row with the greatest valid vector is kept.
    """
    is_valid = expr("""vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
        AND forall(embedding, x -> abs(x) < double('inf'))""")
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    typed = embeddings.select(col("vec_id").cast("long"), embedding, *extra_cols)
    row = struct(when(is_valid, col("embedding")).alias("vector"), *extra_cols)
    return (
        typed.groupBy("vec_id").agg(F.max(row).alias("row")).select("vec_id", "row.*")
    )


def most_common_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common ``vector`` dimension and its count, or (1, 0) with no vectors."""
    dim_counts = (
        vectors.filter("vector IS NOT NULL")
        .groupBy(size("vector").alias("length"))
        .count()
    )
    return tuple(dim_counts.orderBy(desc("count"), desc("length")).first() or (1, 0))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a float64 matrix with one row per list."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow and underflow. Rows must be non-zero."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
