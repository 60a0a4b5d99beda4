"""Locate differences between two tables without shuffling full rows.

Rows are bucketed by value. A bucket's fingerprint is its row count and the sum of its 64-bit row
hashes. The sum is independent of row order and partitioning and, unlike XOR, accounts for duplicate
rows. Buckets with equal fingerprints contain the same rows, with a collision probability of one in
2**64 per bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    lit,
    pmod,
    to_json,
    try_subtract,
    try_sum,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from threadlens.functions.base import quoted
from threadlens.operators.bloom import build_filter, fits_in_filter
from threadlens.sources.scratch import materialize_and_measure

_HASH_HALVES = {"low": "_hash & 4294967295", "high": "shiftrightunsigned(_hash, 32)"}
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_DEFAULT_BUCKETS = 2**16
# Up to this fraction of differing buckets, shuffling their rows is cheaper than another scan.
_MAX_DIFFERING_FRACTION = 1 / 4
# With up to this many numeric or date columns, a row shuffles about as cheaply as a hash and count.
_MAX_NARROW_COLUMNS = 6


def hash_buckets(rows: DataFrame, buckets: int = _DEFAULT_BUCKETS) -> Column:
    """Return a bucket ID expression that hashes all columns of any table.

    Most rows can be pruned when there are far fewer differing rows than buckets.
    """
    return pmod(F.hash(*_hashable_columns(rows)), lit(buckets))


def range_buckets(key: str, span: int) -> Column:
    """Bucket an integer key into ranges of ``span`` values, identified by their lower bounds.

    The bucket count grows with the table. If the data is roughly sorted by the key, each bucket is
    aggregated before the shuffle. Null keys share a bucket.
    """
    value = col(quoted(key))
    return try_subtract(value, pmod(value, lit(span)))


def estimate_bucket_span(rows: DataFrame, key: str, rows_per_bucket: int) -> int:
    """Estimate the key range width, including gaps, that averages ``rows_per_bucket`` rows."""
    min_key, max_key, count = rows.agg(
        *(agg_fn(quoted(key)) for agg_fn in (F.min, F.max, F.count))
    ).first()
    return rows_per_bucket * ((max_key - min_key) // count + 1 if count else 1)


def differing_buckets(left: DataFrame, right: DataFrame, bucket: Column) -> DataFrame:
    """Return each ``bucket`` whose fingerprints differ, with its ``left_rows`` and ``right_rows``.

    The tables must have the same columns and types, in the same order.
    """
    signed_df = _union_with_sign(
        left, right, bucket.alias("bucket"), _row_hash(left).alias("_hash")
    )
    sign = col("_sign")
    fingerprints = signed_df.groupBy("bucket").agg(
        count_if(sign > 0).alias("left_rows"),
        count_if(sign < 0).alias("right_rows"),
        *(
            try_sum(sign * expr(half_expr)).alias(name)
            for name, half_expr in _HASH_HALVES.items()
        ),
    )
    # A sum is null on overflow, so its bucket falls back to row-by-row comparison.
    match_condition = "left_rows = right_rows AND low <=> 0 AND high <=> 0"
    return fingerprints.filter(f"NOT ({match_condition})").drop(*_HASH_HALVES)


def prune_equal_buckets(
    left: DataFrame, right: DataFrame, bucket: Column
) -> tuple[DataFrame, DataFrame]:
    """Remove matching buckets from both tables without changing their diff.

    Differing buckets are selected with a Bloom filter, whose false positives are retained on both
    sides. If there are too many buckets for the filter, the tables are returned unchanged.
    """
    return _filter_to_buckets(
        left,
        right,
        bucket,
        *_materialize_bucket_ids(differing_buckets(left, right, bucket)),
    )


def prune_equal_rows(
    left: DataFrame, right: DataFrame, buckets: int = _DEFAULT_BUCKETS
) -> tuple[DataFrame, DataFrame]:
    """Prune matching rows like :func:`prune_equal_buckets`, for tables with no known sort order.

    Hash buckets are tried first, since each task emits at most one fingerprint per bucket. On a
    large table, even a tiny fraction of differing rows makes every bucket differ. The fallback
    treats each distinct row as a bucket and shuffles only its hash and its left-minus-right count.
    """
    bucket = hash_buckets(left, buckets)
    bucket_ids_df, bucket_count = _materialize_bucket_ids(
        differing_buckets(left, right, bucket)
    )
    if bucket_count > _MAX_DIFFERING_FRACTION * buckets and not _is_narrow(left):
        bucket = _row_hash(left)
        grouped = _union_with_sign(left, right, bucket.alias("bucket")).groupBy(
            "bucket"
        )
        bucket_ids_df, bucket_count = _materialize_bucket_ids(
            grouped.agg(F.sum("_sign").alias("surplus")).filter("surplus <> 0")
        )
    return _filter_to_buckets(left, right, bucket, bucket_ids_df, bucket_count)


def _materialize_bucket_ids(buckets_df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the bucket IDs and return them with their count."""
    bucket_ids_df = buckets_df.select(col("bucket").alias("_bucket"))
    materialized_df, metrics = materialize_and_measure(
        bucket_ids_df, "differing-buckets", buckets=F.count("*")
    )
    return materialized_df, metrics["buckets"]


def _filter_to_buckets(
    left: DataFrame,
    right: DataFrame,
    bucket: Column,
    bucket_ids_df: DataFrame,
    bucket_count: int,
) -> tuple[DataFrame, DataFrame]:
    if not bucket_count:
        return left.limit(0), right.limit(0)
    if not fits_in_filter(bucket_count):
        return left, right
    bloom_filter = build_filter(bucket_ids_df, ["_bucket"], bucket_count)
    left, right = (
        bloom_filter.keep_likely(df.withColumn("_bucket", bucket), ["_bucket"]).drop(
            "_bucket"
        )
        for df in (left, right)
    )
    return left, right


def _union_with_sign(left: DataFrame, right: DataFrame, *columns: Column) -> DataFrame:
    return left.select(*columns, lit(1).alias("_sign")).union(
        right.select(*columns, lit(-1))
    )


def _is_narrow(rows: DataFrame) -> bool:
    dtypes = [field.dataType for field in rows.schema]
    return len(dtypes) <= _MAX_NARROW_COLUMNS and all(
        isinstance(dtype, AtomicType)
        and not isinstance(dtype, (StringType, BinaryType))
        for dtype in dtypes
    )


def _row_hash(rows: DataFrame) -> Column:
    return xxhash64(*_hashable_columns(rows))


def _hashable_columns(rows: DataFrame) -> list[Column]:
    """Return hash inputs with explicit null flags and JSON-encoded nested values.

    Spark's hash functions would otherwise skip nulls and flatten nested values.
    """
    hash_inputs = []
    for field in rows.schema:
        value = col(quoted(field.name))
        is_atomic = isinstance(field.dataType, AtomicType)
        hash_inputs += [
            value.isNull(),
            value if is_atomic else to_json(array(value), _LOSSLESS_JSON_OPTIONS),
        ]
    return hash_inputs
