"""Jobs that reconcile the posts table with its mirror in another system."""

from pyspark.sql import Column, DataFrame, SparkSession

from threadlens.operators.compare import align_schemas, diff_by_key, diff_rows
from threadlens.operators.fingerprints import (
    differing_buckets,
    range_buckets,
    estimate_bucket_span,
)
from threadlens.sources.tables import read_tables

_COMPARED_TABLES = ("posts", "posts_mirror")

# The mirror keeps these columns in their original types and the counters as doubles.
_SAME_TYPE_COLUMNS = ("id", "post_type_id", "creation_date", "owner_user_id", "title")
_COUNTER_COLUMNS = ("comment_count", "view_count", "score")
_POSTS_PER_BUCKET = 8


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose counts differ between posts and the mirror, ignoring counter columns."""
    tables = _read_compared_tables(spark, data_dir, *_SAME_TYPE_COLUMNS)
    return diff_rows(*tables, sides=_COMPARED_TABLES, buckets=_id_range_bucket)


def table_diff_coerced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose counts differ between posts and the mirror, coercing counter types."""
    tables = _read_compared_tables(
        spark, data_dir, *_SAME_TYPE_COLUMNS, *_COUNTER_COLUMNS
    )
    return diff_rows(
        *tables, sides=_COMPARED_TABLES, coerce=True, buckets=_id_range_bucket
    )


def table_diff_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, extra, duplicated or changed posts in the mirror, listing changed columns."""
    tables = _read_compared_tables(
        spark, data_dir, *_SAME_TYPE_COLUMNS, *_COUNTER_COLUMNS
    )
    return diff_by_key(*tables, "id", _id_range_bucket).withColumnRenamed(
        "copy_rows", "mirror_rows"
    )


def mirror_ranges_to_resend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find id ranges of about eight posts where the mirror differs, using only fingerprints."""
    tables = align_schemas(
        *_read_compared_tables(spark, data_dir, *_SAME_TYPE_COLUMNS, *_COUNTER_COLUMNS),
        coerce=True
    )
    mismatched_ranges = differing_buckets(*tables, _id_range_bucket(tables[0]))
    return mismatched_ranges.toDF("first_id", "post_rows", "mirror_rows")


def _id_range_bucket(posts: DataFrame) -> Column:
    """Bucket by id range. Both tables are roughly sorted by id, which aids map-side aggregation."""
    return range_buckets("id", estimate_bucket_span(posts, "id", _POSTS_PER_BUCKET))


def _read_compared_tables(
    spark: SparkSession, data_dir: str, *columns: str
) -> list[DataFrame]:
    return [
        table.select(*columns)
        for table in read_tables(spark, data_dir, *_COMPARED_TABLES)
    ]
