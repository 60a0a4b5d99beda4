"""Bucket a site's tables so that per-post joins and aggregations avoid further shuffles."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators.sizing import estimated_bytes
from threadlens.plans.merges import join_multiway
from threadlens.plans.ordering import window_sum
from threadlens.session import run_together
from threadlens.sources.buckets import write_bucketed
from threadlens.sources.scratch import new_scratch_path
from threadlens.sources.tables import read_table, table_path

# Co-locate comments and votes with their posts, and badges with their users.
BUCKET_KEYS = {
    "posts": "id",
    "comments": "post_id",
    "votes": "post_id",
    "users": "id",
    "badges": "user_id",
}

_TARGET_BUCKET_BYTES = 256 * 2**20
_MAX_BUCKETS_KEY = "spark.sql.sources.bucketing.maxBuckets"


def bucket_site(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    num_buckets: int | None = None,
    tables: tuple[str, ...] = tuple(BUCKET_KEYS),
) -> None:
    """Copy tables to a new data directory, all with the same number of buckets.

    The default is one bucket per core or per 256 MB of the largest table, whichever gives more.
    All jobs run unchanged on the new directory and take advantage of bucketing where they can.
    """
    table_dfs = {name: read_table(spark, input_dir, name) for name in tables}
    if num_buckets is None:
        buckets_by_size = (
            max(map(estimated_bytes, table_dfs.values())) // _TARGET_BUCKET_BYTES
        )
        target_buckets = max(buckets_by_size, spark.sparkContext.defaultParallelism)
        num_buckets = min(target_buckets, int(spark.conf.get(_MAX_BUCKETS_KEY)))
    writes = (
        partial(
            write_bucketed,
            df,
            table_path(output_dir, name),
            BUCKET_KEYS[name],
            num_buckets,
        )
        for name, df in table_dfs.items()
    )
    run_together(spark, *writes)


def window_sum_in_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket comments by post id, then sum their scores per post without a shuffle."""
    bucketed_dir = new_scratch_path(spark, "bucketed")
    bucket_site(spark, data_dir, bucketed_dir, tables=("comments",))
    return window_sum(spark, bucketed_dir)


def join_multiway_in_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket comments, posts and users, then join them with comments and posts co-located."""
    bucketed_dir = new_scratch_path(spark, "bucketed")
    bucket_site(spark, data_dir, bucketed_dir, tables=("comments", "posts", "users"))
    return join_multiway(spark, bucketed_dir)
