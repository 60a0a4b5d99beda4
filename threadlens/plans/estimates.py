"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    struct,
    year,
)

from threadlens.functions.dates import month_start, month_text, format_year, year_text
from threadlens.functions.forum import PANDEMIC, Periods, is_negative, is_question
from threadlens.plans.people import union_user_activity
from threadlens.sources.tables import read_table, read_tables

# 2**15 registers: 16 KB per sketch and a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15

# A quantile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000

# A frequent-items sketch of this size overcounts by less than 1/37,000 of its input row count.
_MAX_TRACKED_POSTS = 98_000
_HEAVY_HITTER_DIVISOR = 10_000
_SKETCH_MERGE_TASKS = 256


def sketch_active_users(
    posts: DataFrame, comments: DataFrame, time_bucket: Column
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the users who posted or commented per ``time_bucket``."""
    return (
        union_user_activity(posts, comments)
        .groupBy(time_bucket.alias("span"))
        .agg(hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_active_users(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Estimate distinct active users by month, year and overall by merging monthly sketches."""
    monthly_sketches = sketch_active_users(
        posts, comments, month_start("creation_date")
    )
    rollup_keys = array(month_text("span"), year_text("span"), lit("all"))
    return (
        monthly_sketches.select(explode(rollup_keys).alias("span"), "sketch")
        .groupBy("span")
        .agg(hll_union_agg("sketch").alias("sketch"))
        .select("span", _estimate_union_size("sketch", "sketch").alias("active_users"))
    )


def estimate_yearly_overlap(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of active users for each pair of active years."""
    yearly_sketches = sketch_active_users(posts, comments, year("creation_date"))
    # The list holds one fixed-size sketch per calendar year, regardless of the number of users.
    collected = yearly_sketches.agg(
        sort_array(collect_list(struct("span", "sketch"))).alias("years")
    )
    later_years = F.slice("years", col("place") + 2, size("years"))
    pairs = collected.select("years", posexplode("years").alias("place", "a")).select(
        "a", explode(later_years).alias("b")
    )
    union_size = _estimate_union_size("a.sketch", "b.sketch")
    intersection_size = (
        _estimate_union_size("a.sketch", "a.sketch")
        + _estimate_union_size("b.sketch", "b.sketch")
        - union_size
    )
    return pairs.select(
        format_year("a.span").alias("year_a"),
        format_year("b.span").alias("year_b"),
        union_size.alias("either_users"),
        greatest(least(intersection_size, union_size), lit(0)).alias("both_users"),
    )


def estimate_view_quantiles(posts: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of question views per year."""
    fractions = {"p50_views": 0.5, "p90_views": 0.9, "p99_views": 0.99}
    quantiles = percentile_approx(
        "view_count", list(fractions.values()), _PERCENTILE_ACCURACY
    )
    return (
        posts.filter(is_question() & isnotnull("view_count"))
        .groupBy(year("creation_date").alias("year"))
        .agg(
            count("*").alias("questions"),
            *(quantiles[index].alias(name) for index, name in enumerate(fractions)),
        )
        .withColumn("year", format_year("year"))
    )


def estimate_most_voted_posts(
    votes: DataFrame, periods: Periods = PANDEMIC
) -> DataFrame:
    """Find heavy hitters: posts with at least 1/10,000 of a period's negative votes.

    The sketch never undercounts, so there are no false negatives, but posts just below the
    threshold may be reported. Sketches are merged in two stages so no single task merges them all.
    """
    negative_votes = votes.filter(is_negative() & isnotnull("post_id")).select(
        periods.of_time("creation_date").alias("period"),
        "post_id",
        pmod(spark_partition_id(), lit(_SKETCH_MERGE_TASKS)).alias("merger"),
    )
    sketches = negative_votes.groupBy("period", "merger").agg(
        count("*").alias("votes"),
        expr(f"approx_top_k_accumulate(post_id, {_MAX_TRACKED_POSTS})").alias("sketch"),
    )
    merged = sketches.groupBy("period").agg(
        F.sum("votes").alias("votes"),
        expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_POSTS})").alias("sketch"),
    )
    # A reported post's true count exceeds half the threshold, which bounds the number of results.
    top_posts = expr(f"approx_top_k_estimate(sketch, {2 * _HEAVY_HITTER_DIVISOR})")
    return (
        merged.select(
            "period", "votes", inline(top_posts).alias("post_id", "negative_votes")
        )
        .filter(col("negative_votes") * _HEAVY_HITTER_DIVISOR >= col("votes"))
        .drop("votes")
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active users per month, per year and overall."""
    return estimate_active_users(*read_tables(spark, data_dir, "posts", "comments"))


def approx_yearly_user_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap in active users for each pair of years."""
    return estimate_yearly_overlap(*read_tables(spark, data_dir, "posts", "comments"))


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of question views per year."""
    return estimate_view_quantiles(read_table(spark, data_dir, "posts"))


def approx_most_voted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter posts by negative votes in each pandemic period."""
    return estimate_most_voted_posts(read_table(spark, data_dir, "votes"))


def _estimate_union_size(left_sketch: str, right_sketch: str) -> Column:
    """Estimate the number of distinct users in the union of two sketches.

    A single sketch's estimate depends on input row order, but a union's does not. To get a
    deterministic estimate for one sketch, union it with itself.
    """
    return hll_sketch_estimate(hll_union(left_sketch, right_sketch))
