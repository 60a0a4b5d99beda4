"""Grouped aggregation jobs. All of them use map-side partial aggregation before the shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    isnotnull,
    isnull,
    try_divide,
    year,
)

from threadlens.functions.dates import format_year, year_text
from threadlens.functions.forum import PANDEMIC, is_negative, is_question
from threadlens.functions.numbers import arg_max, strict_sum
from threadlens.operators import tallies
from threadlens.operators.groups import pivot_counts, rows_at_max, compute_group_shares
from threadlens.operators.ranking import first_per_group
from threadlens.operators.skew import find_hot_keys
from threadlens.plans.report import sum_comment_scores
from threadlens.schemas import DOWN_VOTE, FAVORITE_VOTE, UP_VOTE
from threadlens.sources.tables import read_table


def count_votes_by_post_and_period(votes: DataFrame) -> DataFrame:
    """Count ``negative_votes`` per post and pandemic period, omitting periods with none."""
    return (
        votes.filter(is_negative())
        .groupBy("post_id", PANDEMIC.of_time("creation_date").alias("period"))
        .agg(count("*").alias("negative_votes"))
    )


def count_by_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count badge awards per year. Awards with a null date form their own group."""
    badges = read_table(spark, data_dir, "badges")
    return badges.groupBy(year_text("date").alias("year")).agg(
        count("*").alias("awards")
    )


def count_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative votes per post and pandemic period."""
    return count_votes_by_post_and_period(read_table(spark, data_dir, "votes"))


def reaggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each post's per-period negative votes into a period count, maximum and total."""
    counts = count_votes_by_post_and_period(read_table(spark, data_dir, "votes"))
    return counts.groupBy("post_id").agg(
        count("*").alias("periods"),
        F.max("negative_votes").alias("worst_period_votes"),
        F.sum("negative_votes").alias("negative_votes"),
    )


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comment count and total comment score for each post."""
    return sum_comment_scores(read_table(spark, data_dir, "comments"))


def max_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asker's highest view count and highest score per view."""
    questions = read_table(spark, data_dir, "posts").filter(is_question())
    return questions.groupBy("owner_user_id").agg(
        F.max("view_count").alias("most_views"),
        F.max(try_divide("score", "view_count")).alias("best_score_per_view"),
    )


def first_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exported rows per award id, keeping the user and name shared by its duplicates."""
    badges = read_table(spark, data_dir, "badges")
    return badges.groupBy("id").agg(
        first("user_id").alias("user_id"),
        first("name").alias("name"),
        count("*").alias("copies"),
    )


def argmax_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asker's most viewed question, breaking ties by lowest id."""
    questions = read_table(spark, data_dir, "posts").filter(is_question())
    return questions.groupBy("owner_user_id").agg(
        arg_max("id", by="view_count").alias("post_id"),
        F.max("view_count").alias("view_count"),
    )


def pivot_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot votes into up, down and favourite counts per voted post, defaulting to 0."""
    types = {"up_votes": UP_VOTE, "down_votes": DOWN_VOTE, "favorites": FAVORITE_VOTE}
    return pivot_counts(
        read_table(spark, data_dir, "votes"), ["post_id"], "vote_type_id", types
    )


def share_of_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vote type's count and share of all votes per year."""
    votes = read_table(spark, data_dir, "votes").withColumn(
        "year", year("creation_date")
    )
    return compute_group_shares(votes, group=["year"], member=["vote_type_id"]).select(
        format_year("year").alias("year"),
        "vote_type_id",
        col("count").alias("votes"),
        "share",
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate comments on all columns."""
    return read_table(spark, data_dir, "comments").distinct()


def distinct_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate awards by user and badge name, keeping the first recorded (lowest id)."""
    return first_per_group(
        read_table(spark, data_dir, "badges"), ["user_id", "name"], ["id"]
    )


def join_back_on_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most frequently earned badges, including ties."""
    badges = read_table(spark, data_dir, "badges").filter(col("user_id").isNotNull())
    award_counts = badges.groupBy("user_id", "name").agg(count("*").alias("awards"))
    return rows_at_max(award_counts, ["user_id"], "awards", sample_from=badges)


def aggregate_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's total score and h-index by passing reducers to ``reduce_groups``."""
    posts = read_table(spark, data_dir, "posts")
    posts = posts.filter(isnotnull("owner_user_id") & isnotnull("score"))
    reducers = {"score_total": tallies.total, "h_index": tallies.h_index}
    keys = ["owner_user_id"]
    return tallies.reduce_groups(
        posts, keys, "score", reducers, hot=find_hot_keys(posts, keys)
    )


def sum_null_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each asker's views in two ways: skipping nulls and propagating nulls."""
    questions = read_table(spark, data_dir, "posts").filter(is_question())
    return questions.groupBy("owner_user_id").agg(
        count("*").alias("questions"),
        count_if(isnull("view_count")).alias("missing_views"),
        F.sum("view_count").alias("total_skipping"),
        strict_sum("view_count").alias("total_propagating"),
    )
