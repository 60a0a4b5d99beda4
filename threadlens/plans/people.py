"""Analyses of user activity, location and retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    when,
    year,
)

from threadlens.functions.dates import format_year
from threadlens.functions.forum import is_answer, is_question
from threadlens.functions.text import normalize_label
from threadlens.operators import tallies
from threadlens.operators.columns import union_by_name
from threadlens.operators.groups import sum_by
from threadlens.operators.ranking import top_per_group
from threadlens.plans.merges import count_negative_votes
from threadlens.sources.scratch import materialize
from threadlens.sources.tables import read_table, read_tables


def union_user_activity(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Union ``user_id`` and ``creation_date`` from posts and comments where both are non-null."""
    post_activity = posts.select(col("owner_user_id").alias("user_id"), "creation_date")
    activity = post_activity.union(comments.select("user_id", "creation_date"))
    return activity.filter(isnotnull("user_id") & isnotnull("creation_date"))


def count_contributions(
    users: DataFrame,
    posts: DataFrame,
    comments: DataFrame,
    badges: DataFrame,
    *post_metrics: str
) -> DataFrame:
    """Return post, comment and badge totals for every user, defaulting to 0.

    ``post_metrics`` names additional columns of ``posts`` to sum per author. The three tables are
    unioned and summed in one aggregation, so only one row per user reaches the join.
    """
    contributions = [
        posts.select(
            col("owner_user_id").alias("user_id"),
            is_question().cast("int").alias("questions"),
            is_answer().cast("int").alias("answers"),
            when(is_question(), col("view_count")).alias("question_views"),
            *post_metrics,
        ),
        comments.selectExpr("user_id", "1 AS comments", "score AS comment_score"),
        badges.selectExpr("user_id", "1 AS badges"),
    ]
    totals = sum_by(union_by_name(contributions), "user_id")
    user_names = users.select(col("id").alias("user_id"), "display_name")
    return user_names.join(totals, "user_id", "left").fillna(0)


def build_user_profiles(
    users: DataFrame,
    posts: DataFrame,
    comments: DataFrame,
    votes: DataFrame,
    badges: DataFrame,
) -> DataFrame:
    """Build one row per user with contribution counts and engagement metrics."""
    negative_vote_counts = count_negative_votes(votes).withColumnRenamed(
        "post_id", "id"
    )
    posts_with_votes = posts.join(negative_vote_counts, "id", "left")
    return count_contributions(
        users, posts_with_votes, comments, badges, "negative_votes"
    ).select(
        "user_id",
        "display_name",
        "questions",
        "answers",
        "question_views",
        "comments",
        "comment_score",
        "badges",
        "negative_votes",
    )


def sum_yearly_views(questions: DataFrame) -> DataFrame:
    """Aggregate ``questions`` and ``total_views`` by author and integer year."""
    return (
        questions.filter(isnotnull("creation_date") & isnotnull("owner_user_id"))
        .groupBy(
            year("creation_date").alias("year"), col("owner_user_id").alias("user_id")
        )
        .agg(count("*").alias("questions"), F.sum("view_count").alias("total_views"))
    )


def rank_users_per_year(users: DataFrame, posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` users per year by total views of the questions they asked that year."""
    user_names = users.select(col("id").alias("user_id"), "display_name")
    authors = sum_yearly_views(posts.filter(is_question())).join(user_names, "user_id")
    top_users = top_per_group(
        authors, ["year"], [desc_nulls_last("total_views"), "user_id"], k
    )
    return top_users.withColumn("year", format_year("year")).select(
        "year", "position", "user_id", "display_name", "questions", "total_views"
    )


def measure_view_concentration(posts: DataFrame) -> DataFrame:
    """Compute three yearly metrics of how concentrated question views are among authors."""
    author_views = sum_yearly_views(
        posts.filter(is_question() & (col("view_count") > 0))
    )
    metrics = {
        "authors": tallies.size,
        "total_views": tallies.total,
        "top_ten_share": tallies.top_k_share(10),
        "authors_for_half": tallies.fewest_for_half,
        "gini": tallies.gini,
    }
    yearly_metrics = tallies.reduce_groups(
        author_views, ["year"], "total_views", metrics
    )
    return yearly_metrics.withColumn("year", format_year("year"))


def sum_views_by_location(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Aggregate users, questions and views by normalized location.

    Pre-aggregates by raw location, so normalization runs once per distinct value, not per user.
    """
    question_totals = (
        posts.filter(is_question())
        .groupBy(col("owner_user_id").alias("id"))
        .agg(count("*").alias("questions"), F.sum("view_count").alias("total_views"))
    )
    per_user = users.selectExpr("id", "location", "1 AS users").join(
        question_totals, "id", "left"
    )
    per_raw_location = sum_by(per_user.drop("id").fillna(0), "location")
    return sum_by(
        per_raw_location.withColumn("location", normalize_label("location")), "location"
    )


def compute_cohort_retention(
    users: DataFrame, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Compute yearly retention per signup-year cohort, counting users who posted or commented."""
    user_cohorts = users.filter(isnotnull("creation_date")).select(
        col("id").alias("user_id"), year("creation_date").alias("cohort")
    )
    cohort_sizes = user_cohorts.groupBy("cohort").agg(count("*").alias("cohort_users"))
    active_years = (
        union_user_activity(posts, comments)
        .select("user_id", year("creation_date").alias("year"))
        .distinct()
    )
    return (
        active_years.join(user_cohorts, "user_id")
        .filter(col("year") >= col("cohort"))
        .groupBy("cohort", (col("year") - col("cohort")).alias("years_since"))
        .agg(count("*").alias("active_users"))
        .join(
            broadcast(cohort_sizes), "cohort"
        )  # Safe to broadcast: one row per calendar year
        .withColumn("retention", col("active_users") / col("cohort_users"))
        .withColumn("cohort", format_year("cohort"))
    )


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each user's activity and engagement profile from all five tables."""
    tables = read_tables(
        spark, data_dir, "users", "posts", "comments", "votes", "badges"
    )
    return materialize(build_user_profiles(*tables), "user-profiles")


def top_users_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users per year by question views."""
    return rank_users_per_year(*read_tables(spark, data_dir, "users", "posts"))


def view_concentration_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how unevenly each year's question views are distributed across authors."""
    return measure_view_concentration(read_table(spark, data_dir, "posts"))


def views_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum question views by the author's self-reported location."""
    return sum_views_by_location(*read_tables(spark, data_dir, "users", "posts"))


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each signup cohort that is active in each year since signup."""
    return compute_cohort_retention(
        *read_tables(spark, data_dir, "users", "posts", "comments")
    )
