"""Join jobs. Each either pre-aggregates to one row per join key or salts the hot keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from threadlens.functions.forum import is_answer, is_negative, is_question
from threadlens.operators.balanced_join import balanced_join
from threadlens.operators.colocated import are_colocated, lookup_in_buckets
from threadlens.operators.joins import lookup, suffix_conflicting_columns
from threadlens.plans.report import sum_comment_scores
from threadlens.sources.buckets import BucketedTable
from threadlens.sources.tables import read_bucketed_table, read_table, read_tables

_THREAD_COLUMNS = {
    "comments": ["id", "post_id", "score", "creation_date"],
    "posts": ["id", "owner_user_id", "score", "creation_date"],
    "users": ["id", "creation_date", "display_name"],
}
_JOINED_COLUMNS = [
    "id_comments",
    "post_id",
    "owner_user_id",
    "score_comments",
    "score_posts",
    "creation_date_comments",
    "creation_date_posts",
    "creation_date_users",
    "display_name",
]


def count_negative_votes(votes: DataFrame) -> DataFrame:
    """Count ``negative_votes`` per post, omitting posts that have none."""
    return (
        votes.filter(is_negative() & col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(count("*").alias("negative_votes"))
    )


def join_comment_and_vote_totals(
    comments: DataFrame, votes: DataFrame, how: str
) -> DataFrame:
    """Join per-post comment totals to negative vote counts using join type ``how``."""
    comment_totals = sum_comment_scores(comments.filter(col("post_id").isNotNull()))
    return comment_totals.join(count_negative_votes(votes), "post_id", how)


def join_authors(posts: DataFrame, users: DataFrame, how: str) -> DataFrame:
    """Enrich posts with their author's name and reputation, plus a ``matched`` flag."""
    authors = users.select(
        "id", "display_name", "reputation", lit(True).alias("matched")
    )
    return lookup(posts, authors, {"owner_user_id": "id"}, how).fillna(
        {"matched": False}
    )


def join_posts_and_authors(
    comments: DataFrame, posts: DataFrame, users: DataFrame
) -> DataFrame:
    """Join comments to posts and post authors. Conflicting columns get a table name suffix."""
    comments, posts, users = _disambiguate_columns(comments, posts, users)
    # Join authors to posts first, so the larger comments table is shuffled only once.
    posts_with_authors = lookup(posts, users, {"owner_user_id": "id_users"})
    return lookup(comments, posts_with_authors, {"post_id": "id_posts"}).select(
        _JOINED_COLUMNS
    )


def join_posts_and_authors_bucketed(
    comments: BucketedTable, posts: BucketedTable, users: DataFrame
) -> DataFrame:
    """Join colocated comments and posts without a shuffle, then join the post authors."""
    *renamed_dfs, users = _disambiguate_columns(
        comments.bucketed, posts.bucketed, users
    )
    comment_columns, post_columns = (df.columns for df in renamed_dfs)
    comments = comments.transform(
        lambda df: df.select(_THREAD_COLUMNS["comments"]).toDF(*comment_columns)
    )
    posts = posts.transform(
        lambda df: df.select(_THREAD_COLUMNS["posts"]).toDF(*post_columns), "id_posts"
    )
    comments_with_posts = lookup_in_buckets(comments, posts)
    return lookup(comments_with_posts, users, {"owner_user_id": "id_users"}).select(
        _JOINED_COLUMNS
    )


def full_join_users_and_posts(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Full outer join users to their posts. Each unmatched user or post appears once."""
    user_rows = users.selectExpr("id AS user_id", "display_name", "true AS has_account")
    post_rows = posts.selectExpr("owner_user_id", "id AS post_id", "post_type_id")
    joined = balanced_join(user_rows, post_rows, {"user_id": "owner_user_id"}, "full")
    return joined.fillna({"has_account": False})


def join_comments_and_negative_votes(
    comments: DataFrame, votes: DataFrame, how: str
) -> DataFrame:
    """Join comments to negative votes on post and day.

    Controversial posts skew this many-to-many join, so their keys are salted on both sides.
    """
    day = "date(creation_date) AS day"
    comment_rows = comments.selectExpr(
        "post_id", day, "id AS comment_id", "user_id", "score"
    )
    negative_votes = votes.filter(is_negative()).selectExpr(
        "post_id", day, "id AS vote_id", "vote_type_id"
    )
    return balanced_join(comment_rows, negative_votes, ["post_id", "day"], how)


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return answers that have a known author, with the author's name and reputation."""
    posts, users = read_tables(spark, data_dir, "posts", "users")
    answers = posts.filter(is_answer()).select("id", "owner_user_id", "score")
    return join_authors(answers, users, "inner").drop("matched")


def join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all questions with author details, including those with no matching user."""
    posts, users = read_tables(spark, data_dir, "posts", "users")
    questions = posts.filter(is_question()).select("id", "owner_user_id", "view_count")
    return join_authors(questions, users, "left").select(
        col("id").alias("post_id"),
        col("owner_user_id").alias("user_id"),
        "display_name",
        "reputation",
        "view_count",
        "matched",
    )


def join_using(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comment totals and negative vote counts for posts that have both."""
    return join_comment_and_vote_totals(
        *read_tables(spark, data_dir, "comments", "votes"), how="inner"
    )


def join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comment totals and negative vote counts for posts that have either."""
    return join_comment_and_vote_totals(
        *read_tables(spark, data_dir, "comments", "votes"), how="full"
    )


def join_multiway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each comment to its post and that post's author."""
    comments = read_bucketed_table(spark, data_dir, "comments", "post_id")
    posts = comments and read_bucketed_table(spark, data_dir, "posts", "id")
    if are_colocated(comments, posts):
        return join_posts_and_authors_bucketed(
            comments, posts, read_table(spark, data_dir, "users")
        )
    return join_posts_and_authors(
        *read_tables(spark, data_dir, "comments", "posts", "users")
    )


def users_beside_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join posts to their authors, keeping users with no posts and posts with no author."""
    return full_join_users_and_posts(*read_tables(spark, data_dir, "users", "posts"))


def comments_behind_negative_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all negative votes, with any same-day comments on the post that may explain them."""
    tables = read_tables(spark, data_dir, "comments", "votes")
    return join_comments_and_negative_votes(*tables, how="right")


def _disambiguate_columns(*tables: DataFrame) -> list[DataFrame]:
    """Select the thread columns from comments, posts and users, suffixing conflicting names."""
    projections = zip(_THREAD_COLUMNS.items(), tables)
    return suffix_conflicting_columns(
        {name: df.select(columns) for (name, columns), df in projections}
    )
