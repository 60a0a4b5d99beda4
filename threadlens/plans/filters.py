"""Row filtering jobs. Rows whose predicate evaluates to null are dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadlens.functions.forum import is_negative, is_question
from threadlens.plans.report import sum_comment_scores
from threadlens.sources.tables import read_table, read_tables


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all questions with their owners and view counts."""
    posts = read_table(spark, data_dir, "posts")
    return posts.filter(is_question()).select("id", "owner_user_id", "view_count")


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all down, offensive and spam votes."""
    votes = read_table(spark, data_dir, "votes")
    return votes.filter(is_negative()).select(
        "id", "post_id", "vote_type_id", "creation_date"
    )


def filter_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts whose title is not null, empty or the placeholder ``NA``."""
    posts = read_table(spark, data_dir, "posts")
    return posts.filter(~col("title").isin("", "NA")).select(
        "id", "post_type_id", "title"
    )


def filter_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts with a negative score and a positive total comment score."""
    posts, comments = read_tables(spark, data_dir, "posts", "comments")
    return (
        posts.select(col("id").alias("post_id"), "score")
        .join(sum_comment_scores(comments), "post_id")
        .filter((col("score") < 0) & (col("comments_total_score") > 0))
    )


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ``posts_mirror`` rows with any null or NaN. Empty strings do not count as missing."""
    return read_table(spark, data_dir, "posts_mirror").dropna(how="any")
