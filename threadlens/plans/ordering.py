"""Sorting, ranking and window aggregation jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, when

from threadlens.functions.dates import in_years
from threadlens.functions.forum import PANDEMIC, is_answer, is_question
from threadlens.operators.colocated import with_key_aggregates
from threadlens.operators.groups import with_group_aggregates
from threadlens.operators.ranking import first_per_group, number_rows, top_rows
from threadlens.sources.tables import read_bucketed_table, read_table


def window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment with the total score of all comments on its post."""
    columns = ["id", "post_id", "score"]
    aggregates = {"comments_total_score": F.sum("score")}
    if bucketed := read_bucketed_table(spark, data_dir, "comments", "post_id"):
        return with_key_aggregates(
            bucketed.transform(lambda df: df.select(columns)), aggregates
        )
    comments = read_table(spark, data_dir, "comments").select(columns)
    return with_group_aggregates(comments, ["post_id"], aggregates)


def window_max_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the post's max pandemic comment score to each pandemic comment; other comments get 0."""
    in_pandemic = in_years("creation_date", PANDEMIC.during)
    comments = read_table(spark, data_dir, "comments").select(
        "id", "post_id", "score", in_pandemic.alias("during")
    )
    with_max = with_group_aggregates(
        comments, ["post_id", "during"], {"best": F.max("score")}
    )
    max_score = when(col("during"), col("best")).otherwise(0)
    return with_max.select(
        "id", "post_id", "score", max_score.alias("during_max_score")
    )


def top_row_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring answer to each question, breaking ties by lowest id."""
    answers = (
        read_table(spark, data_dir, "posts")
        .filter(is_answer() & col("parent_id").isNotNull() & col("score").isNotNull())
        .select(
            "parent_id",
            col("id").alias("answer_id"),
            "score",
            "owner_user_id",
            "creation_date",
        )
    )
    return first_per_group(answers, ["parent_id"], [desc("score"), "answer_id"])


def sort_single_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort users by descending reputation, with nulls last."""
    users = read_table(spark, data_dir, "users").select(
        "id", "display_name", "reputation"
    )
    # Most users share the lowest reputation; adding id to the sort key avoids partition skew.
    return users.orderBy(desc_nulls_last("reputation"), "id")


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers to questions by descending score, then descending views."""
    posts = read_table(spark, data_dir, "posts")
    questions = posts.filter(is_question()).select("id", "score", "view_count")
    sort_keys = [desc_nulls_last("score"), desc_nulls_last("view_count"), "id"]
    return number_rows(questions, sort_keys)


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-scoring posts of any type."""
    posts = read_table(spark, data_dir, "posts").select("id", "post_type_id", "score")
    return top_rows(posts, [desc_nulls_last("score"), "id"], k=100)
