"""Analyses of threads, each consisting of a question and its answers."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    when,
    year,
)

from threadlens.functions.dates import seconds_between, format_year
from threadlens.functions.forum import is_answer, is_question
from threadlens.functions.numbers import null_as_zero
from threadlens.operators import tallies
from threadlens.operators.columns import union_by_name
from threadlens.operators.joins import lookup
from threadlens.plans.merges import count_negative_votes
from threadlens.sources.tables import read_table, read_tables


def summarize_threads(
    posts: DataFrame, comments: DataFrame, votes: DataFrame
) -> DataFrame:
    """Aggregate answers, comments, negative votes and distinct participants per thread."""
    qa_posts = posts.filter(is_question() | is_answer()).select(
        col("id").alias("post_id"),
        when(is_question(), col("id")).otherwise(col("parent_id")).alias("question_id"),
        col("owner_user_id").alias("user_id"),
        "post_type_id",
    )
    qa_comments = lookup(
        comments.select("post_id", "user_id", "score"),
        qa_posts.select("post_id", "question_id"),
        ["post_id"],
    )
    events = union_by_name(
        [qa_posts.join(count_negative_votes(votes), "post_id", "left"), qa_comments]
    )
    threads = events.groupBy("question_id").agg(
        bool_or(is_question()).alias("has_question"),
        count_if(is_answer()).alias("answers"),
        count_if(isnull("post_type_id")).alias("comments"),
        null_as_zero(F.sum("score")).alias("comments_total_score"),
        null_as_zero(F.sum("negative_votes")).alias("negative_votes"),
        count_distinct("user_id").alias("participants"),
    )
    return threads.filter("has_question").drop("has_question")


def measure_answer_speed(posts: DataFrame) -> DataFrame:
    """Compute the answered question count and exact median and p90 time to first answer per year.

    Answers timestamped before their question are ignored.
    """
    questions = posts.filter(is_question() & isnotnull("creation_date")).select(
        "id",
        col("creation_date").alias("asked_at"),
        year("creation_date").alias("year"),
    )
    answers = posts.filter(is_answer()).select("parent_id", "creation_date")
    wait_times = (
        lookup(answers, questions, {"parent_id": "id"})
        .filter(col("creation_date") >= col("asked_at"))
        .groupBy("parent_id", "year")
        .agg(F.min(seconds_between("asked_at", "creation_date")).alias("wait"))
    )
    reducers = {
        "answered": tallies.size,
        "median_seconds": tallies.quantile(Fraction(1, 2)),
        "p90_seconds": tallies.quantile(Fraction(9, 10)),
    }
    return (
        questions.groupBy("year")
        .agg(count("*").alias("questions"))
        .join(
            tallies.reduce_groups(wait_times, ["year"], "wait", reducers),
            "year",
            "left",
        )
        .withColumns(
            {"year": format_year("year"), "answered": null_as_zero("answered")}
        )
    )


def question_thread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return answer, comment, negative vote and participant metrics for each question's thread."""
    return summarize_threads(
        *read_tables(spark, data_dir, "posts", "comments", "votes")
    )


def answer_speed_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answered question count and time to first answer per year."""
    return measure_answer_speed(read_table(spark, data_dir, "posts"))
