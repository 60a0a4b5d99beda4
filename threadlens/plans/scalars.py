"""Jobs that apply row-level transformations. None of them requires a shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide, when

from threadlens.functions.dates import day_text, format_iso_timestamp, year_text
from threadlens.functions.forum import PANDEMIC, is_question
from threadlens.functions.numbers import sum_columns, null_as_zero, to_integer
from threadlens.functions.text import slice_text
from threadlens.sources.tables import read_table

_POST_COUNTER_COLUMNS = ("answer_count", "comment_count", "favorite_count")


def format_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the year of each badge award as a string."""
    return read_table(spark, data_dir, "badges").select(
        "id", year_text("date").alias("year")
    )


def format_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each post's creation date as a string."""
    posts = read_table(spark, data_dir, "posts")
    return posts.select("id", day_text("creation_date").alias("day"))


def substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour and time of day from each comment's ISO timestamp."""
    iso_ts = format_iso_timestamp("creation_date")
    return read_table(spark, data_dir, "comments").select(
        "id",
        slice_text(iso_ts, 12, 13).alias("hour"),
        slice_text(iso_ts, 12, 19).alias("clock"),
    )


def substring_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract substrings of each post's ISO timestamp and title by start and stop position."""
    iso_ts = format_iso_timestamp("creation_date")
    return read_table(spark, data_dir, "posts").select(
        "id",
        slice_text(iso_ts, 1, 4).alias("year_text"),
        slice_text(iso_ts, 6, 7).alias("month_text"),
        slice_text(iso_ts, 1, 10).alias("day_text"),
        slice_text("title", 1, 10).alias("title_head"),
        slice_text("title", 11, 30).alias("title_next"),
    )


def case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each comment with its pandemic period."""
    comments = read_table(spark, data_dir, "comments")
    return comments.select(
        "id", "post_id", PANDEMIC.of_time("creation_date").alias("period")
    )


def if_else(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each post's thread id: ``id`` for questions, otherwise ``parent_id``."""
    thread_id = when(is_question(), col("id")).otherwise(col("parent_id"))
    return read_table(spark, data_dir, "posts").select(
        "id", thread_id.alias("thread_id")
    )


def divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views per answer for each question; null if it has no answers."""
    questions = read_table(spark, data_dir, "posts").filter(is_question())
    views_per_answer = try_divide("view_count", "answer_count")
    return questions.select("id", views_per_answer.alias("views_per_answer"))


def row_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the upvotes and downvotes cast by each user; null if either count is null."""
    users = read_table(spark, data_dir, "users")
    return users.select("id", sum_columns("up_votes", "down_votes").alias("votes_cast"))


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's counters with nulls filled with 0."""
    users = read_table(spark, data_dir, "users")
    return users.select("id", "reputation", "views", "up_votes", "down_votes").fillna(0)


def fill_nulls_and_row_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each post's counters, once propagating nulls and once treating nulls as 0."""
    filled = [null_as_zero(name) for name in _POST_COUNTER_COLUMNS]
    return read_table(spark, data_dir, "posts").select(
        "id",
        *(column.alias(name) for name, column in zip(_POST_COUNTER_COLUMNS, filled)),
        sum_columns(*_POST_COUNTER_COLUMNS).alias("strict_total"),
        sum_columns(*filled).alias("filled_total"),
    )


def cast_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the float counters in ``posts_mirror`` to 32-bit integers; null if out of range."""
    counters = (
        to_integer(name).alias(name)
        for name in ("comment_count", "view_count", "score")
    )
    return read_table(spark, data_dir, "posts_mirror").select("id", *counters)
