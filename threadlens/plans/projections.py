"""Jobs that select, rename, reorder and derive columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from threadlens.functions.dates import day_text, in_years
from threadlens.functions.forum import PANDEMIC, is_negative
from threadlens.operators.columns import (
    move_after,
    rename,
    select_positions,
    set_where,
    without,
)
from threadlens.plans.report import count_period_votes
from threadlens.sources.tables import read_table, read_tables


def select_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each user's id, name, reputation and location."""
    users = read_table(spark, data_dir, "users")
    return users.select("id", "display_name", "reputation", "location")


def select_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five post columns by their position in the export and rename them."""
    return select_positions(
        read_table(spark, data_dir, "posts"),
        positions=[1, 8, 12, 15, 6],
        names=["post_id", "author_id", "headline", "comments", "times_viewed"],
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename badge columns so they stay unambiguous in joins with other tables."""
    badges = read_table(spark, data_dir, "badges")
    return rename(badges, {"id": "award_id", "name": "badge", "date": "awarded_at"})


def reorder_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder the vote columns so that ``user_id`` follows ``post_id``."""
    return move_after(read_table(spark, data_dir, "votes"), "user_id", anchor="post_id")


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop PII columns from users so the table can be shared more widely."""
    users = read_table(spark, data_dir, "users")
    return without(
        users, "display_name", "website_url", "location", "about_me", "account_id"
    )


def drop_and_reorder_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the badge classification columns and move ``name`` after ``date``."""
    badges = without(read_table(spark, data_dir, "badges"), "class", "tag_based")
    return move_after(badges, "name", anchor="date")


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each user's net votes cast and replace the signup timestamp with a date string."""
    users = read_table(spark, data_dir, "users")
    return users.select("id", "creation_date", "up_votes", "down_votes").withColumns(
        {
            "creation_date": day_text("creation_date"),
            "net_votes": col("up_votes") - col("down_votes"),
        }
    )


def select_qualified_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the title and all vote count columns for each post with negative votes."""
    posts, votes = read_tables(spark, data_dir, "posts", "votes")
    counts = count_period_votes(votes).alias("counts")
    return posts.join(counts, col("id") == col("post_id")).select("title", "counts.*")


def constant_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add constant ``kind`` and ``weight`` columns to comments for use in an activity log."""
    comments = read_table(spark, data_dir, "comments").select(
        "id", "user_id", "creation_date"
    )
    return comments.withColumns({"kind": lit("comment"), "weight": lit(1)})


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each vote with its pandemic period and flag negative votes."""
    votes = read_table(spark, data_dir, "votes").select(
        "id", "post_id", "vote_type_id", "creation_date", lit("before").alias("period")
    )
    votes = set_where(
        votes, "period", "during", in_years("creation_date", PANDEMIC.during)
    )
    votes = set_where(
        votes, "period", "after", in_years("creation_date", PANDEMIC.after)
    )
    return set_where(votes, "is_negative", True, is_negative())
