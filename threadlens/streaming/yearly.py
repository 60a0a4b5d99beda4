"""Streaming jobs for the report's two yearly tables. State is one count per year or badge."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.plans.report import (
    count_awards,
    count_posts_per_year,
    select_top_badges,
)
from threadlens.schemas import schema_of
from threadlens.sources.tables import read_table
from threadlens.streaming.feeds import StreamConfig, replay

_POSTS_SCHEMA = schema_of("posts", "creation_date")
_BADGES_SCHEMA = schema_of("badges", "name", "date")


def update_posts_per_year(feed: StreamConfig) -> DataFrame:
    """Process new posts and store the number of posts per year."""
    counts = count_posts_per_year(feed.read(_POSTS_SCHEMA))
    output_table = feed.table("posts_per_year", counts.schema)
    feed.for_each_batch(counts, "complete", output_table.replace)
    return output_table.read()


def update_top_badges(feed: StreamConfig) -> DataFrame:
    """Process new badge awards and store each year's most awarded badge."""
    output_table = feed.table(
        "top_badges", "year string, name string, max_percentage double"
    )

    def write_batch(batch_label: str, award_counts: DataFrame) -> None:
        output_table.replace(batch_label, select_top_badges(award_counts))

    feed.for_each_batch(
        count_awards(feed.read(_BADGES_SCHEMA)), "complete", write_batch
    )
    return output_table.read()


def stream_posts_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all posts as a stream and return the yearly post counts."""
    return replay(
        read_table(spark, data_dir, "posts").select(_POSTS_SCHEMA.names),
        update_posts_per_year,
    )


def stream_top_badge_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all badge awards as a stream and return each year's most awarded badge."""
    return replay(
        read_table(spark, data_dir, "badges").select(_BADGES_SCHEMA.names),
        update_top_badges,
    )
