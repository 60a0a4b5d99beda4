"""Streaming jobs for votes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    desc,
    explode,
    isnotnull,
    lit,
)

from threadlens.functions.forum import is_negative
from threadlens.operators.columns import union_by_name
from threadlens.operators.ranking import first_per_group, top_rows
from threadlens.plans.report import (
    DEFAULT_SETTINGS,
    ReportSettings,
    count_period_votes,
    period_vote_order,
    rank_voted_posts,
)
from threadlens.schemas import schema_of
from threadlens.sources.tables import read_table, read_tables
from threadlens.streaming.feeds import StreamConfig, replay
from threadlens.streaming.state import deduplicate_stream

_VOTES_SCHEMA = schema_of("votes")
_VOTE_EVENTS_SCHEMA = schema_of(
    "votes", "id", "post_id", "vote_type_id", "creation_date"
)


def update_period_ranking(
    feed: StreamConfig, posts: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Process new votes and store the titled posts with the most negative votes in the period.

    Counts never decrease, so the new top posts must come from the previous ranking or the current
    batch. No other post's counts have to be read.
    """
    k = settings.top_posts
    counts = count_period_votes(
        feed.read(_VOTE_EVENTS_SCHEMA), settings.vote_types, settings.periods
    )
    ranking = feed.table("ranking", rank_voted_posts(counts, posts, k).schema)

    def write_batch(batch_label: str, updates: DataFrame) -> None:
        candidates = ranking.read().unionByName(rank_voted_posts(updates, posts, k))
        latest_counts = first_per_group(candidates, ["post_id"], [desc("votes")])
        ranking.replace(batch_label, top_rows(latest_counts, period_vote_order(), k))

    feed.for_each_batch(counts, "update", write_batch)
    return top_rows(ranking.read(), period_vote_order(), k)


def update_vote_tables(feed: StreamConfig) -> DataFrame:
    """Deduplicate new votes and route them to the ``clean`` or ``quarantine`` table.

    Votes with a null post ID or vote type are quarantined. Returns the union of both tables with a
    ``destination`` column.
    """
    tables = {
        name: feed.table(name, _VOTES_SCHEMA, order="id")
        for name in ("clean", "quarantine")
    }
    is_valid = isnotnull("post_id") & isnotnull("vote_type_id")

    def write_batch(batch_label: str, votes: DataFrame) -> None:
        for name, condition in [("clean", is_valid), ("quarantine", ~is_valid)]:
            tables[name].add(batch_label, votes.filter(condition))

    feed.for_each_batch(
        deduplicate_stream(feed.read(_VOTES_SCHEMA), ["id"]), "append", write_batch
    )
    return union_by_name(
        table.read().withColumn("destination", lit(name))
        for name, table in tables.items()
    )


def update_bursts(feed: StreamConfig, days: int = 7, threshold: int = 5) -> DataFrame:
    """Process new votes and store windows where a post has at least ``threshold`` negative votes.

    Sliding windows are ``days`` long and start at every midnight. Votes are deduplicated by ID.
    """
    bursts = feed.table(
        "bursts",
        "post_id long, window_start date, negative_votes long",
        lambda df: df.groupBy("post_id", "window_start").agg(
            F.max("negative_votes").alias("negative_votes")
        ),
    )
    negative_votes = feed.read(_VOTE_EVENTS_SCHEMA).filter(is_negative())
    vote_dates = negative_votes.select(
        "id", "post_id", col("creation_date").cast("date").alias("day")
    )
    window_starts = explode(array(*(date_sub("day", offset) for offset in range(days))))
    window_counts = (
        deduplicate_stream(vote_dates.dropna(), ["id"])
        .select("post_id", window_starts.alias("window_start"))
        .groupBy("post_id", "window_start")
        .agg(count("*").alias("negative_votes"))
    )
    feed.for_each_batch(
        window_counts.filter(col("negative_votes") >= threshold), "update", bursts.add
    )
    return bursts.read()


def stream_period_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all votes as a stream and return the top 20 posts by pandemic-era negative votes."""
    votes, posts = read_tables(spark, data_dir, "votes", "posts")
    return replay(
        votes.select(_VOTE_EVENTS_SCHEMA.names),
        partial(update_period_ranking, posts=posts),
    )


def stream_votes_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all votes as a stream and return each distinct vote with its destination table."""
    routed_votes = replay(read_table(spark, data_dir, "votes"), update_vote_tables)
    return routed_votes.select(*_VOTE_EVENTS_SCHEMA.names, "destination")


def stream_negative_vote_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all votes as a stream and return each post's 7-day windows with 5+ negative votes."""
    return replay(
        read_table(spark, data_dir, "votes").select(_VOTE_EVENTS_SCHEMA.names),
        update_bursts,
    )
