"""Streaming jobs for comments."""

from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    make_dt_interval,
    when,
)

from threadlens.functions.dates import time_bucket
from threadlens.operators.ranking import first_per_group, top_rows
from threadlens.plans.report import (
    DEFAULT_SETTINGS,
    comment_score_order,
    rank_commented_questions,
)
from threadlens.schemas import schema_of
from threadlens.sources.tables import read_table, read_tables
from threadlens.streaming.feeds import StreamConfig, replay
from threadlens.streaming.reach import find_id_ranges
from threadlens.streaming.state import deduplicate_stream, track_versions

_COMMENT_SCORES_SCHEMA = schema_of("comments", "post_id", "id", "score")
_COMMENT_TIMES_SCHEMA = schema_of("comments", "id", "user_id", "creation_date")
_RANKING_SCHEMA = (
    "post_id long, title string, display_name string, comments long, comments_total_score long, "
    "is_cut boolean"
)


def update_score_leaders(
    feed: StreamConfig,
    posts: DataFrame,
    users: DataFrame,
    k: int = DEFAULT_SETTINGS.top_questions,
    reserve: int = 200,
) -> DataFrame:
    """Process new comments and store the top ``k`` questions by total comment score.

    Comments are deduplicated, keeping the highest score seen. The ranking stores a buffer of
    ``reserve`` rows beyond the top ``k``, and only posts that rank at or above its last row are
    looked up. The full ranking is recomputed only when negative scores exhaust the buffer.
    """
    comments = feed.read(_COMMENT_SCORES_SCHEMA).filter(isnotnull("post_id"))
    sign, score = col("sign"), col("score")
    has_score = F.sum(when(score.isNotNull(), sign)) > 0
    running_totals = (
        track_versions(comments, ["id", "post_id"], [score])
        .groupBy("post_id")
        .agg(
            F.sum(sign).alias("comments"),
            when(has_score, F.sum(sign * score)).alias("comments_total_score"),
            count("*").alias("changes"),
        )
    )
    keep_latest = partial(first_per_group, keys=["post_id"], order=[desc("changes")])
    totals = feed.table("post_totals", running_totals.schema, keep_latest)
    # The ranking is complete down to its last row. Unless truncated (is_cut), it has all questions.
    ranking = feed.table("ranking", _RANKING_SCHEMA)
    order, limit = comment_score_order(), k + reserve

    def write_batch(batch_label: str, updates: DataFrame) -> None:
        totals.add(batch_label, updates)
        stored_ranking = ranking.read()
        previous = stored_ranking.drop("is_cut")
        truncated_rows = top_rows(
            stored_ranking.filter("is_cut"), order, limit
        ).collect()
        candidates = (
            updates.filter(_ranks_at_or_above(truncated_rows[-1]))
            if truncated_rows
            else updates
        )
        questions = find_id_ranges(candidates, "post_id").of(posts, "id")
        new_entries = rank_commented_questions(
            candidates, questions, users, limit
        ).select(previous.columns)
        updated_entries = updates.join(broadcast(previous), "post_id", "semi")
        leaders = new_entries.union(
            previous.join(broadcast(updated_entries), "post_id", "anti")
        )
        top_entries = top_rows(leaders, order, limit).toArrow()
        if truncated_rows and len(top_entries) < k:
            leaders = rank_commented_questions(totals.read(), posts, users, limit)
            top_entries = leaders.select(previous.columns).toArrow()
            truncated_rows = []
        top_df = feed.spark.createDataFrame(top_entries, previous.schema)
        ranking.replace(
            batch_label,
            top_df.withColumn(
                "is_cut", lit(bool(truncated_rows) or len(top_entries) == limit)
            ),
        )

    feed.for_each_batch(running_totals, "update", write_batch)
    return top_rows(ranking.read().drop("is_cut"), order, k)


def update_sessions(feed: StreamConfig, gap_seconds: int = 30 * 60) -> DataFrame:
    """Sessionize new comments per user, starting a new session after a gap over ``gap_seconds``.

    Comments in the same ``gap_seconds`` time bucket always share a session, so they are
    pre-aggregated, which limits skew to one row per user and bucket. Each batch writes its own
    sessions. Sessions that overlap or fall within the gap, for example because of a late comment,
    are merged on read or during compaction.
    """
    merge_sessions = partial(
        _merge_sessions, gap=make_dt_interval(secs=lit(gap_seconds))
    )
    schema = (
        "user_id long, first_at timestamp_ntz, last_at timestamp_ntz, comments long"
    )
    sessions = feed.table("sessions", schema, merge_sessions)

    def write_batch(batch_label: str, comments: DataFrame) -> None:
        buckets = comments.groupBy(
            "user_id", time_bucket("creation_date", gap_seconds)
        ).agg(
            F.min("creation_date").alias("first_at"),
            F.max("creation_date").alias("last_at"),
            count("*").alias("comments"),
        )
        sessions.add(batch_label, merge_sessions(buckets))

    feed.for_each_batch(
        deduplicate_stream(
            feed.read(_COMMENT_TIMES_SCHEMA).dropna(), _COMMENT_TIMES_SCHEMA.names
        ),
        "append",
        write_batch,
    )
    return sessions.read()


def stream_comment_score_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all comments as a stream and return the top ten questions by total comment score."""
    comments, posts, users = read_tables(spark, data_dir, "comments", "posts", "users")
    update_fn = partial(update_score_leaders, posts=posts, users=users)
    return replay(comments.select(_COMMENT_SCORES_SCHEMA.names), update_fn)


def stream_comment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all comments as a stream and return each user's comment sessions."""
    return replay(
        read_table(spark, data_dir, "comments").select(_COMMENT_TIMES_SCHEMA.names),
        update_sessions,
    )


def _ranks_at_or_above(cutoff_row: Row) -> Column:
    """Build a predicate matching post totals that rank at or above ``cutoff_row``."""
    total = col("comments_total_score")
    cutoff_score = cutoff_row.comments_total_score
    is_higher = total.isNotNull() if cutoff_score is None else total > cutoff_score
    return is_higher | (
        total.eqNullSafe(cutoff_score) & (col("post_id") <= cutoff_row.post_id)
    )


def _merge_sessions(spans: DataFrame, gap: Column) -> DataFrame:
    """Merge each user's comment intervals that overlap or are at most ``gap`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_break", col("first_at") > max_previous_end + gap)
        .withColumn("session", count_if("after_break").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("comments").alias("comments"),
        )
        .drop("session")
    )
