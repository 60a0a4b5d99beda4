"""Streaming jobs for posts and post updates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    when,
)

from threadlens.functions.dates import to_microseconds, seconds_between
from threadlens.functions.forum import is_answer, is_question
from threadlens.functions.numbers import null_as_zero
from threadlens.ingest.changes import is_not_deleted
from threadlens.operators.columns import union_by_name
from threadlens.operators.groups import sum_by
from threadlens.operators.joins import lookup
from threadlens.schemas import schema_of
from threadlens.sources.scratch import materialize
from threadlens.sources.tables import read_table, read_tables
from threadlens.streaming.feeds import StreamConfig, replay
from threadlens.streaming.reach import find_id_ranges
from threadlens.streaming.state import track_versions

_TRACKED_COLUMNS = ("post_type_id", "owner_user_id", "view_count")
_POST_UPDATES_SCHEMA = schema_of(
    "post_updates",
    "post_id",
    "changed_at",
    "update_id",
    "is_deleted",
    *_TRACKED_COLUMNS
)
_POSTS_SCHEMA = schema_of(
    "posts", "id", "post_type_id", "creation_date", "owner_user_id", "parent_id"
)


def update_view_totals(feed: StreamConfig, posts: DataFrame) -> DataFrame:
    """Apply new updates to the ``posts`` snapshot and store question and view totals per owner.

    The snapshot seeds the stream with each question's initial version. A newer version retracts
    the previous one from its owner's totals and is added to the current owner's totals.
    """
    totals = feed.table(
        "view_totals",
        "owner_user_id long, questions long, viewed long, views long",
        lambda df: sum_by(df, "owner_user_id").filter(
            "questions | viewed | views <> 0"
        ),
    )
    snapshot = posts.filter(is_question()).selectExpr(
        "id AS post_id", *_TRACKED_COLUMNS
    )
    versions = union_by_name(
        [feed.read(_POST_UPDATES_SCHEMA), feed.read_once("exported", snapshot)]
    )
    versions_micros = versions.withColumn("changed_at", to_microseconds("changed_at"))
    changes = track_versions(
        versions_micros, ["post_id"], [col("changed_at"), col("update_id")]
    )

    def write_batch(batch_label: str, batch_df: DataFrame) -> None:
        totals.add(batch_label, _sum_deltas_by_owner(batch_df))

    feed.for_each_batch(changes, "append", write_batch)
    views = when(col("viewed") > 0, col("views"))
    return totals.read().select(
        "owner_user_id", "questions", views.alias("total_views")
    )


def update_quick_answers(
    feed: StreamConfig, within_seconds: int = 24 * 3600
) -> DataFrame:
    """Process new posts and store each answer posted within ``within_seconds`` of its question.

    Questions and answers can arrive in either order. Each question is kept in streaming state and
    emitted in every batch that references it, where the join salts questions with many answers to
    handle skew. An unmatched answer is buffered until its question arrives, and is read back only
    by the batch that contains that question.
    """
    answer_columns = ["answer_id", "question_id", "answered_at", "answerer"]
    pending_answers = feed.table(
        "waiting_answers",
        "answer_id long, question_id long, answered_at timestamp_ntz, answerer long, waits long",
        lambda df: sum_by(df, *answer_columns).filter("waits <> 0"),
        order="question_id",
    )
    quick_answers = feed.table(
        "quick_answers",
        "answer_id long, question_id long, wait_seconds long, self_answer boolean",
        order="answer_id",
    )
    deadline = col("asked_at") + make_dt_interval(secs=lit(within_seconds))

    def write_batch(batch_label: str, batch_df: DataFrame) -> None:
        questions = batch_df.filter(isnotnull("asked_at")).select(
            "question_id", "asked_at", "asker"
        )
        is_late_question = bool_or(is_question()) & (
            F.max("answers") > count_if(is_answer())
        )
        late_questions = (
            batch_df.groupBy("question_id")
            .agg(is_late_question.alias("awaited"))
            .filter("awaited")
        )
        source_columns = ["id", "question_id", "creation_date", "owner_user_id"]
        new_answers = (
            batch_df.filter(is_answer())
            .select(*source_columns, lit(0))
            .toDF(*answer_columns, "waits")
        )
        buffered_answers = find_id_ranges(late_questions, "question_id").of(
            pending_answers.read(), "question_id"
        )
        joined = materialize(
            lookup(
                new_answers.union(buffered_answers), questions, ["question_id"], "left"
            ),
            "answers",
        )
        new_quick_answers = joined.filter(
            col("answered_at").between(col("asked_at"), deadline)
        ).select(
            "answer_id",
            "question_id",
            seconds_between("asked_at", "answered_at").alias("wait_seconds"),
            (col("answerer") == col("asker")).eqNullSafe(True).alias("self_answer"),
        )
        # Write the quick answers first: they depend on the pending table's state before this batch.
        quick_answers.add(batch_label, new_quick_answers)
        pending_delta = isnull("asked_at").cast("long") - col("waits")
        pending_answers.add(
            batch_label,
            joined.select(*answer_columns, pending_delta.alias("waits")).filter(
                "waits <> 0"
            ),
        )

    question_id = when(is_question(), col("id")).when(is_answer(), col("parent_id"))
    keyed_posts = feed.read(_POSTS_SCHEMA).withColumn("question_id", question_id)
    valid_posts = keyed_posts.dropna(subset=["question_id", "creation_date"])
    question_state = valid_posts.groupBy("question_id").agg(
        F.max(when(is_question(), col("creation_date"))).alias("asked_at"),
        F.max(when(is_question(), col("owner_user_id"))).alias("asker"),
        count_if(is_answer()).alias("answers"),
    )
    feed.for_each_batch(
        union_by_name([valid_posts, question_state]), "update", write_batch
    )
    return quick_answers.read()


def stream_user_view_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all post updates as a stream and return total question views per owner."""
    updates, posts = read_tables(spark, data_dir, "post_updates", "posts")
    return replay(
        updates.select(_POST_UPDATES_SCHEMA.names),
        partial(update_view_totals, posts=posts),
    )


def stream_quick_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all posts as a stream and return the answers posted within a day of their question."""
    return replay(
        read_table(spark, data_dir, "posts").select(_POSTS_SCHEMA.names),
        update_quick_answers,
    )


def _sum_deltas_by_owner(changes: DataFrame) -> DataFrame:
    """Sum question and view deltas per owner, weighted by ``sign`` and excluding deleted posts."""
    sign = col("sign")
    return (
        changes.filter(is_question() & is_not_deleted() & isnotnull("owner_user_id"))
        .groupBy("owner_user_id")
        .agg(
            F.sum(sign).alias("questions"),
            F.sum(when(isnull("view_count"), 0).otherwise(sign)).alias("viewed"),
            F.sum(sign * null_as_zero("view_count")).alias("views"),
        )
    )
