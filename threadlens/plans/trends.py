"""Analyses of activity and voting trends over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    expr,
    grouping_id,
    isnotnull,
    lit,
    month,
    try_divide,
    when,
    year,
)

from threadlens.functions.dates import month_start, month_text, format_year
from threadlens.functions.forum import (
    PANDEMIC,
    Periods,
    is_answer,
    is_negative,
    is_question,
)
from threadlens.operators.columns import union_by_name
from threadlens.operators.groups import pivot_counts, sum_by
from threadlens.schemas import DOWN_VOTE, UP_VOTE
from threadlens.sources.tables import read_table, read_tables

_ACTIVITY_COUNT_COLUMNS = (
    "new_users",
    "questions",
    "answers",
    "comments",
    "votes",
    "badges",
)


def count_monthly_activity(
    users: DataFrame,
    posts: DataFrame,
    comments: DataFrame,
    votes: DataFrame,
    badges: DataFrame,
) -> DataFrame:
    """Count monthly activity across all five tables, with the year-over-year question ratio."""
    post_kind = when(is_question(), "questions").when(is_answer(), "answers")
    events = union_by_name(
        df.select(month_start(time_col).alias("month"), lit(event_type).alias("kind"))
        for df, time_col, event_type in [
            (users, "creation_date", "new_users"),
            (posts, "creation_date", post_kind),
            (comments, "creation_date", "comments"),
            (votes, "creation_date", "votes"),
            (badges, "date", "badges"),
        ]
    )
    counts = pivot_counts(
        events, ["month"], "kind", {name: name for name in _ACTIVITY_COUNT_COLUMNS}
    )
    yoy_window = (
        Window.partitionBy(month("month")).orderBy(year("month")).rangeBetween(-1, -1)
    )
    yoy_ratio = try_divide("questions", F.sum("questions").over(yoy_window))
    return counts.filter(isnotnull("month")).withColumns(
        {"month": month_text("month"), "question_ratio": yoy_ratio}
    )


def roll_up_votes(
    votes: DataFrame, posts: DataFrame, periods: Periods = PANDEMIC
) -> DataFrame:
    """Roll up vote counts and negative share by period, year and post type, with all subtotals.

    ``depth`` is the number of grouping columns, which distinguishes a subtotal from a null year.
    """
    per_post = votes.groupBy("post_id", year("creation_date").alias("year")).agg(
        count("*").alias("votes"), count_if(is_negative()).alias("negative_votes")
    )
    post_kind = (
        when(is_question(), "question").when(is_answer(), "answer").otherwise("other")
    )
    post_kinds = posts.select(col("id").alias("post_id"), post_kind.alias("post_kind"))
    labelled = per_post.join(post_kinds, "post_id", "left").fillna(
        {"post_kind": "unknown"}
    )
    # Rollup duplicates each input row per grouping set, so pre-aggregate to its finest grain.
    pre_aggregated = sum_by(labelled.drop("post_id"), "year", "post_kind").withColumns(
        {
            "period": periods.of_time(expr("make_date(year, 1, 1)")),
            "year": format_year("year"),
        }
    )
    rollup_cols = ["period", "year", "post_kind"]
    return (
        pre_aggregated.rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
            F.sum("votes").alias("votes"),
            F.sum("negative_votes").alias("negative_votes"),
        )
        .select("depth", *rollup_cols, "votes", "negative_votes")
        .withColumn("negative_share", col("negative_votes") / col("votes"))
    )


def rebuild_score_history(votes: DataFrame) -> DataFrame:
    """Compute each post's monthly upvotes, downvotes and running score from deduplicated votes.

    The running sum uses monthly counts, so each post's window has at most one row per month.
    """
    has_post_and_date = isnotnull("post_id") & isnotnull("creation_date")
    deduplicated = (
        votes.filter(col("vote_type_id").isin(UP_VOTE, DOWN_VOTE) & has_post_and_date)
        .select(
            "id", "post_id", "vote_type_id", month_start("creation_date").alias("month")
        )
        .distinct()
    )
    vote_types = {"up_votes": UP_VOTE, "down_votes": DOWN_VOTE}
    cumulative_window = Window.partitionBy("post_id").orderBy("month")
    running_score = F.sum(col("up_votes") - col("down_votes")).over(cumulative_window)
    return pivot_counts(
        deduplicated, ["post_id", "month"], "vote_type_id", vote_types
    ).withColumns({"month": month_text("month"), "running_score": running_score})


def monthly_site_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users, questions, answers, comments, votes and badges per month."""
    tables = read_tables(
        spark, data_dir, "users", "posts", "comments", "votes", "badges"
    )
    return count_monthly_activity(*tables)


def vote_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vote counts and negative share by pandemic period, year and post type."""
    return roll_up_votes(*read_tables(spark, data_dir, "votes", "posts"))


def post_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's month-end score for every month in which it received votes."""
    return rebuild_score_history(read_table(spark, data_dir, "votes"))
