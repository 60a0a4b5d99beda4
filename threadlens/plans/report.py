"""The five analyses in the site report.

Each analysis aggregates its large table to one row per key before joining, which avoids skew from
hot users or posts. Every ranking uses an id as the final tiebreaker, so results are deterministic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    year,
)

from threadlens.functions.dates import day_text, format_year
from threadlens.functions.forum import (
    PANDEMIC,
    PERIOD_NAMES,
    Periods,
    is_negative,
    is_question,
)
from threadlens.functions.numbers import sum_columns, arg_max
from threadlens.operators.bloom import fits_in_filter, selective_lookup
from threadlens.operators.groups import pivot_counts
from threadlens.operators.ranking import top_per_group, top_rows
from threadlens.operators.sizing import fits_broadcast
from threadlens.schemas import NEGATIVE_VOTE_TYPES, MissingColumnsError
from threadlens.sources.scratch import materialize
from threadlens.sources.tables import read_table

PERIOD_COLUMNS = {f"{period}_covid_votes": period for period in PERIOD_NAMES}

# Required input columns, keyed by analysis and then by table.
ANALYSIS_REQUIRED_COLUMNS = {
    "posts_per_year": {"posts": ["creation_date"]},
    "top_users_by_question_views": {
        "posts": ["post_type_id", "owner_user_id", "view_count"],
        "users": ["id", "display_name"],
    },
    "top_badge_per_year": {"badges": ["name", "date"]},
    "top_questions_by_comment_score": {
        "comments": ["post_id", "score"],
        "posts": [
            "id",
            "post_type_id",
            "owner_user_id",
            "title",
            "comment_count",
            "view_count",
        ],
        "users": ["id", "display_name", "reputation", "location"],
    },
    "top_posts_by_period_votes": {
        "posts": ["id", "title", "creation_date"],
        "votes": ["post_id", "vote_type_id", "creation_date"],
    },
}


@dataclass(frozen=True)
class ReportSettings:
    """Row limits for the three rankings, negative vote types and period definitions."""

    top_users: int = 10
    top_questions: int = 10
    top_posts: int = 20
    vote_types: tuple[int, ...] = NEGATIVE_VOTE_TYPES
    periods: Periods = PANDEMIC


DEFAULT_SETTINGS = ReportSettings()


def count_posts_per_year(posts: DataFrame) -> DataFrame:
    """Count posts of all types per year. Posts with a null date are grouped under a null year."""
    return (
        posts.groupBy(year("creation_date").alias("year"))
        .agg(count("*").alias("total_number"))
        .withColumn("year", format_year("year"))
    )


def rank_users_by_question_views(
    users: DataFrame, posts: DataFrame, k: int = DEFAULT_SETTINGS.top_users
) -> DataFrame:
    """Return the top ``k`` users by total question views, ignoring null view counts."""
    view_totals = (
        posts.filter(is_question())
        .groupBy(col("owner_user_id").alias("id"))
        .agg(F.sum("view_count").alias("total_views"))
    )
    authors = users.select("id", "display_name").join(view_totals, "id")
    return top_rows(authors, [desc_nulls_last("total_views"), "id"], k)


def count_awards(badges: DataFrame) -> DataFrame:
    """Count ``awards`` per integer year and badge name, excluding rows with a null date."""
    return (
        badges.filter(col("date").isNotNull())
        .groupBy(year("date").alias("year"), "name")
        .agg(count("*").alias("awards"))
    )


def select_top_badges(award_counts: DataFrame) -> DataFrame:
    """Return each year's most awarded badge and its share of that year's awards.

    Expects the output of :func:`count_awards`. Ties are broken by name ascending, nulls last.
    """
    return (
        award_counts.groupBy("year")
        .agg(
            arg_max("name", by="awards").alias("name"),
            (F.max("awards") / F.sum("awards")).alias("max_percentage"),
        )
        .withColumn("year", format_year("year"))
    )


def sum_comment_scores(comments: DataFrame) -> DataFrame:
    """Count comments and sum their scores per post. The sum is null if all scores are null."""
    return comments.groupBy("post_id").agg(
        count("*").alias("comment_rows"), F.sum("score").alias("comments_total_score")
    )


def comment_score_order() -> list[Column]:
    """Return sort keys: total comment score descending (nulls last), then post id ascending."""
    return [desc_nulls_last("comments_total_score"), asc("post_id")]


def select_top_commented_questions(
    totals: DataFrame,
    posts: DataFrame,
    users: DataFrame,
    k: int = DEFAULT_SETTINGS.top_questions,
) -> DataFrame:
    """Return ``totals`` and ``owner_user_id`` for the top ``k`` questions with a known author.

    No text columns are read. Only an author's top ``k`` questions can reach the overall top ``k``,
    so each author is capped at ``k`` rows before the join with users to limit skew.
    """
    order = comment_score_order()
    questions = posts.filter(is_question()).selectExpr("id AS post_id", "owner_user_id")
    candidates = top_per_group(
        questions.join(totals, "post_id"), ["owner_user_id"], order, k
    )
    matched = candidates.join(
        users.selectExpr("id AS owner_user_id"), "owner_user_id", "semi"
    )
    return top_rows(matched.drop("position"), order, k)


def rank_commented_questions(
    totals: DataFrame,
    posts: DataFrame,
    users: DataFrame,
    k: int = DEFAULT_SETTINGS.top_questions,
) -> DataFrame:
    """Return the top ``k`` questions with a known author, enriched with post and author details.

    The top ``k`` by per-post ``totals`` are collected eagerly. Their ids are then pushed down as
    scan filters, so titles and names are read only from row groups that may contain a match.
    """
    top_k = select_top_commented_questions(totals, posts, users, k).toArrow()
    post_ids, owner_ids = (
        top_k[name].to_pylist() for name in ("post_id", "owner_user_id")
    )
    questions = posts.filter(is_question() & col("id").isin(post_ids)).selectExpr(
        "id AS post_id", "owner_user_id", "title", "comment_count", "view_count"
    )
    authors = users.filter(col("id").isin(owner_ids)).selectExpr(
        "id AS owner_user_id", "display_name", "reputation", "location"
    )
    top_totals = posts.sparkSession.createDataFrame(top_k.drop_columns("owner_user_id"))
    scored = questions.join(broadcast(top_totals), "post_id")
    return top_rows(
        scored.join(broadcast(authors), "owner_user_id"), comment_score_order(), k
    )


def rank_questions_by_comment_score(
    comments: DataFrame,
    posts: DataFrame,
    users: DataFrame,
    k: int = DEFAULT_SETTINGS.top_questions,
) -> DataFrame:
    """Return the top ``k`` questions by the total score of their direct comments, with authors.

    ``comment_count`` is the counter stored on the post and may differ from the comment row count.
    """
    return rank_commented_questions(
        sum_comment_scores(comments), posts, users, k
    ).select(
        "post_id",
        "title",
        "comment_count",
        "view_count",
        "comments_total_score",
        "display_name",
        "reputation",
        "location",
    )


def count_period_votes(
    votes: DataFrame,
    vote_types: Sequence[int] = NEGATIVE_VOTE_TYPES,
    periods: Periods = PANDEMIC,
) -> DataFrame:
    """Count each post's votes of the given types by period (before, during, after) and in total."""
    filtered = votes.filter(is_negative(vote_types) & col("post_id").isNotNull())
    counts = pivot_counts(
        filtered, ["post_id"], periods.of_time("creation_date"), PERIOD_COLUMNS
    )
    return counts.withColumn("votes", sum_columns(*PERIOD_COLUMNS))


def period_vote_order() -> list[Column]:
    """Return sort keys: in-period votes descending, total votes descending, post id ascending."""
    return [desc("during_covid_votes"), desc("votes"), asc("post_id")]


def rank_voted_posts(
    counts: DataFrame, posts: DataFrame, k: int = DEFAULT_SETTINGS.top_posts
) -> DataFrame:
    """Return the top ``k`` titled posts by in-period votes from :func:`count_period_votes`.

    Above the broadcast threshold, a Bloom filter of posts with in-period votes prunes other titles
    before the shuffle. If those posts exceed the filter's capacity, the top ``k`` ids are selected
    first.
    """
    titled_posts = posts.filter(col("title") != "").select(
        "title", "creation_date", col("id").alias("post_id")
    )
    voted_posts = counts.filter(col("during_covid_votes") > 0)
    if (
        counts.isStreaming
        or fits_broadcast(titled_posts)
        or fits_broadcast(voted_posts)
    ):
        candidates = titled_posts.join(voted_posts, "post_id")
    else:
        voted_posts = materialize(voted_posts, "voted-posts")
        if not fits_in_filter(voted_posts.count()):
            matched = voted_posts.join(
                titled_posts.select("post_id"), "post_id", "semi"
            )
            voted_posts = materialize(
                top_rows(matched, period_vote_order(), k), "most-voted-posts"
            )
        candidates = selective_lookup(titled_posts, voted_posts, ["post_id"])
    return top_rows(candidates, period_vote_order(), k).select(
        "title", day_text("creation_date").alias("date"), *counts.columns
    )


def rank_posts_by_period_votes(
    posts: DataFrame,
    votes: DataFrame,
    k: int = DEFAULT_SETTINGS.top_posts,
    vote_types: Sequence[int] = NEGATIVE_VOTE_TYPES,
    periods: Periods = PANDEMIC,
) -> DataFrame:
    """Return the top ``k`` titled posts by negative votes during the period."""
    return rank_voted_posts(count_period_votes(votes, vote_types, periods), posts, k)


def find_missing_columns(analysis: str, tables: Mapping[str, DataFrame]) -> list[str]:
    """Return the required columns missing from ``tables`` as sorted ``table.column`` names."""
    return sorted(
        f"{table}.{column}"
        for table, columns in ANALYSIS_REQUIRED_COLUMNS[analysis].items()
        for column in columns
        if table not in tables or column not in tables[table].columns
    )


def run_analysis(
    name: str,
    tables: Mapping[str, DataFrame],
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the named analysis, raising ``MissingColumnsError`` if a required column is missing."""
    if missing_columns := find_missing_columns(name, tables):
        raise MissingColumnsError(missing_columns)
    posts = tables.get("posts")
    users = tables.get("users")
    analyses = {
        "posts_per_year": lambda: count_posts_per_year(posts),
        "top_users_by_question_views": lambda: rank_users_by_question_views(
            users, posts, settings.top_users
        ),
        "top_badge_per_year": lambda: select_top_badges(count_awards(tables["badges"])),
        "top_questions_by_comment_score": lambda: rank_questions_by_comment_score(
            tables["comments"], posts, users, settings.top_questions
        ),
        "top_posts_by_period_votes": lambda: rank_posts_by_period_votes(
            posts,
            tables["votes"],
            settings.top_posts,
            settings.vote_types,
            settings.periods,
        ),
    }
    return analyses[name]()


def run_analyses(
    tables: Mapping[str, DataFrame], settings: ReportSettings = DEFAULT_SETTINGS
) -> dict[str, DataFrame]:
    """Run all five analyses on a site's tables and return the results keyed by name."""
    return {
        name: run_analysis(name, tables, settings) for name in ANALYSIS_REQUIRED_COLUMNS
    }


def to_published_result(name: str, result: DataFrame) -> DataFrame:
    """Drop ``post_id`` from results that use it only as a tiebreaker."""
    return (
        result.drop("post_id") if name == "top_questions_by_comment_score" else result
    )


def posts_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many posts each year brought."""
    return _run_analysis_from_dir(spark, data_dir, "posts_per_year")


def top_users_by_question_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users by total question views."""
    return _run_analysis_from_dir(spark, data_dir, "top_users_by_question_views")


def top_badge_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's most awarded badge and its share of that year's awards."""
    return _run_analysis_from_dir(spark, data_dir, "top_badge_per_year")


def top_questions_by_comment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 questions by total comment score, with author details."""
    return _run_analysis_from_dir(spark, data_dir, "top_questions_by_comment_score")


def top_posts_by_period_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 titled posts by negative votes during the pandemic."""
    return _run_analysis_from_dir(spark, data_dir, "top_posts_by_period_votes")


def _run_analysis_from_dir(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    required = ANALYSIS_REQUIRED_COLUMNS[name]
    tables = {
        table: read_table(spark, data_dir, table, required[table]) for table in required
    }
    return to_published_result(name, run_analysis(name, tables))
