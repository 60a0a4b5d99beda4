"""Audits for data quality issues that would silently affect the report."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    equal_null,
    get,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from threadlens.functions.forum import is_answer, is_question
from threadlens.functions.numbers import null_as_zero
from threadlens.operators.columns import union_by_name
from threadlens.operators.groups import sum_by
from threadlens.operators.profile import audit_foreign_keys, profile_columns
from threadlens.plans.report import (
    DEFAULT_SETTINGS,
    ReportSettings,
    run_analyses,
    run_analysis,
)
from threadlens.schemas import DOWN_VOTE, REQUIRED_COLUMNS, UP_VOTE
from threadlens.sources.tables import read_site_tables, read_tables

# Maps each parent table to the (table, column) pairs that reference its id.
_FOREIGN_KEYS = {
    "users": [
        ("posts", "owner_user_id"),
        ("comments", "user_id"),
        ("badges", "user_id"),
    ],
    "posts": [
        ("posts", "parent_id"),
        ("posts", "accepted_answer_id"),
        ("comments", "post_id"),
        ("votes", "post_id"),
    ],
}


def profile_report_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every column that the report reads."""
    return union_by_name(
        profile_columns(tables[name].select(*columns)).select(
            lit(name).alias("table_name"), "*"
        )
        for name, columns in REQUIRED_COLUMNS.items()
    )


def audit_site_links(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, matched and orphaned rows for each foreign key."""
    return union_by_name(
        audit_foreign_keys(
            tables[parent_table].select("id"),
            {
                f"{name}.{column}": tables[name].select(column)
                for name, column in foreign_keys
            },
        )
        for parent_table, foreign_keys in _FOREIGN_KEYS.items()
    )


def find_stale_counters(
    posts: DataFrame, comments: DataFrame, votes: DataFrame
) -> DataFrame:
    """Find stored comment counts, answer counts and scores that are null or differ from a recount.

    Comments and votes are deduplicated, so each id counts once even if it was exported repeatedly.
    """
    score_delta = when(col("vote_type_id") == UP_VOTE, 1).otherwise(-1)
    increments = [
        comments.select("post_id", "id").distinct().withColumn("comments", lit(1)),
        votes.filter(col("vote_type_id").isin(UP_VOTE, DOWN_VOTE))
        .select("post_id", "id", score_delta.alias("points"))
        .distinct(),
        posts.filter(is_answer()).selectExpr("parent_id AS post_id", "1 AS answers"),
    ]
    recomputed_totals = sum_by(union_by_name(increments).drop("id"), "post_id")
    actual_values = {
        "comment_count": null_as_zero("comments"),
        "answer_count": when(is_question(), null_as_zero("answers")),
        "score": null_as_zero("points"),
    }
    checks = (
        struct(
            lit(counter).alias("counter"),
            col(counter).alias("stored_value"),
            value.alias("actual_value"),
        )
        for counter, value in actual_values.items()
    )
    return (
        posts.withColumnRenamed("id", "post_id")
        .join(recomputed_totals, "post_id", "left")
        .select("post_id", inline(array(*checks)))
        .filter(isnotnull("actual_value") & ~equal_null("stored_value", "actual_value"))
    )


def measure_duplicate_impact(
    tables: Mapping[str, DataFrame], settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each duplicate-sensitive ``analysis`` before and after deduplication.

    ``subject`` is a post id, or a year and its top badge. ``as_reported`` uses the raw tables.
    ``without_repeats`` deduplicates votes and badges by id, and comments by id and post, keeping
    the max score. A metric is null if the subject appears only in the other version.
    """
    deduped = {
        "badges": tables["badges"].select("id", *REQUIRED_COLUMNS["badges"]).distinct(),
        "votes": tables["votes"].select("id", *REQUIRED_COLUMNS["votes"]).distinct(),
        "comments": tables["comments"]
        .groupBy("id", "post_id")
        .agg(F.max("score").alias("score")),
    }

    def compare_metric(name: str, subject: str, metric: str) -> DataFrame:
        reported, corrected = (
            run_analysis(name, inputs, settings).selectExpr(
                f"string({subject}) AS subject", f"double({metric}) AS {version}"
            )
            for version, inputs in [
                ("as_reported", tables),
                ("without_repeats", {**tables, **deduped}),
            ]
        )
        return reported.join(corrected, "subject", "full").selectExpr(
            f"'{name}' AS analysis", "*"
        )

    return union_by_name(
        [
            compare_metric(
                "top_badge_per_year", "concat_ws(' ', year, name)", "max_percentage"
            ),
            compare_metric(
                "top_questions_by_comment_score", "post_id", "comments_total_score"
            ),
            compare_metric(
                "top_posts_by_period_votes", "post_id", "during_covid_votes"
            ),
        ]
    )


def find_cutoff_ties(
    tables: Mapping[str, DataFrame], settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the metric of the last included and first excluded row of each top-k ranking.

    When they are ``tied``, the id is the only tiebreaker, so another system may return a different
    but equally valid row.
    """
    k_users = settings.top_users
    k_questions = settings.top_questions
    k_posts = settings.top_posts
    limits = {
        "top_users": k_users + 1,
        "top_questions": k_questions + 1,
        "top_posts": k_posts + 1,
    }
    results = run_analyses(tables, replace(settings, **limits))

    def check_cutoff(analysis: str, k: int, *metrics: str) -> DataFrame:
        ranked = sort_array(collect_list(struct(*metrics)), asc=False)
        last_included = get(ranked, k - 1)
        first_excluded = get(ranked, k)
        return results[analysis].agg(
            lit(analysis).alias("analysis"),
            last_included[metrics[0]].alias("last_amount"),
            first_excluded[metrics[0]].alias("next_amount"),
            (last_included == first_excluded).eqNullSafe(True).alias("tied"),
        )

    return union_by_name(
        [
            check_cutoff("top_users_by_question_views", k_users, "total_views"),
            check_cutoff(
                "top_questions_by_comment_score", k_questions, "comments_total_score"
            ),
            check_cutoff(
                "top_posts_by_period_votes", k_posts, "during_covid_votes", "votes"
            ),
        ]
    )


def profile_used_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null, empty and duplicate values in each column that the report reads."""
    return profile_report_columns(read_site_tables(spark, data_dir))


def broken_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each inner join would drop because of null or orphaned foreign keys."""
    return audit_site_links(read_site_tables(spark, data_dir))


def stored_counter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find denormalized post counters that do not match the comments, answers and votes."""
    return find_stale_counters(
        *read_tables(spark, data_dir, "posts", "comments", "votes")
    )


def repeated_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicate comments, votes and badges inflate the report, which keeps them."""
    return measure_duplicate_impact(read_site_tables(spark, data_dir))


def ranking_cutoff_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each of the report's three rankings for a tie at the top-k cutoff."""
    return find_cutoff_ties(read_site_tables(spark, data_dir))
