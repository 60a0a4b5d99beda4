"""Analyses of question tags."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from threadlens.functions.base import posexplode_outer_once
from threadlens.functions.dates import year_text
from threadlens.functions.forum import (
    PANDEMIC,
    PERIOD_NAMES,
    Periods,
    is_answer,
    is_question,
    parse_tags,
)
from threadlens.functions.numbers import sum_columns, null_as_zero
from threadlens.operators.groups import pivot_counts, sum_by
from threadlens.operators.joins import lookup
from threadlens.operators.ranking import top_per_group
from threadlens.operators.tallies import Reducer, quantile, reduce_groups
from threadlens.plans.report import (
    PERIOD_COLUMNS,
    comment_score_order,
    count_period_votes,
    sum_comment_scores,
)
from threadlens.sources.scratch import materialize
from threadlens.sources.tables import read_table, read_tables


def rank_questions_per_tag(
    posts: DataFrame, comments: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` commented questions per tag by total comment score."""
    candidates = (
        posts.filter(is_question())
        .select(col("id").alias("post_id"), "title", "tags")
        .join(sum_comment_scores(comments), "post_id")
        .withColumn("tag", explode(parse_tags()))
    )
    top_k = top_per_group(candidates, ["tag"], comment_score_order(), k)
    return top_k.select("tag", "position", "post_id", "title", "comments_total_score")


def compute_tag_shares_by_period(
    posts: DataFrame, periods: Periods = PANDEMIC
) -> DataFrame:
    """Compute each tag's share of all questions per period, including untagged questions.

    The share is null for periods with no questions.
    """
    questions = posts.filter(is_question())
    period = periods.of_time("creation_date")
    columns = {name: name for name in PERIOD_NAMES}
    totals = (
        pivot_counts(questions, [], period, columns)
        .select(struct(*PERIOD_NAMES))
        .scalar()
    )
    question_tags = questions.withColumn("tag", explode(parse_tags()))
    counts = pivot_counts(question_tags, ["tag"], period, columns).withColumn(
        "asked", totals
    )
    return counts.select(
        "tag",
        sum_columns(*PERIOD_NAMES).alias("questions"),
        *(
            try_divide(name, f"asked.{name}").alias(f"{name}_share")
            for name in PERIOD_NAMES
        ),
    )


def compute_tag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and ``lift`` for each pair of tags that share a question.

    Pairs are generated from each question's small tag array and partially aggregated before the
    shuffle. There is no self-join on questions, so popular tags do not cause quadratic work.
    """
    question_tags = (
        posts.filter(is_question())
        .select(sort_array(parse_tags()).alias("tags"))
        .select("tags", posexplode_outer_once("tags").alias("place", "tag_a"))
    )
    # Include self-pairs so one scan also yields per-tag counts and the tagged question total.
    tag_b = explode(F.slice("tags", col("place") + 1, size("tags"))).alias("tag_b")
    pair_counts = materialize(
        question_tags.select("place", "tag_a", tag_b)
        .groupBy("tag_a", "tag_b")
        .agg(
            count("*").alias("questions"), count_if(col("place") == 0).alias("as_first")
        ),
        "tag-pairs",
    )
    diagonal = pair_counts.filter("tag_a = tag_b")
    per_tag = diagonal.select("tag_a", "questions")
    total = diagonal.agg(F.sum("as_first")).scalar()
    count_product = col("uses_a").cast("double") * col("uses_b")
    return (
        pair_counts.filter("tag_a < tag_b")
        .join(per_tag.toDF("tag_a", "uses_a"), "tag_a")
        .join(per_tag.toDF("tag_b", "uses_b"), "tag_b")
        .withColumn("lift", col("questions").cast("double") * total / count_product)
        .select("tag_a", "tag_b", "questions", "lift")
    )


def summarize_unanswered_by_tag(posts: DataFrame) -> DataFrame:
    """Count open questions per tag, with the count and total views of the unanswered ones."""
    answer_counts = (
        posts.filter(is_answer()).groupBy(col("parent_id").alias("id")).count()
    )
    is_unanswered = isnull("count")
    return (
        posts.filter(is_question() & isnull("closed_date"))
        .join(answer_counts, "id", "left")
        .withColumn("tag", explode(parse_tags()))
        .groupBy("tag")
        .agg(
            count("*").alias("open_questions"),
            count_if(is_unanswered).alias("unanswered"),
            null_as_zero(F.sum(when(is_unanswered, col("view_count")))).alias(
                "unanswered_views"
            ),
        )
    )


def sum_negative_votes_by_tag(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Sum the negative votes on each tag's questions before, during and after the pandemic."""
    questions = posts.filter(is_question()).select(col("id").alias("post_id"), "tags")
    tag_votes = questions.join(count_period_votes(votes), "post_id").select(
        explode(parse_tags()).alias("tag"), *PERIOD_COLUMNS, "votes"
    )
    return sum_by(tag_votes, "tag")


def find_view_outliers(
    posts: DataFrame,
    keys: Sequence[str],
    reducers: Mapping[str, Reducer],
    threshold: Column,
) -> DataFrame:
    """Return questions whose view count exceeds a ``threshold`` based on their group's statistics.

    Questions with a null creation date or view count are excluded. ``keys`` may include ``tag``,
    which puts a question in one group per tag, ``year`` or any other question column. Each reducer
    receives a group's view counts.
    """
    valid = posts.filter(is_question()).dropna(subset=["creation_date", "view_count"])
    questions = valid.withColumns(
        {"year": year_text("creation_date"), "post_id": col("id")}
    )
    if "tag" in keys:
        questions = questions.withColumn("tag", explode(parse_tags()))
    views = questions.select(*keys, "post_id", "view_count")
    group_stats = materialize(
        reduce_groups(views, keys, "view_count", reducers), "usual-views"
    )
    return lookup(views, group_stats, keys, match_nulls=True).filter(
        col("view_count") > threshold
    )


def top_questions_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 questions per tag by total comment score."""
    return rank_questions_per_tag(*read_tables(spark, data_dir, "posts", "comments"))


def tag_share_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's share of questions before, during and after the pandemic."""
    return compute_tag_shares_by_period(read_table(spark, data_dir, "posts"))


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-occurrence count and lift for each tag pair."""
    return compute_tag_cooccurrence(read_table(spark, data_dir, "posts"))


def unanswered_questions_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open, unanswered questions and their views per tag."""
    return summarize_unanswered_by_tag(read_table(spark, data_dir, "posts"))


def period_votes_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative votes per tag and pandemic period."""
    return sum_negative_votes_by_tag(*read_tables(spark, data_dir, "posts", "votes"))


def question_view_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return questions whose view count exceeds Q3 + 3 * IQR for their tag and year."""
    reducers = {
        "questions": count,
        "lower_quartile": quantile(Fraction(1, 4)),
        "upper_quartile": quantile(Fraction(3, 4)),
    }
    upper_quartile = col("upper_quartile").cast("decimal(20, 0)")
    threshold = upper_quartile + 3 * (upper_quartile - col("lower_quartile"))
    posts = read_table(spark, data_dir, "posts")
    return find_view_outliers(posts, ["tag", "year"], reducers, threshold)
