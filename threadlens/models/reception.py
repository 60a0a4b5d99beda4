"""Predict how a post will be received: negative votes, views and answer acceptance."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    concat,
    count,
    expm1,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log,
    log1p,
    transform,
)

from threadlens.functions.dates import before_year, seconds_between
from threadlens.functions.forum import is_answer, is_question, parse_tags
from threadlens.functions.numbers import arg_max, signed_log
from threadlens.functions.text import words
from threadlens.models import CUTOFF_YEAR
from threadlens.models.linear import (
    author_features,
    predict_value,
    predict_probability,
    with_author,
    with_features,
)
from threadlens.operators.joins import lookup
from threadlens.operators.sizing import repartition_small_input
from threadlens.plans.merges import count_negative_votes
from threadlens.sources.scratch import materialize
from threadlens.sources.tables import read_table, read_tables

_SECONDS_PER_DAY = 24 * 3600


def predict_negative_votes(
    posts: DataFrame, users: DataFrame, votes: DataFrame, cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Predict the ``risk`` of a negative vote for each question or answer since ``cutoff_year``.

    The result includes the actual outcome. The features are the post's words, tags, length and type
    and its author's counters; the post's own counters are excluded.
    """
    qa_posts = posts.filter(is_question() | is_answer()).withColumnRenamed(
        "id", "post_id"
    )
    # Join the text columns last so they are shuffled only once.
    authors = with_author(qa_posts.select("post_id", "owner_user_id"), users)
    texts = qa_posts.select(
        "post_id", "post_type_id", "creation_date", "title", "body", "tags"
    )
    posts_with_votes = (
        repartition_small_input(texts)
        .join(authors, "post_id", "left")
        .join(count_negative_votes(votes), "post_id", "left")
    )
    numeric_features = {"question": is_question(), "length": signed_log(length("body"))}
    tokens = concat(words("title", "body"), transform(parse_tags(), _to_tag_token))
    rows = with_features(posts_with_votes, numeric_features | author_features(), tokens)
    is_train = before_year("creation_date", cutoff_year)
    got_negative = isnotnull("negative_votes")
    return predict_probability(
        rows.filter(is_train), got_negative, rows.filter(~is_train)
    ).select(
        "post_id", got_negative.alias("got_negative"), col("estimate").alias("risk")
    )


def predict_views(posts: DataFrame, cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    """Return ``predicted_views`` for questions since ``cutoff_year`` or with no date or view count.

    Regresses log views on the question's other counters, its tags and its age.
    """
    counters = ["score", "answer_count", "comment_count", "favorite_count"]
    questions = posts.filter(is_question())
    latest_date = questions.agg(F.max("creation_date")).scalar()
    numeric_features = {
        **{name: signed_log(name) for name in counters},
        **{f"no_{name}": isnull(name) for name in counters},
        # Offset the age by a year so the newest questions are not extreme outliers.
        "age": log(
            365 + seconds_between("creation_date", latest_date) / _SECONDS_PER_DAY
        ),
        "undated": isnull("creation_date"),
        "closed": isnotnull("closed_date"),
        "solved": isnotnull("accepted_answer_id"),
    }
    rows = with_features(questions, numeric_features, parse_tags())
    is_before_cutoff = before_year("creation_date", cutoff_year)
    is_train = (is_before_cutoff & (col("view_count") >= 0)).eqNullSafe(True)
    predictions = predict_value(
        rows.filter(is_train), log1p("view_count"), rows.filter(~is_train)
    )
    clipped = greatest(least("estimate", lit(math.log(2**63))), lit(0.0))
    return predictions.select(
        col("id").alias("post_id"),
        "view_count",
        expm1(clipped).alias("predicted_views"),
    )


def predict_accepted_answers(
    posts: DataFrame, users: DataFrame, cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Predict the accepted answer for questions since ``cutoff_year`` that accepted one of several.

    The features are an answer's words, plus its response time, length and author reputation
    relative to the other answers to the same question.
    """
    answers = posts.filter(is_answer()).selectExpr(
        "id", "parent_id AS question_id", "creation_date", "owner_user_id", "body"
    )
    questions = posts.filter(is_question() & isnotnull("creation_date")).selectExpr(
        "id AS question_id", "accepted_answer_id", "creation_date AS asked_at"
    )
    solved_questions = questions.filter(isnotnull("accepted_answer_id"))
    matched_answers = lookup(answers, solved_questions, ["question_id"])
    candidates = materialize(
        with_author(matched_answers, users, sample_from=answers), "answers"
    )

    base_features = {
        "wait": signed_log(
            greatest(seconds_between("asked_at", "creation_date"), lit(0))
        ),
        "length": signed_log(length("body")),
        "standing": signed_log("reputation"),
    }
    is_accepted = col("id") == col("accepted_answer_id")
    question_stats = (
        candidates.groupBy("question_id")
        .agg(
            count("*").alias("rivals"),
            bool_or(is_accepted).alias("has_winner"),
            F.min("creation_date").alias("first_at"),
            *(
                avg(value).alias(f"usual_{name}")
                for name, value in base_features.items()
            ),
        )
        .filter("has_winner AND rivals >= 2")
    )
    numeric_features = {
        name: value - col(f"usual_{name}") for name, value in base_features.items()
    } | {
        "first": col("creation_date") == col("first_at"),
        "undated": isnull("creation_date"),
        "rivals": log("rivals"),
    }
    rows = with_features(
        lookup(candidates, question_stats, ["question_id"]),
        numeric_features,
        words("body"),
    )
    is_train = before_year("asked_at", cutoff_year)
    return (
        predict_probability(rows.filter(is_train), is_accepted, rows.filter(~is_train))
        .groupBy("question_id", "accepted_answer_id")
        .agg(arg_max("id", by="estimate").alias("predicted_answer_id"))
    )


def negative_vote_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a negative vote for posts since 2022, training on earlier posts."""
    return predict_negative_votes(
        *read_tables(spark, data_dir, "posts", "users", "votes")
    )


def question_views_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict views for questions since 2022 and for those with a missing view count."""
    return predict_views(read_table(spark, data_dir, "posts"))


def accepted_answer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual accepted answers for questions since 2022."""
    return predict_accepted_answers(*read_tables(spark, data_dir, "posts", "users"))


def _to_tag_token(tag: Column) -> Column:
    return concat(lit("#"), tag)
