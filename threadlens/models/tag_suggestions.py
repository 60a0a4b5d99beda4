"""Suggest tags from question text. The model is a DataFrame, so it scales to any vocabulary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    isnull,
    lit,
    sqrt,
    struct,
)

from threadlens.functions.base import posexplode_outer_once
from threadlens.functions.dates import before_year
from threadlens.functions.forum import is_question, parse_tags
from threadlens.functions.text import words
from threadlens.models import CUTOFF_YEAR
from threadlens.operators.groups import sum_by
from threadlens.operators.joins import lookup
from threadlens.operators.ranking import top_per_group, top_rows
from threadlens.operators.sizing import repartition_small_input
from threadlens.sources.scratch import materialize
from threadlens.sources.tables import read_table

# Pseudocount of average questions added to each word, which shrinks the weights of rare words.
_PRIOR_QUESTIONS = 10

# Keep a word-tag pair if its count is this many standard deviations above chance and it reaches the
# minimum weight. On large datasets the significance test alone lets negligible effects through.
_SIGNIFICANCE_THRESHOLD = 3
_MIN_WEIGHT = 0.01


def fit_tag_model(questions: DataFrame) -> DataFrame:
    """Estimate how much each ``word`` raises the probability of each associated ``tag``.

    Rows with a null word list all tags. ``prior`` is the fraction of questions with the tag.
    """
    wildcard = lit(None).cast("string")
    # Null is a wildcard for any word or tag, so one aggregation also yields the marginal counts.
    counts = materialize(
        repartition_small_input(questions.select("title", "body", "tags"))
        .select(
            array_append(array_distinct(words("title", "body")), wildcard).alias(
                "words"
            ),
            array_append(parse_tags(), wildcard).alias("tags"),
        )
        .select(posexplode_outer_once("words").alias("word_place", "word"), "tags")
        .select("word", posexplode_outer_once("tags").alias("tag_place", "tag"))
        .groupBy("word", "tag")
        .count(),
        "word-tag-counts",
    )
    total_questions = (
        counts.filter("word IS NULL AND tag IS NULL").select("count").scalar()
    )
    tag_priors = counts.filter("word IS NULL AND tag IS NOT NULL").select(
        "tag", (col("count") / total_questions).alias("prior")
    )
    word_counts = counts.filter("word IS NOT NULL AND tag IS NULL").selectExpr(
        "word", "count AS uses"
    )
    pairs = lookup(
        lookup(counts, tag_priors, ["tag"]), word_counts, ["word"], sample_from=counts
    )
    expected_count = col("uses") * col("prior")
    excess = col("count") - expected_count
    weight = excess / (col("uses") + _PRIOR_QUESTIONS)
    is_predictive = (excess > _SIGNIFICANCE_THRESHOLD * sqrt(expected_count)) & (
        weight >= _MIN_WEIGHT
    )
    weights = pairs.filter(is_predictive).select(
        "word", "tag", "prior", weight.alias("weight")
    )
    return materialize(
        weights.unionByName(tag_priors, allowMissingColumns=True), "tag-model"
    )


def suggest_tags(questions: DataFrame, model: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` tags per question, scored as the tag's prior plus its word weights.

    Weights are positive, so a tag with no associated word in the question can rank only if it is
    among the ``k`` most common. Scoring those and the associated tags equals scoring every tag.
    """
    common_tags = top_rows(model.filter(isnull("word")), [desc("prior"), "tag"], k)
    fallback = common_tags.agg(collect_list(struct("tag", "prior"))).scalar()
    defaults = questions.select(
        col("id").alias("post_id"), fallback.alias("tags")
    ).select("post_id", inline("tags"), lit(0.0).alias("weight"))
    question_words = questions.select(
        col("id").alias("post_id"),
        explode(array_distinct(words("title", "body"))).alias("word"),
    )
    candidates = (
        lookup(question_words, model, ["word"]).drop("word").unionByName(defaults)
    )
    scores = sum_by(candidates, "post_id", "tag", "prior")
    top_tags = top_per_group(
        scores, ["post_id"], [expr("prior + weight").desc(), "tag"], k
    )
    return top_tags.select("post_id", "position", "tag")


def tag_suggestion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three tags for each question from 2022 onwards, training on earlier questions."""
    questions = read_table(spark, data_dir, "posts").filter(is_question())
    is_training = before_year("creation_date", CUTOFF_YEAR)
    return suggest_tags(
        questions.filter(~is_training), fit_tag_model(questions.filter(is_training))
    )
