"""Recommend new tags to answerers based on the interests they share with other users.

Answerers are modelled as a mixture of a fixed number of interest profiles, each a distribution over
tags. Fitting uses only joins and sums over the user-tag counts, and never computes user-user or
tag-tag pairs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
)

from threadlens.functions.dates import before_year
from threadlens.functions.forum import is_answer, is_question, parse_tags
from threadlens.models import CUTOFF_YEAR
from threadlens.operators.groups import sum_by
from threadlens.operators.joins import lookup
from threadlens.operators.ranking import top_per_group, top_rows
from threadlens.sources.scratch import materialize_and_measure
from threadlens.sources.tables import read_table

# Total pseudocount used to smooth each profile towards the site-wide tag distribution.
_PRIOR_COVERAGE_COUNT = 50


def count_covered_tags(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Count the ``answers`` per user and question tag."""
    user_answers = answers.filter(isnotnull("owner_user_id")).select(
        "parent_id", "owner_user_id"
    )
    return (
        lookup(user_answers, questions.select("id", "tags"), {"parent_id": "id"})
        .select(
            col("owner_user_id").alias("user_id"), explode(parse_tags()).alias("tag")
        )
        .groupBy("user_id", "tag")
        .agg(count("*").alias("answers"))
    )


def recommend_tags(
    user_tags: DataFrame, k: int = 5, num_profiles: int = 24, num_iterations: int = 2
) -> DataFrame:
    """Return each user's top ``k`` tags among those that only other users have answered in.

    Profiles are seeded from the tags with the most answerers and refined by
    expectation-maximization. A tag's score is its probability in the user's most likely profile
    plus its site-wide probability.
    """
    user_tags, metrics = materialize_and_measure(
        user_tags, "covered-tags", rows=count("*")
    )
    seeds = top_rows(
        user_tags.groupBy("tag").count(), [desc("count"), "tag"], num_profiles
    ).collect()
    if not seeds:
        return user_tags.select("user_id", lit(1).alias("position"), "tag")
    profile_cols = [f"profile_{i}" for i in range(len(seeds))]

    seed_counts = (
        user_tags.groupBy("user_id")
        .pivot("tag", [seed.tag for seed in seeds])
        .sum("answers")
    )
    log_likelihoods = seed_counts.toDF("user_id", *profile_cols).selectExpr(
        "user_id",
        *(f"ln(coalesce({name}, 0) + 0.001D) AS {name}" for name in profile_cols),
    )
    for _ in range(1 + num_iterations):
        tag_probs = _fit_profiles(
            user_tags, log_likelihoods, profile_cols, metrics["rows"]
        )
        log_likelihoods = _compute_user_log_likelihoods(
            user_tags, tag_probs, profile_cols
        )

    profile_values = array(*profile_cols)
    best_profile = (array_position(profile_values, array_max(profile_values)) - 1).cast(
        "int"
    )
    users = log_likelihoods.select("user_id", best_profile.alias("profile"), "tags")
    tag_scores = tag_probs.select(
        "tag", "usual", posexplode(profile_values).alias("profile", "share")
    )
    return _top_uncovered_tags(
        users, tag_scores.withColumn("appeal", expr("share + usual")), user_tags, k
    )


def answerer_tag_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new tags to each user who answered before 2022, using only those answers."""
    posts = read_table(spark, data_dir, "posts")
    answers = posts.filter(is_answer() & before_year("creation_date", CUTOFF_YEAR))
    return recommend_tags(count_covered_tags(answers, posts.filter(is_question())))


def _fit_profiles(
    user_tags: DataFrame,
    log_likelihoods: DataFrame,
    profile_cols: list[str],
    num_user_tags: int,
) -> DataFrame:
    """Estimate each profile's tag probabilities from the users' per-profile log-likelihoods."""
    max_expr = f"array_max(array({', '.join(profile_cols)}))"
    likelihoods = log_likelihoods.selectExpr("*", f"{max_expr} AS best").selectExpr(
        "user_id", *(f"exp({name} - best) AS {name}" for name in profile_cols)
    )
    responsibilities = likelihoods.selectExpr(
        "*", f"{' + '.join(profile_cols)} AS odds"
    ).selectExpr("user_id", *(f"{name} / odds AS {name}" for name in profile_cols))
    weighted_tags = lookup(user_tags, responsibilities, ["user_id"]).selectExpr(
        "tag", f"1 / {num_user_tags} AS usual", *profile_cols
    )
    counts, totals = materialize_and_measure(
        sum_by(weighted_tags, "tag"),
        "profiles",
        **{name: F.sum(name) for name in profile_cols},
    )
    smoothing_template = "({0} + {1} * usual) / {2}D AS {0}"
    return counts.selectExpr(
        "tag",
        "usual",
        *(
            smoothing_template.format(
                name, _PRIOR_COVERAGE_COUNT, totals[name] + _PRIOR_COVERAGE_COUNT
            )
            for name in profile_cols
        ),
    )


def _compute_user_log_likelihoods(
    user_tags: DataFrame, tag_probs: DataFrame, profile_cols: list[str]
) -> DataFrame:
    """Return each user's ``tags`` count and their answers' log-likelihood under each profile."""
    terms = lookup(user_tags, tag_probs, ["tag"]).selectExpr(
        "user_id",
        "1 AS tags",
        *(f"answers * ln({name}) AS {name}" for name in profile_cols),
    )
    return sum_by(terms, "user_id")


def _top_uncovered_tags(
    users: DataFrame, tag_scores: DataFrame, user_tags: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` tags that each user has not answered in.

    For a user with n tags, only the top n + k tags of their profile need to be considered.
    """
    users, metrics = materialize_and_measure(
        users, "answerers", most_tags=F.max("tags")
    )
    max_rank = metrics["most_tags"] + k
    top_tags = top_per_group(
        tag_scores, ["profile"], [desc("appeal"), "tag"], max_rank, "place"
    )
    user_ranks = users.selectExpr(
        "user_id", "profile", f"explode(sequence(1, int(tags) + {k})) place"
    )
    candidates = lookup(
        user_ranks, top_tags.select("profile", "place", "tag"), ["profile", "place"]
    )
    new_tags = candidates.join(user_tags, ["user_id", "tag"], "anti")
    return top_per_group(new_tags, ["user_id"], ["place"], k).select(
        "user_id", "position", "tag"
    )
