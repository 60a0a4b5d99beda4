"""Aggregations of post age at vote time, using caller-supplied reducers."""

import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from threadlens.operators.joins import lookup
from threadlens.operators.reducers import Combiner
from threadlens.operators.tallies import Reducer, reduce_groups
from threadlens.sources.tables import read_tables

# DuckDB reference query for post_vote_half_life.
POST_VOTE_HALF_LIFE_SQL = """
SELECT post_id, count(*) AS votes, count(days) AS timed_votes,
       list(days ORDER BY days NULLS LAST)[(count(days) + 1) // 2] AS half_life_days,
       avg(days) AS mean_days
FROM (
    SELECT v.post_id, v.creation_date::DATE - p.creation_date::DATE AS days
    FROM votes v JOIN posts p ON p.id = v.post_id
)
GROUP BY post_id
"""


def aggregate_vote_ages(
    posts: DataFrame,
    votes: DataFrame,
    keys: Sequence[str],
    reducers: Mapping[str, Reducer],
) -> DataFrame:
    """Aggregate post age at vote time, in calendar days, for votes with a matching post.

    The grouping ``keys`` may name columns from either table, with ``votes`` taking precedence. Each
    reducer receives one value per vote, which is null if either date is null.
    """
    day = col("creation_date").cast("date")
    vote_keys = [key for key in keys if key in votes.columns and key != "post_id"]
    post_keys = [key for key in keys if key not in votes.columns]
    vote_dates = votes.select("post_id", day.alias("_voted"), *vote_keys)
    post_dates = posts.select(
        col("id").alias("post_id"), day.alias("_posted"), *post_keys
    )
    age_days = datediff("_voted", "_posted").cast("long")
    vote_ages = lookup(vote_dates, post_dates, ["post_id"]).withColumn("_age", age_days)
    return reduce_groups(vote_ages, keys, "_age", reducers, keep_nulls=True)


def count_known(values: Sequence[int | None]) -> int:
    """Count the non-null values."""
    return len(values) - values.count(None)


def lower_median(ascending: Sequence[int | None]) -> int | None:
    """Return the lower median of the non-null values. The input must be sorted with nulls last."""
    non_null_count = count_known(ascending)
    return ascending[(non_null_count - 1) // 2] if non_null_count else None


NON_NULL_MEAN = Combiner(
    partial=lambda values: (sum(filter(None, values)), count_known(values)),
    merge=lambda left, right: (left[0] + right[0], left[1] + right[1]),
    finish=lambda state: state[0] / state[1] if state[1] else None,
)


def post_vote_half_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days each post took to receive half its votes, and its mean age at vote time."""
    reducers = {
        "votes": len,
        "timed_votes": Combiner(count_known, operator.add),
        "half_life_days": lower_median,
        "mean_days": NON_NULL_MEAN,
    }
    return aggregate_vote_ages(
        *read_tables(spark, data_dir, "posts", "votes"), ["post_id"], reducers
    )
