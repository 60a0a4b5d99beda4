"""Analyses of badge awards."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    make_dt_interval,
    posexplode,
    when,
)

from threadlens.functions.dates import format_year
from threadlens.operators.columns import union_by_name
from threadlens.operators.running import compute_running_totals
from threadlens.operators.skew import find_hot_keys
from threadlens.plans.report import count_awards
from threadlens.sources.tables import read_table, read_tables


def rank_badges_per_year(badges: DataFrame) -> DataFrame:
    """Return each badge's award count, share and rank per year, plus its previous-year share.

    ``previous_share`` is 0 for a badge absent the year before, and null if that year had no awards.
    """
    awards = count_awards(badges)
    # Badges with equal counts share a rank, so only each year's distinct counts need sorting.
    by_year = Window.partitionBy("year")
    cumulative_badges = F.sum("count").over(by_year.orderBy(desc("awards")))
    ranked_counts = (
        awards.groupBy("year", "awards")
        .count()
        .select(
            "year",
            "awards",
            (col("awards") / F.sum(col("awards") * col("count")).over(by_year)).alias(
                "share"
            ),
            (cumulative_badges - col("count") + 1).cast("int").alias("place"),
        )
    )
    totals = (
        awards.groupBy("year").sum("awards").toDF("previous_year", "previous_total")
    )
    is_previous_year = col("year") - 1 == col("previous_year")
    previous_year_window = (
        Window.partitionBy("name").orderBy("year").rangeBetween(-1, -1)
    )
    previous_awards = coalesce(F.sum("awards").over(previous_year_window), lit(0))
    return (
        awards.join(ranked_counts, ["year", "awards"])
        .join(
            broadcast(totals), is_previous_year, "left"
        )  # totals has one row per calendar year
        .withColumn("previous_share", previous_awards / col("previous_total"))
        .withColumn("year", format_year("year"))
        .select("year", "name", "awards", "share", "place", "previous_share")
    )


def compare_activity_around_badges(
    badges: DataFrame, posts: DataFrame, days: int = 30
) -> DataFrame:
    """For each badge, count its holders' posts in the ``days`` before and after their first award.

    Joining badges to posts by user would cause a many-to-many row explosion. Instead, three markers
    per badge (window start, award time and window end) are added to the user's post timeline, and
    the counts are the differences between the running post totals at those markers.
    """
    interval = make_dt_interval(lit(days))
    earned_at = col("earned_at")
    markers = (
        badges.filter(isnotnull("user_id") & isnotnull("name") & isnotnull("date"))
        .groupBy("user_id", "name")
        .agg(F.min("date").alias("earned_at"))
        .select(
            "user_id",
            "name",
            posexplode(
                array(earned_at - interval, earned_at, earned_at + interval)
            ).alias("mark", "time"),
        )
    )
    post_events = posts.filter(
        isnotnull("owner_user_id") & isnotnull("creation_date")
    ).selectExpr("owner_user_id AS user_id", "creation_date AS time", "1 AS posts")
    timeline = compute_running_totals(
        union_by_name([markers, post_events]),
        ["user_id"],
        "time",
        col("time").cast("date"),
        sums_before={"so_far": col("posts")},
        hot=find_hot_keys(
            post_events.select("user_id").union(badges.select("user_id")), ["user_id"]
        ),
    )
    at_start, at_award, at_end = (
        F.max(when(col("mark") == n, col("so_far"))) for n in range(3)
    )
    return (
        timeline.filter(isnotnull("mark"))
        .groupBy("user_id", "name")
        .agg((at_award - at_start).alias("before"), (at_end - at_award).alias("after"))
        .groupBy("name")
        .agg(
            count("*").alias("holders"),
            F.sum("before").alias("posts_before"),
            F.sum("after").alias("posts_after"),
            count_if(col("after") > col("before")).alias("more_active"),
        )
    )


def badge_shares_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each badge's share and rank per year, plus its previous-year share."""
    return rank_badges_per_year(read_table(spark, data_dir, "badges"))


def badge_activity_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare users' post counts in the 30 days before and after first earning a badge."""
    return compare_activity_around_badges(
        *read_tables(spark, data_dir, "badges", "posts")
    )
