"""Scalability tests: physical plan shape and row distribution across partitions."""

import operator
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, spark_partition_id

from tests.support import get_physical_plan, collect_rows
from threadlens.catalog import find_jobs
from threadlens.graph.edges import messenger
from threadlens.operators.balanced_join import balanced_join
from threadlens.operators.groups import with_group_aggregates
from threadlens.operators.joins import lookup
from threadlens.operators.ranking import number_rows
from threadlens.operators.reducers import Combiner
from threadlens.operators.running import compute_running_totals
from threadlens.operators.skew import SALT, find_hot_keys
from threadlens.operators.tallies import reduce_groups
from threadlens.plans import ordering, report, tags
from threadlens.session import session_settings
from threadlens.sources.tables import read_tables
from threadlens.streaming import posts
from threadlens.streaming.feeds import StreamConfig

BATCH_JOBS = {
    name: job for name, job in find_jobs().items() if ".plans." in job.__module__
}
ROWS, PARTITIONS = 240_000, 16


@pytest.fixture(autouse=True)
def fixed_partitions(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(PARTITIONS),
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["1", "NULL"])
def skewed(request, spark):
    """Return a DataFrame in which one key, possibly null, accounts for a third of the rows."""
    return spark.range(ROWS).selectExpr(
        "id", f"if(id % 3 = 0, {request.param}, id div 7) AS key"
    )


def assert_balanced(df):
    rows_df = df.select(spark_partition_id().alias("task"), F.hash("*").alias("row"))
    partition_stats_df = rows_df.groupBy("task").agg(count("*"), F.max("row"))
    partition_sizes = [size for _, size, _ in collect_rows(partition_stats_df)]
    assert sum(partition_sizes) == ROWS
    assert max(partition_sizes) < 1.7 * ROWS / PARTITIONS


def test_lookup_balances_hot_key(spark, skewed):
    names_df = spark.range(ROWS).selectExpr("id AS key", "string(id) AS name")
    assert_balanced(lookup(skewed, names_df, ["key"], "left"))


def test_lookup_balances_duplicate_rows(spark):
    duplicates_df = spark.range(ROWS, numPartitions=64).selectExpr(
        "if(id % 3 = 0, 1, id) AS key"
    )
    assert_balanced(lookup(duplicates_df, spark.range(ROWS).toDF("key"), ["key"]))


def test_salting_splits_many_equally_hot_keys(spark):
    df = spark.range(8_000_000).selectExpr("id", "id % 200 AS key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        salted_df = find_hot_keys(df, ["key"]).spread(df, ["key"])
    max_group_size = (
        salted_df.groupBy("key", SALT).count().agg(F.max("count")).first()[0]
    )
    assert max_group_size < 8_000_000 / 2000 / 4


def test_quick_answers_balances_same_day_answers_to_one_question(
    spark, tmp_path, monkeypatch
):
    feed = StreamConfig(spark, str(tmp_path / "input"), str(tmp_path / "output"))
    spark.range(2 * ROWS).selectExpr(
        "id",
        f"if(id < {ROWS}, 1, 2) AS post_type_id",
        f"if(id % 3 = 0, 1, id - {ROWS}) AS parent_id",
        "TIMESTAMP_NTZ '2020-01-01' AS creation_date",
    ).write.parquet(feed.input_dir)
    monkeypatch.setattr(posts, "materialize", lambda df, _: assert_balanced(df) or df)
    assert posts.update_quick_answers(feed).count() == ROWS


def test_group_aggregates_balance_hot_key(skewed):
    assert_balanced(with_group_aggregates(skewed, ["key"], {"total": F.sum("id")}))


def test_running_totals_balance_hot_key(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    bucket = floor(col("id") / 500)
    assert_balanced(
        compute_running_totals(
            skewed, ["key"], "id", bucket, sums_before={"n": lit(1)}, hot=hot_keys
        )
    )


def test_message_passing_balances_high_degree_node(spark):
    edges_df = spark.range(ROWS).selectExpr("if(id % 3 = 0, 1, id) AS src", "id AS dst")
    with messenger(edges_df) as send:
        assert_balanced(send(spark.range(ROWS).toDF("node")))


@pytest.mark.parametrize(
    "step",
    [
        lambda df: with_group_aggregates(df, ["key"], {"total": F.sum("id")}),
        lambda df: number_rows(df, ["key", "id"]),
        lambda df: balanced_join(
            df, df.where("id < 9").toDF("n", "key"), ["key"], "full"
        ),
        lambda df: reduce_groups(
            df, ["key"], "id", {"total": Combiner(sum, operator.add)}
        ),
    ],
    ids=["salted join", "numbering", "join on a grid", "combiner"],
)
def test_result_is_unchanged_after_shuffle_file_loss(spark, skewed, step):
    result_rdd = step(skewed.repartition(5, "id")).rdd
    expected = Counter(result_rdd.collect())
    first_half = spark.sparkContext.runJob(result_rdd, list, range(PARTITIONS // 2))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    second_half = spark.sparkContext.runJob(
        result_rdd, list, range(PARTITIONS // 2, PARTITIONS)
    )
    assert Counter(first_half + second_half) == expected


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_jobs_avoid_cross_joins_global_windows_and_python_udfs(
    spark, awkward_site, name
):
    plan = get_physical_plan(BATCH_JOBS[name](spark, awkward_site))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|InPandas", plan)
    # post_vote_half_life is exempt: its purpose is to run caller-supplied Python functions.
    assert ("InArrow" in plan) == (name == "post_vote_half_life")
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    "job",
    [
        report.top_users_by_question_views,
        report.top_questions_by_comment_score,
        report.top_posts_by_period_votes,
    ],
)
def test_rankings_avoid_global_sort_and_prune_long_text_columns(spark, usual_site, job):
    plan = get_physical_plan(job(spark, usual_site))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert not re.search(r"\b(body|about_me|text):string", plan)


def test_filters_are_pushed_down(spark, usual_site):
    top_users_df = report.top_users_by_question_views(spark, usual_site)
    assert "EqualTo(post_type_id,1)" in get_physical_plan(top_users_df)
    (votes_df,) = read_tables(spark, usual_site, "votes")
    assert "In(vote_type_id" in get_physical_plan(report.count_period_votes(votes_df))


def test_commented_questions_are_ranked_without_text_columns_and_fetched_by_id(
    spark, usual_site
):
    comments_df, *other_dfs = read_tables(
        spark, usual_site, "comments", "posts", "users"
    )
    plan = get_physical_plan(
        report.select_top_commented_questions(
            report.sum_comment_scores(comments_df), *other_dfs
        )
    )
    assert "TakeOrderedAndProject" in plan and not re.search(
        ":string|rangepartitioning", plan
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)
    fetch_plan = get_physical_plan(
        report.top_questions_by_comment_score(spark, usual_site)
    )
    assert fetch_plan.count("FileScan") == fetch_plan.count("In(id, [") == 2
    assert "hashpartitioning" not in fetch_plan


def test_top_badge_uses_single_scan_without_join_or_window(spark, usual_site):
    plan = get_physical_plan(report.top_badge_per_year(spark, usual_site))
    assert plan.count("FileScan") == 1 and not re.search("Join|Window", plan)


@pytest.mark.parametrize(
    "job", [ordering.top_row_per_group, tags.top_questions_per_tag]
)
def test_window_group_limit_is_applied_before_shuffle(spark, usual_site, job):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial",
        get_physical_plan(job(spark, usual_site)),
    )
