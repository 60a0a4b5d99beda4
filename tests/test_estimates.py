"""Compare sketch estimates with exact counts, on inputs large enough to force approximation."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import bag, collect_rows
from threadlens.plans import estimates
from threadlens.sources.tables import read_tables


@pytest.fixture(
    scope="module", params=["crowded", "usual_site", "awkward_site", "empty_site"]
)
def tables(request, spark):
    """Return the posts, comments and votes DataFrames."""
    if request.param != "crowded":
        site_dir = request.getfixturevalue(request.param)
        return read_tables(spark, site_dir, "posts", "comments", "votes")
    df = spark.range(450_000).selectExpr(
        "id",
        "make_timestamp_ntz(2019 + id % 3, 1 + id % 2, 1, 0, 0, 0) AS creation_date",
        "pmod(xxhash64(id), 150000) AS owner_user_id",
        "owner_user_id AS view_count",
        "2 * owner_user_id AS user_id",
        "if(id % 10 = 0, ceil(sqrt(owner_user_id)), id) AS post_id",
        "1 AS post_type_id",
        "3 AS vote_type_id",
    )
    return df, df.filter("id < 50000"), df


def active_users(posts, comments):
    users_by_period = defaultdict(set)
    post_activity = posts.select("owner_user_id", "creation_date")
    for user_id, timestamp in collect_rows(
        post_activity.union(comments.select("user_id", "creation_date")).dropna()
    ):
        for period in (
            f"{timestamp.year}-{timestamp.month:02}",
            str(timestamp.year),
            "all",
        ):
            users_by_period[period].add(user_id)
    return users_by_period


def test_distinct_user_estimates_are_within_five_percent(tables):
    posts, comments, _ = tables
    exact = active_users(posts, comments)
    estimated_counts = dict(
        collect_rows(estimates.estimate_active_users(posts, comments))
    )
    exact_counts = {period: len(users) for period, users in exact.items()}
    assert estimated_counts == pytest.approx(exact_counts, rel=0.05, abs=2)

    overlaps = collect_rows(estimates.estimate_yearly_overlap(posts, comments))
    years = sorted(period for period in exact if len(period) == 4)
    assert sorted(row[:2] for row in overlaps) == list(combinations(years, 2))
    for year_a, year_b, union_size, intersection_size in overlaps:
        tolerance = max(2, 0.05 * len(exact[year_a] | exact[year_b]))
        assert abs(union_size - len(exact[year_a] | exact[year_b])) <= tolerance
        assert abs(intersection_size - len(exact[year_a] & exact[year_b])) <= tolerance
        assert 0 <= intersection_size <= union_size


def test_user_estimates_are_invariant_to_duplicates_and_row_order(tables):
    posts, comments, _ = tables
    duplicated_dfs = [df.union(df).repartition(3) for df in (posts, comments)]
    for estimator in (
        estimates.estimate_active_users,
        estimates.estimate_yearly_overlap,
    ):
        assert bag(estimator(posts.coalesce(1), comments.coalesce(1))) == bag(
            estimator(*duplicated_dfs)
        )


def test_quantile_rank_error_is_within_tolerance(tables):
    views_by_year = defaultdict(list)
    questions = tables[0].filter("post_type_id = 1 AND view_count IS NOT NULL")
    for year, view_count in collect_rows(
        questions.select(F.year("creation_date"), "view_count")
    ):
        views_by_year[year and str(year)].append(view_count)
    rows = collect_rows(estimates.estimate_view_quantiles(tables[0]))
    assert bag(row[:2] for row in rows) == bag(
        (year, len(views)) for year, views in views_by_year.items()
    )
    for year, num_questions, *quantiles in rows:
        sorted_views = sorted(views_by_year[year])
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(sorted_views, value) + 1,
                bisect_right(sorted_views, value) + 1,
            )
            assert (
                min(abs(rank - probability * num_questions) for rank in ranks)
                <= 0.001 * num_questions + 1
            )


def test_most_voted_posts_include_all_heavy_hitters_and_exclude_infrequent_posts(
    tables,
):
    period_by_year = {2019: "during", 2020: "during", 2021: "during", 2022: "after"}
    eligible_votes = tables[2].filter(
        "vote_type_id IN (3, 4, 12) AND post_id IS NOT NULL"
    )
    votes = collect_rows(eligible_votes.select(F.year("creation_date"), "post_id"))
    exact_counts = Counter(
        (period_by_year.get(year, "before"), post_id) for year, post_id in votes
    )
    period_totals = Counter(period for period, _ in exact_counts.elements())
    rows = collect_rows(estimates.estimate_most_voted_posts(tables[2]))
    estimated_counts = {(period, post_id): count for period, post_id, count in rows}
    assert len(estimated_counts) == len(rows)
    assert {
        key for key, n in exact_counts.items() if n >= period_totals[key[0]] / 10_000
    } <= estimated_counts.keys()
    for key, count in estimated_counts.items():
        assert exact_counts[key] >= period_totals[key[0]] / 20_000
        assert abs(count - exact_counts[key]) <= period_totals[key[0]] / 20_000
