"""Tests for the five report analyses on a small dataset with hand-computed results."""

from datetime import datetime
from functools import partial

import pytest

from tests import sites
from tests.support import bag, duckdb_rows, collect_rows, table
from threadlens.functions.forum import Periods
from threadlens.plans import equivalence, report
from threadlens.plans.deliveries import run_supported_analyses
from threadlens.plans.report_sql import REPORT_SQL
from threadlens.schemas import MissingColumnsError
from threadlens.sources.tables import read_table

at = datetime.fromisoformat


@pytest.fixture(scope="module")
def tables(spark):
    badges = {
        2019: ["Teacher", "Student"],
        2020: ["Editor", "Editor", "Editor", "Critic"],
        2021: ["Teacher", "Student", None, "Critic"],
        2022: [None, None, ""],
    }
    return {
        "users": table(
            spark,
            "users",
            "id display_name reputation location",
            (1, "Ann", 100, "Oslo"),
            (2, "Bo", 50, ""),
            (3, "Ann", 7, None),
            (4, "Cy", 1, "Lima"),
            (5, "Di", 9, "Rome"),
        ),
        "posts": table(
            spark,
            "posts",
            "id post_type_id creation_date view_count owner_user_id title comment_count",
            (10, 1, at("2018-12-31T23:59:59.999"), 100, 1, "Visa", 2),
            (11, 1, at("2019-01-01"), None, 1, "Rail", 1),
            (12, 1, at("2019-06-15"), 100, 2, "Ferry", 7),
            (13, 2, at("2020-02-29"), 500, 2, "", 1),
            (14, 1, at("2021-03-01"), 40, 3, "Bus", 1),
            (15, 1, at("2021-07-04"), 900, None, "Ownerless", 1),
            (16, 1, at("2022-01-01"), 800, 99, "Orphan", 0),
            (17, 1, None, None, 4, None, 1),
        ),
        "comments": table(
            spark,
            "comments",
            "post_id score",
            *[(10, 3), (10, 3), (11, 6), (12, 2), (12, None)],
            *[(13, 50), (14, 9), (15, 20), (17, None), (999, 5)],
        ),
        "badges": table(
            spark,
            "badges",
            "name date",
            ("Undated", None),
            *(
                (name, datetime(year, 1, 1))
                for year, names in badges.items()
                for name in names
            ),
        ),
        "votes": table(
            spark,
            "votes",
            "post_id vote_type_id creation_date",
            (11, 3, at("2018-12-31")),
            (11, 3, at("2019-01-01")),
            (11, 4, at("2021-12-31")),
            (11, 12, at("2022-01-01")),
            (11, 3, at("2023-01-01")),
            (10, 3, at("2020-05-05")),
            (10, 3, at("2020-05-06")),
            (10, 2, at("2020-05-07")),
            (12, 3, at("2022-06-01")),
            (13, 3, at("2020-06-01")),
            (14, 12, at("2021-04-01")),
            (14, 3, None),
            (17, 3, at("2020-01-01")),
            (999, 3, at("2020-01-01")),
        ),
    }


@pytest.fixture(params=["small", "as_if_large"])
def results(request, tables):
    if request.param != "small":
        request.getfixturevalue(request.param)
    return report.run_analyses(tables)


def test_undated_posts_are_grouped_under_null_year(results):
    expected = [
        ("2018", 1),
        ("2019", 2),
        ("2020", 1),
        ("2021", 2),
        ("2022", 1),
        (None, 1),
    ]
    assert bag(results["posts_per_year"]) == bag(expected)


def test_top_users_are_grouped_by_id_with_null_views_last(results):
    expected = [(1, "Ann", 100), (2, "Bo", 100), (3, "Ann", 40), (4, "Cy", None)]
    assert collect_rows(results["top_users_by_question_views"]) == expected


def test_top_badge_per_year_breaks_ties_by_name(results):
    expected = [
        ("2019", "Student", 0.5),
        ("2020", "Editor", 0.75),
        ("2021", "Critic", 0.25),
        ("2022", None, 2 / 3),
    ]
    assert bag(results["top_badge_per_year"]) == bag(expected)


def test_top_questions_by_comment_score_preserve_nulls_and_stored_counts(results):
    assert collect_rows(results["top_questions_by_comment_score"]) == [
        (14, "Bus", 1, 40, 9, "Ann", 7, None),
        (10, "Visa", 2, 100, 6, "Ann", 100, "Oslo"),
        (11, "Rail", 1, None, 6, "Ann", 100, "Oslo"),
        (12, "Ferry", 7, 100, 2, "Bo", 50, ""),
        (17, None, 1, None, None, "Cy", 1, "Lima"),
    ]


def test_later_and_undated_votes_default_to_before_period(results):
    assert collect_rows(results["top_posts_by_period_votes"]) == [
        ("Rail", "2019-01-01", 11, 2, 2, 1, 5),
        ("Visa", "2018-12-31", 10, 0, 2, 0, 2),
        ("Bus", "2021-03-01", 14, 1, 1, 0, 2),
    ]


def test_settings_override_limits_vote_types_and_periods(tables, as_if_large):
    settings = report.ReportSettings(1, 2, 1, (2, 3), Periods(during=(2020,), after=()))
    results = report.run_analyses(tables, settings)
    assert collect_rows(results["top_users_by_question_views"]) == [(1, "Ann", 100)]
    assert collect_rows(
        results["top_questions_by_comment_score"].select("post_id")
    ) == [(14,), (10,)]
    assert collect_rows(results["top_posts_by_period_votes"]) == [
        ("Visa", "2018-12-31", 10, 0, 3, 0, 3)
    ]
    checks_df = equivalence.check_report_equivalence(tables, settings, results)
    assert collect_rows(checks_df.select("equivalent")) == [(True,)] * 5


def test_missing_column_blocks_only_dependent_analyses(spark, tables, tmp_path):
    site = str(tmp_path)
    input_tables = tables | {"posts": tables["posts"].drop("view_count", "body")}
    for name in ("posts", "users"):
        input_tables[name].write.parquet(f"{site}/{name}.parquet")
    assert report.posts_per_year(spark, site).count() == 6
    for failing_call in (
        report.top_users_by_question_views,
        partial(read_table, table="posts"),
    ):
        with pytest.raises(
            MissingColumnsError, match="missing columns: posts.view_count$"
        ):
            failing_call(spark, site)
    assert "body" not in read_table(spark, site, "posts", needed=["id"]).columns

    del input_tables["comments"]
    status_df = run_supported_analyses(input_tables, str(tmp_path / "out"))
    missing_columns = "comments.post_id,comments.score,posts.view_count"
    assert collect_rows(status_df) == [
        ("posts_per_year", "done", "", 6),
        ("top_users_by_question_views", "refused", "posts.view_count", None),
        ("top_badge_per_year", "done", "", 4),
        ("top_questions_by_comment_score", "refused", missing_columns, None),
        ("top_posts_by_period_votes", "done", "", 3),
    ]
    assert len(list((tmp_path / "out").iterdir())) == 3


def test_overlapping_periods_are_rejected():
    with pytest.raises(ValueError, match="2021"):
        Periods(during=(2020, 2021), after=(2021,))


@pytest.mark.parametrize("seed", [None, 2, 3])
def test_sql_and_dataframe_implementations_are_equivalent(spark, tmp_path, seed):
    site = sites.write_site(
        tmp_path, **(sites.generate_edge_case_tables(seed) if seed else {})
    )
    row_counts = {name: len(duckdb_rows(sql, site)) for name, sql in REPORT_SQL.items()}
    expected = [(name, count, count, 0, 0, True) for name, count in row_counts.items()]
    assert bag(equivalence.report_equivalence_check(spark, site)) == bag(expected)


def test_implementation_mismatch_is_reported_and_logged(
    spark, awkward_site, monkeypatch, caplog
):
    incorrect_sql = (
        f"SELECT * FROM ({REPORT_SQL['posts_per_year']}) WHERE year IS NOT NULL"
    )
    patched_queries = REPORT_SQL | {"posts_per_year": incorrect_sql}
    monkeypatch.setattr(equivalence, "analyses_sql", lambda _: patched_queries)
    failed_df = equivalence.report_equivalence_check(spark, awkward_site).filter(
        "NOT equivalent"
    )
    diff_counts_df = failed_df.select("analysis", "only_expected", "only_actual")
    assert collect_rows(diff_counts_df) == [("posts_per_year", 0, 1)]
    assert caplog.messages[0].startswith(
        'posts_per_year differs: only actual: {"year":null'
    )


def test_schema_mismatch_leaves_all_rows_unmatched_unless_coerced(spark):
    long_df = spark.range(2)
    double_df = spark.range(3).selectExpr("double(id) AS id")
    assert collect_rows(equivalence.compare_results(long_df, double_df)) == [
        (2, 3, 2, 3, False, "id is bigint on the left and double on the right")
    ]
    assert collect_rows(
        equivalence.compare_results(long_df, double_df, coerce=True)
    ) == [(2, 3, 0, 1, False, 'only actual: {"id":2.0}')]
