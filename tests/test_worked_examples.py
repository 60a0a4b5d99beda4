"""Tests for complex jobs, using synthetic rows and hand-computed expected results."""

from datetime import datetime, timedelta

import pytest

from tests import sites
from tests.support import bag, collect_rows
from threadlens.ingest import changes
from threadlens.plans import badges, ordering, quality, tags

DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)
BASE_TIME = datetime(2020, 6, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on tables given as (column names, *rows) tuples."""

    def run_job(job, **tables):
        records_by_table = {
            name: [dict(zip(columns.split(), row, strict=True)) for row in rows]
            for name, (columns, *rows) in tables.items()
        }
        return job(spark, sites.write_site(tmp_path, **records_by_table))

    return run_job


def test_users_are_sorted_by_descending_reputation(run):
    users = "id reputation", (5, 1), (1, None), (4, 30), (2, -1), (3, 30), (6, 200)
    ids = [row[0] for row in collect_rows(run(ordering.sort_single_key, users=users))]
    assert ids == [6, 3, 4, 5, 2, 1]


def test_duplicates_inflate_totals_and_can_change_top_badge(run):
    result = run(
        quality.repeated_rows_audit,
        users=("id", (1,)),
        posts=("id post_type_id owner_user_id title", (10, 1, 1, "Visa")),
        comments=("id post_id score", (1, 10, 2), (1, 10, 5), (2, 10, 1)),
        votes=(
            "id post_id vote_type_id creation_date",
            *[(1, 10, 3, BASE_TIME)] * 3,
            (2, 10, 3, BASE_TIME),
        ),
        badges=(
            "id name date",
            *[(1, "Critic", BASE_TIME)] * 3,
            *((n, "Editor", BASE_TIME) for n in (2, 3)),
        ),
    )
    assert bag(result) == bag(
        [
            ("top_badge_per_year", "2020 Critic", 3 / 5, None),
            ("top_badge_per_year", "2020 Editor", None, 2 / 3),
            ("top_questions_by_comment_score", "10", 8, 6),
            ("top_posts_by_period_votes", "10", 4, 2),
        ]
    )


def test_ranking_cutoff_is_tied_only_for_equal_values(run):
    ids = range(1, 12)
    result = run(
        quality.ranking_cutoff_ties,
        users=("id", *((n,) for n in ids)),
        posts=(
            "id post_type_id owner_user_id view_count",
            *((n, 1, n, max(n, 2)) for n in ids),
        ),
        comments=("post_id score", *((n, n) for n in ids)),
    )
    assert bag(result) == bag(
        [
            ("top_users_by_question_views", 2, 2, True),
            ("top_questions_by_comment_score", 2, 1, False),
            ("top_posts_by_period_votes", None, None, False),
        ]
    )


def test_unanswered_counts_exclude_closed_and_answered_questions(run):
    posts = (
        "id post_type_id parent_id tags view_count closed_date",
        *[(1, 1, None, "<Rail><air>", 10, None), (2, 1, None, "<rail>", None, None)],
        *[(3, 1, None, "<air><sea>", 70, None), (4, 2, 3, None, None, None)],
        (5, 1, None, "<rail><bus>", 900, BASE_TIME),
    )
    result = run(tags.unanswered_questions_per_tag, posts=posts)
    assert bag(result) == bag([("rail", 2, 2, 10), ("air", 2, 1, 10), ("sea", 1, 0, 0)])


def test_negative_vote_counts_once_per_question_tag(run):
    result = run(
        tags.period_votes_per_tag,
        posts=(
            "id post_type_id tags",
            (1, 1, "<rail><air><rail>"),
            (2, 1, "<air>"),
            (3, 2, "<x>"),
        ),
        votes=(
            "post_id vote_type_id creation_date",
            *[
                (1, 3, BASE_TIME),
                (1, 2, BASE_TIME),
                (1, 12, None),
                (2, 4, datetime(2022, 1, 1)),
            ],
            (3, 3, BASE_TIME),
        ),
    )
    assert bag(result) == bag([("rail", 1, 1, 0, 2), ("air", 1, 1, 1, 3)])


def test_outliers_strictly_exceed_group_iqr_threshold(run):
    views = [10, 10, 10, 20, 20, 20, 50, 51]
    posts = [
        (n, 1, BASE_TIME, "<air><Solo>" if n == 7 else "<air>", v)
        for n, v in enumerate(views)
    ]
    posts += [(8, 1, None, "<air>", 999), (9, 1, BASE_TIME, "<air>", None)]
    columns = "id post_type_id creation_date tags view_count"
    result = run(tags.question_view_outliers, posts=(columns, *posts))
    assert collect_rows(result) == [("air", "2020", 7, 51, 8, 10, 20)]


def test_activity_is_counted_in_half_open_30_day_windows_around_first_award(run):
    start = BASE_TIME - 30 * DAY
    end = BASE_TIME + 30 * DAY
    timestamps = [start - TICK, start, BASE_TIME, end - TICK, end]
    result = run(
        badges.badge_activity_effect,
        badges=(
            "user_id name date",
            *[
                (1, "Critic", BASE_TIME),
                (1, "Critic", BASE_TIME + 9 * DAY),
                (2, "Critic", BASE_TIME),
            ],
            *[(3, "Editor", BASE_TIME), (4, "Editor", None)],
        ),
        posts=(
            "owner_user_id creation_date",
            *((1, ts) for ts in timestamps),
            (2, BASE_TIME - TICK),
        ),
    )
    assert bag(result) == bag([("Critic", 2, 2, 2, 1), ("Editor", 1, 0, 0, 0)])


def test_deletion_leaves_gap_in_post_version_history(run):
    result = run(
        changes.post_version_history,
        posts=("id title", (1, "first")),
        post_updates=(
            "update_id post_id changed_at is_deleted title",
            *[
                (1, 1, BASE_TIME, None, "loses the tie"),
                (2, 1, BASE_TIME, False, "second"),
            ],
            *[
                (3, 1, BASE_TIME + DAY, True, None),
                (4, 1, BASE_TIME + 2 * DAY, False, None),
            ],
            *[
                (5, 1, None, False, "undated"),
                (6, 2, BASE_TIME, False, "new"),
                (7, 3, BASE_TIME, True, None),
            ],
        ),
    )
    assert bag(
        result.select("post_id", "version", "valid_from", "valid_to", "title")
    ) == bag(
        [
            (1, 1, None, BASE_TIME, "first"),
            (1, 2, BASE_TIME, BASE_TIME + DAY, "second"),
            (1, 3, BASE_TIME + 2 * DAY, None, None),
            (2, 1, BASE_TIME, None, "new"),
        ]
    )
