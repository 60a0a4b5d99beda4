"""The five report analyses as SQL that runs unchanged in Spark and DuckDB."""

from collections.abc import Iterable

from threadlens.plans.report import DEFAULT_SETTINGS, ReportSettings

POSTS_PER_YEAR_SQL = """
SELECT substr(CAST(creation_date AS STRING), 1, 4) AS year, count(*) AS total_number
FROM posts
GROUP BY 1
"""

_TOP_USERS_TEMPLATE = """
WITH viewed AS (
    SELECT owner_user_id, CAST(sum(view_count) AS BIGINT) AS total_views
    FROM posts
    WHERE post_type_id = 1
    GROUP BY 1
)
SELECT u.id, u.display_name, v.total_views
FROM viewed v JOIN users u ON u.id = v.owner_user_id
ORDER BY v.total_views DESC NULLS LAST, u.id
LIMIT {top_users}
"""

TOP_BADGE_PER_YEAR_SQL = """
WITH awarded AS (
    SELECT substr(CAST(date AS STRING), 1, 4) AS year, name, count(*) AS awards
    FROM badges
    WHERE date IS NOT NULL
    GROUP BY 1, 2
), placed AS (
    SELECT year, name,
           awards / sum(awards) OVER (PARTITION BY year) AS share,
           row_number() OVER (PARTITION BY year ORDER BY awards DESC, name NULLS LAST) AS place
    FROM awarded
)
SELECT year, name, share AS max_percentage FROM placed WHERE place = 1
"""

_TOP_QUESTIONS_TEMPLATE = """
WITH scored AS (
    SELECT post_id, CAST(sum(score) AS BIGINT) AS total FROM comments GROUP BY 1
), placed AS (
    SELECT q.*, s.total,
           row_number() OVER (PARTITION BY q.owner_user_id ORDER BY s.total DESC NULLS LAST, q.id)
               AS place_with_owner
    FROM posts q JOIN scored s ON s.post_id = q.id
    WHERE q.post_type_id = 1
)
SELECT p.title, p.comment_count, p.view_count, p.total AS comments_total_score,
       u.display_name, u.reputation, u.location
FROM placed p JOIN users u ON u.id = p.owner_user_id
WHERE p.place_with_owner <= {top_questions}
ORDER BY p.total DESC NULLS LAST, p.id
LIMIT {top_questions}
"""

_PERIOD_VOTE_COUNTS_TEMPLATE = """
SELECT post_id,
       count(*) FILTER (WHERE (year(creation_date) IN ({during_or_after})) IS NOT TRUE)
           AS before_covid_votes,
       count(*) FILTER (WHERE year(creation_date) IN ({during})) AS during_covid_votes,
       count(*) FILTER (WHERE year(creation_date) IN ({after})) AS after_covid_votes,
       count(*) AS votes
FROM votes
WHERE vote_type_id IN ({vote_types}) AND post_id IS NOT NULL
GROUP BY post_id
"""

_TOP_POSTS_TEMPLATE = f"""
WITH counted AS ({_PERIOD_VOTE_COUNTS_TEMPLATE})
SELECT p.title, substr(CAST(p.creation_date AS STRING), 1, 10) AS date, c.*
FROM counted c JOIN posts p ON p.id = c.post_id
WHERE length(p.title) > 0 AND c.during_covid_votes > 0
ORDER BY c.during_covid_votes DESC, c.votes DESC, c.post_id
LIMIT {{top_posts}}
"""


def analyses_sql(settings: ReportSettings) -> dict[str, str]:
    """Render each analysis's SQL with the given settings, keyed by analysis name."""
    return {
        "posts_per_year": POSTS_PER_YEAR_SQL,
        "top_users_by_question_views": _render_sql(_TOP_USERS_TEMPLATE, settings),
        "top_badge_per_year": TOP_BADGE_PER_YEAR_SQL,
        "top_questions_by_comment_score": _render_sql(
            _TOP_QUESTIONS_TEMPLATE, settings
        ),
        "top_posts_by_period_votes": _render_sql(_TOP_POSTS_TEMPLATE, settings),
    }


def _render_sql(template: str, settings: ReportSettings) -> str:
    def format_in_list(values: Iterable[int]) -> str:
        return ", ".join(f"{value:d}" for value in values) or "NULL"

    return template.format(
        top_users=int(settings.top_users),
        top_questions=int(settings.top_questions),
        top_posts=int(settings.top_posts),
        vote_types=format_in_list(settings.vote_types),
        during=format_in_list(settings.periods.during),
        after=format_in_list(settings.periods.after),
        during_or_after=format_in_list(
            [*settings.periods.during, *settings.periods.after]
        ),
    )


REPORT_SQL = analyses_sql(DEFAULT_SETTINGS)
TOP_USERS_BY_QUESTION_VIEWS_SQL = REPORT_SQL["top_users_by_question_views"]
TOP_QUESTIONS_BY_COMMENT_SCORE_SQL = REPORT_SQL["top_questions_by_comment_score"]
TOP_POSTS_BY_PERIOD_VOTES_SQL = REPORT_SQL["top_posts_by_period_votes"]
PERIOD_VOTE_COUNTS_SQL = _render_sql(_PERIOD_VOTE_COUNTS_TEMPLATE, DEFAULT_SETTINGS)
