"""DuckDB reference queries for the jobs in :mod:`threadlens.plans.projections`."""

from threadlens.plans.report_sql import PERIOD_VOTE_COUNTS_SQL

SELECT_BY_NAME_SQL = "SELECT id, display_name, reputation, location FROM users"

SELECT_BY_POSITION_SQL = """
SELECT id AS post_id, owner_user_id AS author_id, title AS headline, comment_count AS comments,
       view_count AS times_viewed
FROM posts
"""

RENAME_COLUMNS_SQL = """
SELECT id AS award_id, user_id, name AS badge, date AS awarded_at, class, tag_based FROM badges
"""

REORDER_COLUMNS_SQL = """
SELECT id, post_id, user_id, vote_type_id, creation_date, bounty_amount FROM votes
"""

DROP_COLUMNS_SQL = """
SELECT id, reputation, creation_date, last_access_date, views, up_votes, down_votes FROM users
"""

DROP_AND_REORDER_COLUMNS_SQL = "SELECT id, user_id, date, name FROM badges"

DERIVE_COLUMN_SQL = """
SELECT id, strftime(creation_date, '%Y-%m-%d') AS creation_date, up_votes, down_votes,
       up_votes - down_votes AS net_votes
FROM users
"""

SELECT_QUALIFIED_STAR_SQL = f"""
SELECT p.title, c.* FROM posts p JOIN ({PERIOD_VOTE_COUNTS_SQL}) c ON c.post_id = p.id
"""

CONSTANT_COLUMN_SQL = """
SELECT id, user_id, creation_date, 'comment' AS kind, 1 AS weight FROM comments
"""

UPDATE_WHERE_SQL = """
SELECT id, post_id, vote_type_id, creation_date,
       CASE WHEN year(creation_date) BETWEEN 2019 AND 2021 THEN 'during'
            WHEN year(creation_date) = 2022 THEN 'after'
            ELSE 'before' END AS period,
       CASE WHEN vote_type_id IN (3, 4, 12) THEN true END AS is_negative
FROM votes
"""
