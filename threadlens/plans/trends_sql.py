"""DuckDB reference queries for the jobs in :mod:`threadlens.plans.trends`."""

MONTHLY_SITE_ACTIVITY_SQL = """
WITH happenings AS (
    SELECT creation_date AS moment, 'user' AS kind FROM users
    UNION ALL SELECT creation_date, concat('post ', post_type_id) FROM posts
    UNION ALL SELECT creation_date, 'comment' FROM comments
    UNION ALL SELECT creation_date, 'vote' FROM votes
    UNION ALL SELECT date, 'badge' FROM badges
), months AS (
    SELECT date_trunc('month', moment) AS first_day,
           count(*) FILTER (kind = 'user') AS new_users,
           count(*) FILTER (kind = 'post 1') AS questions,
           count(*) FILTER (kind = 'post 2') AS answers,
           count(*) FILTER (kind = 'comment') AS comments,
           count(*) FILTER (kind = 'vote') AS votes,
           count(*) FILTER (kind = 'badge') AS badges
    FROM happenings
    WHERE moment IS NOT NULL
    GROUP BY 1
)
SELECT strftime(m.first_day, '%Y-%m') AS month, m.* EXCLUDE (first_day),
       m.questions / nullif(earlier.questions, 0) AS question_ratio
FROM months m LEFT JOIN months earlier ON earlier.first_day = m.first_day - INTERVAL 1 YEAR
"""

VOTE_ROLLUP_SQL = """
SELECT (3 - bit_count(grouping(period, year, post_kind)))::INT AS depth, period, year, post_kind,
       count(*) AS votes, count(*) FILTER (negative) AS negative_votes,
       count(*) FILTER (negative) / count(*) AS negative_share
FROM (
    SELECT CASE WHEN year(v.creation_date) BETWEEN 2019 AND 2021 THEN 'during'
                WHEN year(v.creation_date) = 2022 THEN 'after'
                ELSE 'before' END AS period,
           strftime(v.creation_date, '%Y') AS year,
           CASE WHEN p.id IS NULL THEN 'unknown' WHEN p.post_type_id = 1 THEN 'question'
                WHEN p.post_type_id = 2 THEN 'answer' ELSE 'other' END AS post_kind,
           v.vote_type_id IN (3, 4, 12) AS negative
    FROM votes v LEFT JOIN posts p ON p.id = v.post_id
)
GROUP BY ROLLUP (period, year, post_kind)
HAVING count(*) > 0
"""

POST_SCORE_HISTORY_SQL = """
SELECT *,
       (sum(up_votes - down_votes) OVER (PARTITION BY post_id ORDER BY month))::BIGINT
           AS running_score
FROM (
    SELECT post_id, strftime(creation_date, '%Y-%m') AS month,
           count(DISTINCT id) FILTER (vote_type_id = 2) AS up_votes,
           count(DISTINCT id) FILTER (vote_type_id = 3) AS down_votes
    FROM votes
    WHERE vote_type_id IN (2, 3) AND post_id IS NOT NULL AND creation_date IS NOT NULL
    GROUP BY 1, 2
)
"""
