"""DuckDB reference queries for the streaming jobs' results after all input is processed.

The queries for the three jobs that maintain report analyses are in
:mod:`threadlens.plans.report_sql`.
"""

from threadlens.ingest.changes_sql import UPSERT_POSTS_SQL

STREAM_USER_VIEW_TOTALS_SQL = f"""
SELECT owner_user_id, count(*) AS questions, sum(view_count)::BIGINT AS total_views
FROM ({UPSERT_POSTS_SQL})
WHERE post_type_id = 1 AND owner_user_id IS NOT NULL
GROUP BY owner_user_id
"""

STREAM_QUICK_ANSWERS_SQL = """
SELECT a.id AS answer_id, q.id AS question_id,
       (epoch_us(a.creation_date) - epoch_us(q.creation_date)) // 1000000 AS wait_seconds,
       (a.owner_user_id = q.owner_user_id) IS TRUE AS self_answer
FROM posts a JOIN posts q ON q.id = a.parent_id
WHERE a.post_type_id = 2 AND q.post_type_id = 1
  AND a.creation_date BETWEEN q.creation_date AND q.creation_date + INTERVAL 24 HOUR
"""

STREAM_VOTES_TO_TABLE_SQL = """
SELECT DISTINCT id, post_id, vote_type_id, creation_date,
       if(post_id IS NULL OR vote_type_id IS NULL, 'quarantine', 'clean') AS destination
FROM votes
"""

STREAM_NEGATIVE_VOTE_BURSTS_SQL = """
SELECT post_id, window_start, count(DISTINCT id) AS negative_votes
FROM (
    SELECT id, post_id, creation_date::DATE - unnest(range(7))::INT AS window_start
    FROM votes
    WHERE vote_type_id IN (3, 4, 12) AND post_id IS NOT NULL AND creation_date IS NOT NULL
)
GROUP BY post_id, window_start
HAVING negative_votes >= 5
"""

STREAM_COMMENT_SCORE_LEADERS_SQL = """
SELECT p.id AS post_id, p.title, u.display_name, count(*) AS comments,
       sum(c.best)::BIGINT AS comments_total_score
FROM (SELECT post_id, id, max(score) AS best FROM comments GROUP BY ALL) c
JOIN posts p ON p.id = c.post_id
JOIN users u ON u.id = p.owner_user_id
WHERE p.post_type_id = 1
GROUP BY ALL
ORDER BY comments_total_score DESC NULLS LAST, p.id
LIMIT 10
"""

STREAM_COMMENT_SESSIONS_SQL = """
WITH moments AS (
    SELECT user_id, creation_date, count(DISTINCT id) AS n
    FROM comments
    WHERE user_id IS NOT NULL AND creation_date IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, creation_date > lag(creation_date) OVER in_time + INTERVAL 30 MINUTE AS is_start
    FROM moments
    WINDOW in_time AS (PARTITION BY user_id ORDER BY creation_date)
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER in_time AS session
    FROM marked
    WINDOW in_time AS (PARTITION BY user_id ORDER BY creation_date)
)
SELECT user_id, min(creation_date) AS first_at, max(creation_date) AS last_at,
       sum(n)::BIGINT AS comments
FROM numbered
GROUP BY user_id, session
"""
