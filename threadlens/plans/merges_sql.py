"""DuckDB reference queries for the jobs in :mod:`threadlens.plans.merges`."""

_COMMENT_AND_VOTE_TOTALS_CTE = """
WITH commented AS (
    SELECT post_id, count(*) AS comment_rows, sum(score)::BIGINT AS comments_total_score
    FROM comments WHERE post_id IS NOT NULL GROUP BY 1
), disliked AS (
    SELECT post_id, count(*) AS negative_votes
    FROM votes WHERE post_id IS NOT NULL AND vote_type_id IN (3, 4, 12) GROUP BY 1
)
"""

JOIN_INNER_SQL = """
SELECT p.id, p.owner_user_id, p.score, u.display_name, u.reputation
FROM posts p JOIN users u ON u.id = p.owner_user_id
WHERE p.post_type_id = 2
"""

JOIN_RIGHT_SQL = """
SELECT p.id AS post_id, p.owner_user_id AS user_id, u.display_name, u.reputation, p.view_count,
       u.id IS NOT NULL AS matched
FROM users u RIGHT JOIN posts p ON u.id = p.owner_user_id
WHERE p.post_type_id = 1
"""

JOIN_USING_SQL = f"{_COMMENT_AND_VOTE_TOTALS_CTE} SELECT * FROM commented JOIN disliked USING (post_id)"

JOIN_FULL_SQL = f"{_COMMENT_AND_VOTE_TOTALS_CTE} SELECT * FROM commented FULL JOIN disliked USING (post_id)"

JOIN_MULTIWAY_SQL = """
SELECT c.id AS id_comments, c.post_id, p.owner_user_id,
       c.score AS score_comments, p.score AS score_posts,
       c.creation_date AS creation_date_comments, p.creation_date AS creation_date_posts,
       u.creation_date AS creation_date_users, u.display_name
FROM comments c
JOIN posts p ON p.id = c.post_id
JOIN users u ON u.id = p.owner_user_id
"""

USERS_BESIDE_POSTS_SQL = """
SELECT coalesce(u.id, p.owner_user_id) AS user_id, u.display_name, u.id IS NOT NULL AS has_account,
       p.id AS post_id, p.post_type_id
FROM users u FULL JOIN posts p ON p.owner_user_id = u.id
"""

COMMENTS_BEHIND_NEGATIVE_VOTES_SQL = """
SELECT v.post_id, v.creation_date::DATE AS day, c.id AS comment_id, c.user_id, c.score,
       v.id AS vote_id, v.vote_type_id
FROM votes v
LEFT JOIN comments c ON c.post_id = v.post_id AND c.creation_date::DATE = v.creation_date::DATE
WHERE v.vote_type_id IN (3, 4, 12)
"""
