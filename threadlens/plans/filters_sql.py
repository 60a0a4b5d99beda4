"""DuckDB reference queries for the jobs in :mod:`threadlens.plans.filters`."""

FILTER_EQUALS_SQL = (
    "SELECT id, owner_user_id, view_count FROM posts WHERE post_type_id = 1"
)

FILTER_IN_SQL = """
SELECT id, post_id, vote_type_id, creation_date FROM votes WHERE vote_type_id IN (3, 4, 12)
"""

FILTER_NOT_IN_SQL = (
    "SELECT id, post_type_id, title FROM posts WHERE title <> '' AND title <> 'NA'"
)

FILTER_COMPOUND_SQL = """
SELECT p.id AS post_id, p.score, count(*) AS comment_rows,
       sum(c.score)::BIGINT AS comments_total_score
FROM posts p JOIN comments c ON c.post_id = p.id
WHERE p.score < 0
GROUP BY p.id, p.score
HAVING sum(c.score) > 0
"""

DROP_NULL_ROWS_SQL = """
SELECT * FROM posts_mirror
WHERE id IS NOT NULL AND title IS NOT NULL AND owner_user_id IS NOT NULL
  AND creation_date IS NOT NULL AND post_type_id IS NOT NULL
  AND NOT isnan(comment_count) AND NOT isnan(view_count) AND NOT isnan(score)
"""
