"""DuckDB reference queries for the jobs in :mod:`threadlens.plans.ordering`."""

WINDOW_SUM_SQL = """
SELECT id, post_id, score, (sum(score) OVER (PARTITION BY post_id))::BIGINT AS comments_total_score
FROM comments
"""

WINDOW_MAX_WHERE_SQL = """
SELECT id, post_id, score,
       if(during, max(score) FILTER (during) OVER (PARTITION BY post_id), 0) AS during_max_score
FROM (SELECT *, year(creation_date) BETWEEN 2019 AND 2021 AS during FROM comments)
"""

TOP_ROW_PER_GROUP_SQL = """
SELECT parent_id, id AS answer_id, score, owner_user_id, creation_date
FROM posts
WHERE post_type_id = 2 AND parent_id IS NOT NULL AND score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY parent_id ORDER BY score DESC, id) = 1
"""

SORT_SINGLE_KEY_SQL = """
SELECT id, display_name, reputation FROM users ORDER BY reputation DESC NULLS LAST, id
"""

SORT_MULTI_KEY_SQL = """
SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, view_count DESC NULLS LAST, id)
           AS position,
       id, score, view_count
FROM posts
WHERE post_type_id = 1
ORDER BY 1
"""

TOP_K_SQL = "SELECT id, post_type_id, score FROM posts ORDER BY score DESC NULLS LAST, id LIMIT 100"
