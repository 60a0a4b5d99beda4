"""DuckDB reference queries for the jobs in :mod:`threadlens.plans.reconciliation`."""

_SYMMETRIC_DIFF_SQL = """
SELECT *, 'posts' AS side, count(*) AS surplus
FROM (FROM ours EXCEPT ALL FROM theirs) GROUP BY ALL
UNION ALL
SELECT *, 'posts_mirror' AS side, count(*) AS surplus
FROM (FROM theirs EXCEPT ALL FROM ours) GROUP BY ALL
"""

_COERCED_TABLES_CTE = """
WITH ours AS (
    SELECT id, post_type_id, creation_date, owner_user_id, title,
           comment_count::DOUBLE AS comment_count,
           view_count::DOUBLE AS view_count,
           score::DOUBLE AS score
    FROM posts
), theirs AS (
    SELECT id, post_type_id, creation_date, owner_user_id, title,
           if(isnan(comment_count), NULL, comment_count) AS comment_count,
           if(isnan(view_count), NULL, view_count) AS view_count,
           if(isnan(score), NULL, score) AS score
    FROM posts_mirror
)
"""

TABLE_DIFF_SQL = f"""
WITH ours AS (SELECT id, post_type_id, creation_date, owner_user_id, title FROM posts),
     theirs AS (SELECT id, post_type_id, creation_date, owner_user_id, title FROM posts_mirror)
{_SYMMETRIC_DIFF_SQL}
"""

TABLE_DIFF_COERCED_SQL = _COERCED_TABLES_CTE + _SYMMETRIC_DIFF_SQL

TABLE_DIFF_BY_KEY_SQL = f"""
{_COERCED_TABLES_CTE}, paired AS (
    SELECT coalesce(o.id, t.id) AS id, count(o.id) AS post_rows, count(t.id) AS mirror_rows,
           min(concat_ws(',',
               if(o.comment_count IS DISTINCT FROM t.comment_count, 'comment_count', NULL),
               if(o.creation_date IS DISTINCT FROM t.creation_date, 'creation_date', NULL),
               if(o.owner_user_id IS DISTINCT FROM t.owner_user_id, 'owner_user_id', NULL),
               if(o.post_type_id IS DISTINCT FROM t.post_type_id, 'post_type_id', NULL),
               if(o.score IS DISTINCT FROM t.score, 'score', NULL),
               if(o.title IS DISTINCT FROM t.title, 'title', NULL),
               if(o.view_count IS DISTINCT FROM t.view_count, 'view_count', NULL))) AS changes
    FROM ours o FULL JOIN (FROM theirs WHERE id IS NOT NULL) t ON o.id = t.id
    GROUP BY 1
)
SELECT id,
       CASE WHEN mirror_rows = 0 THEN 'missing' WHEN post_rows = 0 THEN 'extra'
            WHEN mirror_rows > 1 THEN 'repeated' WHEN changes <> '' THEN 'changed' END AS status,
       mirror_rows,
       if(status = 'changed', changes, NULL) AS changed_columns
FROM paired
WHERE status IS NOT NULL
"""

MIRROR_RANGES_TO_RESEND_SQL = f"""
WITH width AS (
    SELECT 8 * coalesce((max(id)::HUGEINT - min(id)) // count(id) + 1, 1)::BIGINT AS span FROM posts
), wrong AS (
    SELECT DISTINCT id - (id % span + span) % span AS first_id
    FROM ({TABLE_DIFF_COERCED_SQL}), width
), sides AS (
    SELECT id - (id % span + span) % span AS first_id, is_post
    FROM (SELECT id, true AS is_post FROM posts UNION ALL SELECT id, false FROM posts_mirror), width
)
SELECT wrong.first_id, count(*) FILTER (is_post) AS post_rows,
       count(*) FILTER (NOT is_post) AS mirror_rows
FROM wrong JOIN sides ON sides.first_id IS NOT DISTINCT FROM wrong.first_id
GROUP BY ALL
"""
