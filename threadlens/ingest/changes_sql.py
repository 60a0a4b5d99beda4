"""DuckDB reference queries for the jobs in :mod:`threadlens.ingest.changes`."""

UPSERT_POSTS_SQL = """
WITH winners AS (
    FROM post_updates
    QUALIFY row_number() OVER (
        PARTITION BY post_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
    ) = 1
)
SELECT id, post_type_id, creation_date, score, view_count, owner_user_id, title, comment_count
FROM posts
WHERE id NOT IN (SELECT post_id FROM winners)
UNION ALL
SELECT post_id, post_type_id, creation_date, score, view_count, owner_user_id, title, comment_count
FROM winners
WHERE is_deleted IS NOT TRUE
"""

POST_VERSION_HISTORY_SQL = """
WITH states AS (
    SELECT post_id, changed_at, is_deleted, title, owner_user_id, score, view_count
    FROM post_updates
    WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id, changed_at ORDER BY update_id DESC) = 1
    UNION ALL
    SELECT id, NULL, false, title, owner_user_id, score, view_count FROM posts
), ended AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY post_id ORDER BY changed_at NULLS FIRST) AS ends
    FROM states
)
SELECT post_id,
       (row_number() OVER (PARTITION BY post_id ORDER BY changed_at NULLS FIRST))::INT AS version,
       changed_at AS valid_from, ends AS valid_to, title, owner_user_id, score, view_count
FROM ended
WHERE is_deleted IS NOT TRUE
"""
