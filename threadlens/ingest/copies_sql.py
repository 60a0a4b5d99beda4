"""DuckDB SQL reference queries for the site cleaning and subject export jobs."""

CLEAN_SITE_TABLES_SQL = """
WITH kept AS (
    SELECT id FROM posts
    WHERE post_type_id IS DISTINCT FROM 2
       OR parent_id IN (SELECT id FROM posts WHERE post_type_id = 1)
), reactions AS (
    SELECT 'comments' AS table_name, id, post_id, user_id, score FROM comments
    UNION ALL
    SELECT 'votes', id, post_id, user_id, NULL FROM votes
), chosen AS (
    SELECT 'users' AS table_name, id, 1 AS copies, false AS is_orphan, false AS has_other_mend,
           NULL::BIGINT AS user_id, NULL::BIGINT AS score
    FROM users
    UNION ALL
    SELECT 'posts', id, 1, id NOT IN (FROM kept),
           last_editor_user_id IS NOT NULL AND last_editor_user_id NOT IN (SELECT id FROM users)
           OR accepted_answer_id IS NOT NULL AND accepted_answer_id NOT IN (FROM kept)
           OR parent_id IS NOT NULL AND parent_id NOT IN (FROM kept),
           owner_user_id, score
    FROM posts
    UNION ALL
    SELECT table_name, id, count(*) OVER copies, (post_id IN (FROM kept)) IS NOT TRUE, false,
           user_id, score
    FROM reactions
    WINDOW copies AS (PARTITION BY table_name, id)
    QUALIFY 1 = row_number() OVER (
        copies ORDER BY score DESC NULLS LAST, post_id NULLS LAST, user_id NULLS LAST
    )
    UNION ALL
    SELECT 'badges', id, count(*), (user_id IN (SELECT id FROM users)) IS NOT TRUE, false,
           user_id, NULL
    FROM badges
    GROUP BY id, user_id
), judged AS (
    SELECT *, NOT is_orphan AND user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
               AS loses_user
    FROM chosen
)
SELECT table_name, id, copies,
       CASE WHEN is_orphan THEN 'orphan'
            WHEN loses_user OR has_other_mend THEN 'mended'
            ELSE 'unchanged' END AS outcome,
       if(loses_user, NULL, user_id) AS user_id, score
FROM judged
"""

EXPORT_SUBJECT_DUMP_SQL = """
WITH asked AS (
    SELECT id FROM posts
    WHERE post_type_id = 1 AND regexp_matches(lower(tags), '<(flying|rail-trips)>')
), threads AS (
    FROM posts WHERE id IN (FROM asked) OR post_type_id = 2 AND parent_id IN (FROM asked)
), reactions AS (
    SELECT 'Comments' AS table_name, id, user_id FROM comments
    WHERE post_id IN (SELECT id FROM threads)
    UNION ALL
    SELECT 'Votes', id, user_id FROM votes WHERE post_id IN (SELECT id FROM threads)
), people AS (
    SELECT id FROM users
    WHERE id IN (
        SELECT unnest([owner_user_id, last_editor_user_id]) FROM threads
        UNION ALL
        SELECT user_id FROM reactions
    )
)
SELECT table_name, id, count(*) AS records
FROM (
    SELECT 'Posts' AS table_name, id FROM threads
    UNION ALL SELECT table_name, id FROM reactions
    UNION ALL SELECT 'Users', id FROM people
    UNION ALL SELECT 'Badges', id FROM badges WHERE user_id IN (FROM people)
)
GROUP BY ALL
"""
