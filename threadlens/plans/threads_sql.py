"""DuckDB reference queries for the jobs in :mod:`threadlens.plans.threads`."""

QUESTION_THREAD_SUMMARY_SQL = """
WITH members AS (
    SELECT id AS thread, id, owner_user_id FROM posts WHERE post_type_id = 1
    UNION ALL
    SELECT parent_id, id, owner_user_id FROM posts WHERE post_type_id = 2
), remarks AS (
    SELECT m.thread, c.user_id, c.score FROM comments c JOIN members m ON m.id = c.post_id
), people AS (
    SELECT thread, owner_user_id AS person FROM members UNION SELECT thread, user_id FROM remarks
)
SELECT q.id AS question_id,
       (SELECT count(*) - 1 FROM members WHERE thread = q.id) AS answers,
       (SELECT count(*) FROM remarks WHERE thread = q.id) AS comments,
       (SELECT coalesce(sum(r.score), 0)::BIGINT FROM remarks r WHERE thread = q.id)
           AS comments_total_score,
       (SELECT count(*) FROM votes v JOIN members m ON m.id = v.post_id
        WHERE m.thread = q.id AND v.vote_type_id IN (3, 4, 12)) AS negative_votes,
       (SELECT count(person) FROM people WHERE thread = q.id) AS participants
FROM posts q
WHERE q.post_type_id = 1
"""

ANSWER_SPEED_PER_YEAR_SQL = """
WITH waits AS (
    SELECT strftime(q.creation_date, '%Y') AS year,
           (epoch_us(min(a.creation_date)) - epoch_us(q.creation_date)) // 1000000 AS wait
    FROM posts q
    LEFT JOIN posts a
      ON a.parent_id = q.id AND a.post_type_id = 2 AND a.creation_date >= q.creation_date
    WHERE q.post_type_id = 1 AND q.creation_date IS NOT NULL
    GROUP BY q.id, q.creation_date
)
SELECT year, count(*) AS questions, count(wait) AS answered,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_seconds,
       list(wait ORDER BY wait NULLS LAST)[(9 * count(wait) + 9) // 10] AS p90_seconds
FROM waits
GROUP BY year
"""
