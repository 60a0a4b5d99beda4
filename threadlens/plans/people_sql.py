"""DuckDB reference queries for the jobs in :mod:`threadlens.plans.people`."""

USER_ACTIVITY_PROFILE_SQL = """
SELECT u.id AS user_id, u.display_name,
       (SELECT count(*) FROM posts WHERE owner_user_id = u.id AND post_type_id = 1) AS questions,
       (SELECT count(*) FROM posts WHERE owner_user_id = u.id AND post_type_id = 2) AS answers,
       (SELECT coalesce(sum(view_count), 0)::BIGINT FROM posts
        WHERE owner_user_id = u.id AND post_type_id = 1) AS question_views,
       (SELECT count(*) FROM comments c WHERE c.user_id = u.id) AS comments,
       (SELECT coalesce(sum(c.score), 0)::BIGINT FROM comments c WHERE c.user_id = u.id)
           AS comment_score,
       (SELECT count(*) FROM badges b WHERE b.user_id = u.id) AS badges,
       (SELECT count(*) FROM votes v JOIN posts p ON p.id = v.post_id
        WHERE p.owner_user_id = u.id AND v.vote_type_id IN (3, 4, 12)) AS negative_votes
FROM users u
"""

TOP_USERS_PER_YEAR_SQL = """
SELECT year,
       (row_number() OVER (PARTITION BY year ORDER BY total_views DESC NULLS LAST, user_id))::INT
           AS position,
       user_id, display_name, questions, total_views
FROM (
    SELECT strftime(p.creation_date, '%Y') AS year, u.id AS user_id, u.display_name,
           count(*) AS questions, sum(p.view_count)::BIGINT AS total_views
    FROM posts p JOIN users u ON u.id = p.owner_user_id
    WHERE p.post_type_id = 1 AND p.creation_date IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 10
"""

VIEW_CONCENTRATION_PER_YEAR_SQL = """
WITH authors AS (
    SELECT strftime(creation_date, '%Y') AS year, owner_user_id, sum(view_count) AS views
    FROM posts
    WHERE post_type_id = 1 AND view_count > 0
      AND creation_date IS NOT NULL AND owner_user_id IS NOT NULL
    GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER largest_first AS place, sum(views) OVER largest_first AS so_far,
           count(*) OVER (PARTITION BY year) AS n, sum(views) OVER (PARTITION BY year) AS total
    FROM authors
    WINDOW largest_first AS (PARTITION BY year ORDER BY views DESC, owner_user_id)
)
SELECT year, n AS authors, total::BIGINT AS total_views,
       sum(views) FILTER (place <= 10) / total AS top_ten_share,
       min(place) FILTER (2 * so_far >= total) AS authors_for_half,
       sum(views * (n + 1 - 2 * place)) / (n * total) AS gini
FROM placed
GROUP BY year, n, total
"""

VIEWS_BY_LOCATION_SQL = r"""
SELECT nullif(trim(regexp_replace(lower(nfc_normalize(u.location)),
                                  '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' '), '') AS location,
       count(DISTINCT u.id) AS users, count(p.id) AS questions,
       coalesce(sum(p.view_count), 0)::BIGINT AS total_views
FROM users u LEFT JOIN posts p ON p.owner_user_id = u.id AND p.post_type_id = 1
GROUP BY 1
"""

USER_COHORT_RETENTION_SQL = """
WITH activity AS (
    SELECT owner_user_id AS user_id, creation_date FROM posts
    UNION ALL
    SELECT user_id, creation_date FROM comments
), members AS (
    SELECT id, creation_date, count(*) OVER (PARTITION BY year(creation_date)) AS cohort_users
    FROM users
)
SELECT strftime(m.creation_date, '%Y') AS cohort,
       (year(a.creation_date) - year(m.creation_date))::INT AS years_since,
       count(DISTINCT m.id) AS active_users, m.cohort_users,
       count(DISTINCT m.id) / m.cohort_users AS retention
FROM members m JOIN activity a ON a.user_id = m.id
WHERE year(a.creation_date) >= year(m.creation_date)
GROUP BY 1, 2, 4
"""
