"""DuckDB reference queries for the jobs in :mod:`threadlens.plans.aggregations`."""

COUNT_BY_EXPRESSION_SQL = """
SELECT strftime(date, '%Y') AS year, count(*) AS awards FROM badges GROUP BY 1
"""

COUNT_BY_KEYS_SQL = """
SELECT post_id,
       CASE WHEN year(creation_date) BETWEEN 2019 AND 2021 THEN 'during'
            WHEN year(creation_date) = 2022 THEN 'after'
            ELSE 'before' END AS period,
       count(*) AS negative_votes
FROM votes
WHERE vote_type_id IN (3, 4, 12)
GROUP BY 1, 2
"""

REAGGREGATE_SQL = f"""
SELECT post_id, count(*) AS periods, max(c.negative_votes) AS worst_period_votes,
       sum(c.negative_votes)::BIGINT AS negative_votes
FROM ({COUNT_BY_KEYS_SQL}) c
GROUP BY post_id
"""

SUM_BY_KEY_SQL = """
SELECT post_id, count(*) AS comment_rows, sum(score)::BIGINT AS comments_total_score
FROM comments
GROUP BY post_id
"""

MAX_BY_KEY_SQL = """
SELECT owner_user_id, max(view_count) AS most_views,
       max(score / nullif(view_count, 0)) AS best_score_per_view
FROM posts
WHERE post_type_id = 1
GROUP BY owner_user_id
"""

FIRST_BY_KEY_SQL = (
    "SELECT id, user_id, name, count(*) AS copies FROM badges GROUP BY ALL"
)

ARGMAX_BY_KEY_SQL = """
SELECT owner_user_id, if(view_count IS NULL, NULL, id) AS post_id, view_count
FROM posts
WHERE post_type_id = 1
QUALIFY row_number() OVER (PARTITION BY owner_user_id ORDER BY view_count DESC NULLS LAST, id) = 1
"""

PIVOT_CONDITIONAL_SQL = """
SELECT post_id,
       count(*) FILTER (vote_type_id = 2) AS up_votes,
       count(*) FILTER (vote_type_id = 3) AS down_votes,
       count(*) FILTER (vote_type_id = 5) AS favorites
FROM votes
GROUP BY post_id
"""

SHARE_OF_GROUP_SQL = """
SELECT *, votes / sum(votes) OVER (PARTITION BY year) AS share
FROM (
    SELECT strftime(creation_date, '%Y') AS year, vote_type_id, count(*) AS votes
    FROM votes
    GROUP BY 1, 2
)
"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM comments"

DISTINCT_BY_KEY_SQL = """
SELECT * FROM badges QUALIFY row_number() OVER (PARTITION BY user_id, name ORDER BY id) = 1
"""

JOIN_BACK_ON_MAX_SQL = """
SELECT user_id, name, count(*) AS awards
FROM badges
WHERE user_id IS NOT NULL
GROUP BY user_id, name
QUALIFY rank() OVER (PARTITION BY user_id ORDER BY count(*) DESC) = 1
"""

AGGREGATE_CUSTOM_SQL = """
SELECT owner_user_id, sum(score)::BIGINT AS score_total, count(*) FILTER (score >= place) AS h_index
FROM (
    SELECT owner_user_id, score,
           row_number() OVER (PARTITION BY owner_user_id ORDER BY score DESC) AS place
    FROM posts
    WHERE owner_user_id IS NOT NULL AND score IS NOT NULL
)
GROUP BY owner_user_id
"""

SUM_NULL_POLICIES_SQL = """
SELECT owner_user_id, count(*) AS questions, count(*) - count(view_count) AS missing_views,
       sum(view_count)::BIGINT AS total_skipping,
       if(bool_and(view_count IS NOT NULL), sum(view_count), NULL)::BIGINT AS total_propagating
FROM posts
WHERE post_type_id = 1
GROUP BY owner_user_id
"""
