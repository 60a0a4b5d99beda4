"""DuckDB reference queries for the jobs in :mod:`threadlens.plans.quality`."""

from threadlens.plans.report_sql import PERIOD_VOTE_COUNTS_SQL, REPORT_SQL
from threadlens.schemas import REQUIRED_COLUMNS

PROFILE_USED_COLUMNS_SQL = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
           count(*) - count({column}) AS null_rows,
           count(*) FILTER ({column}::VARCHAR = '') AS empty_rows,
           count(DISTINCT {column}) AS distinct_values,
           (SELECT coalesce(max(n), 0)
            FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})) AS top_value_rows
    FROM {table}
    """ for table, columns in REQUIRED_COLUMNS.items() for column in columns)

BROKEN_REFERENCE_AUDIT_SQL = "UNION ALL".join(
    f"""
    SELECT '{table}.{column}' AS link, count(*) - count(s.{column}) AS null_rows,
           count(t.id) AS matched_rows, count(s.{column}) - count(t.id) AS orphan_rows,
           count(DISTINCT s.{column}) FILTER (t.id IS NULL) AS orphan_ids
    FROM {table} s LEFT JOIN {parent_table} t ON t.id = s.{column}
    """
    for table, column, parent_table in [
        ("posts", "owner_user_id", "users"),
        ("comments", "user_id", "users"),
        ("badges", "user_id", "users"),
        ("posts", "parent_id", "posts"),
        ("posts", "accepted_answer_id", "posts"),
        ("comments", "post_id", "posts"),
        ("votes", "post_id", "posts"),
    ]
)

STORED_COUNTER_AUDIT_SQL = """
SELECT * FROM (
    SELECT p.id AS post_id, 'comment_count' AS counter, p.comment_count AS stored_value,
           (SELECT count(DISTINCT c.id) FROM comments c WHERE c.post_id = p.id) AS actual_value
    FROM posts p
    UNION ALL
    SELECT p.id, 'answer_count', p.answer_count,
           (SELECT count(*) FROM posts a WHERE a.parent_id = p.id AND a.post_type_id = 2)
    FROM posts p
    WHERE p.post_type_id = 1
    UNION ALL
    SELECT p.id, 'score', p.score,
           (SELECT count(DISTINCT v.id) FROM votes v WHERE v.post_id = p.id AND vote_type_id = 2)
         - (SELECT count(DISTINCT v.id) FROM votes v WHERE v.post_id = p.id AND vote_type_id = 3)
    FROM posts p
)
WHERE stored_value IS DISTINCT FROM actual_value
"""

_DUPLICATE_SENSITIVE_METRICS_SQL = f"""
SELECT 'top_badge_per_year' AS analysis, concat_ws(' ', year, name) AS subject,
       max_percentage AS amount
FROM ({REPORT_SQL["top_badge_per_year"]})
UNION ALL (
    SELECT 'top_questions_by_comment_score', p.id::TEXT, sum(c.score)::DOUBLE
    FROM posts p JOIN users u ON u.id = p.owner_user_id JOIN comments c ON c.post_id = p.id
    WHERE p.post_type_id = 1
    GROUP BY p.id ORDER BY 3 DESC NULLS LAST, p.id LIMIT 10
)
UNION ALL
SELECT 'top_posts_by_period_votes', post_id::TEXT, during_covid_votes
FROM ({REPORT_SQL["top_posts_by_period_votes"]})
"""

REPEATED_ROWS_AUDIT_SQL = f"""
WITH each_award AS (SELECT DISTINCT * FROM badges),
each_vote AS (SELECT DISTINCT * FROM votes),
each_comment AS (SELECT post_id, max(score) AS score FROM comments GROUP BY id, post_id)
SELECT analysis, subject, a.amount AS as_reported, b.amount AS without_repeats
FROM ({_DUPLICATE_SENSITIVE_METRICS_SQL}) a FULL JOIN (
    WITH badges AS (FROM each_award), votes AS (FROM each_vote), comments AS (FROM each_comment)
    {_DUPLICATE_SENSITIVE_METRICS_SQL}
) b USING (analysis, subject)
"""

RANKING_CUTOFF_TIES_SQL = f"""
WITH rankings(analysis, k) AS (
    VALUES ('top_users_by_question_views', 10), ('top_questions_by_comment_score', 10),
           ('top_posts_by_period_votes', 20)
), asked AS (
    FROM posts WHERE post_type_id = 1 AND owner_user_id IN (SELECT id FROM users)
), candidates(analysis, amount, second_amount) AS (
    SELECT 'top_users_by_question_views', sum(view_count)::BIGINT, 0
    FROM asked GROUP BY owner_user_id
    UNION ALL
    SELECT 'top_questions_by_comment_score', sum(c.score)::BIGINT, 0
    FROM asked q JOIN comments c ON c.post_id = q.id GROUP BY q.id
    UNION ALL
    SELECT 'top_posts_by_period_votes', during_covid_votes, votes
    FROM ({PERIOD_VOTE_COUNTS_SQL}) JOIN posts ON id = post_id
    WHERE title <> '' AND during_covid_votes > 0
), placed AS (
    SELECT *, row_number() OVER best_first AS position, rank() OVER best_first AS place
    FROM candidates
    WINDOW best_first AS (PARTITION BY analysis ORDER BY amount DESC NULLS LAST, second_amount DESC)
)
SELECT analysis, max(amount) FILTER (position = k) AS last_amount,
       max(amount) FILTER (position = k + 1) AS next_amount,
       count(*) FILTER (position > k AND place <= k) > 0 AS tied
FROM rankings LEFT JOIN placed USING (analysis)
GROUP BY analysis
"""
