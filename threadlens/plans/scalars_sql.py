"""DuckDB reference queries for the jobs in :mod:`threadlens.plans.scalars`."""

FORMAT_YEAR_SQL = "SELECT id, strftime(date, '%Y') AS year FROM badges"

FORMAT_DAY_SQL = "SELECT id, strftime(creation_date, '%Y-%m-%d') AS day FROM posts"

SUBSTRING_SQL = """
SELECT id, strftime(creation_date, '%H') AS hour, strftime(creation_date, '%H:%M:%S') AS clock
FROM comments
"""

SUBSTRING_SLICES_SQL = """
SELECT id,
       strftime(creation_date, '%Y') AS year_text,
       strftime(creation_date, '%m') AS month_text,
       strftime(creation_date, '%Y-%m-%d') AS day_text,
       substr(title, 1, 10) AS title_head,
       substr(title, 11, 20) AS title_next
FROM posts
"""

CASE_WHEN_SQL = """
SELECT id, post_id,
       CASE WHEN year(creation_date) BETWEEN 2019 AND 2021 THEN 'during'
            WHEN year(creation_date) = 2022 THEN 'after'
            ELSE 'before' END AS period
FROM comments
"""

IF_ELSE_SQL = "SELECT id, if(post_type_id = 1, id, parent_id) AS thread_id FROM posts"

DIVIDE_SQL = """
SELECT id, view_count / nullif(answer_count, 0) AS views_per_answer
FROM posts
WHERE post_type_id = 1
"""

ROW_SUM_SQL = "SELECT id, up_votes + down_votes AS votes_cast FROM users"

FILL_NULLS_SQL = """
SELECT id, coalesce(reputation, 0) AS reputation, coalesce(views, 0) AS views,
       coalesce(up_votes, 0) AS up_votes, coalesce(down_votes, 0) AS down_votes
FROM users
"""

FILL_NULLS_AND_ROW_SUM_SQL = """
SELECT id,
       coalesce(p.answer_count, 0) AS answer_count,
       coalesce(p.comment_count, 0) AS comment_count,
       coalesce(p.favorite_count, 0) AS favorite_count,
       p.answer_count + p.comment_count + p.favorite_count AS strict_total,
       coalesce(p.answer_count, 0) + coalesce(p.comment_count, 0) + coalesce(p.favorite_count, 0)
           AS filled_total
FROM posts p
"""

CAST_INTEGER_SQL = """
SELECT id,
       TRY_CAST(trunc(comment_count) AS INTEGER) AS comment_count,
       TRY_CAST(trunc(view_count) AS INTEGER) AS view_count,
       TRY_CAST(trunc(score) AS INTEGER) AS score
FROM posts_mirror
"""
