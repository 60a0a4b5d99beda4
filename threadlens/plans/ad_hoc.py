"""Ad hoc SQL queries. Both statements run unchanged in Spark and in DuckDB."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators.sql import run_sql
from threadlens.sources.tables import read_tables

ASKERS_BY_QUESTION_COUNT_SQL = """
SELECT questions, count(*) AS askers, CAST(sum(views) AS BIGINT) AS total_views
FROM (
    SELECT asked.questions, asked.views
    FROM (
        SELECT owner_user_id, count(*) AS questions, sum(view_count) AS views
        FROM posts
        WHERE post_type_id = 1
        GROUP BY owner_user_id
    ) asked
    JOIN users ON users.id = asked.owner_user_id
) known
GROUP BY questions
"""

COMMENTED_YEARS_PER_QUESTION_SQL = """
SELECT posts.id AS post_id, posts.title, discussed.years, discussed.busiest_year_comments
FROM posts
JOIN (
    SELECT post_id, count(*) AS years, max(comments) AS busiest_year_comments
    FROM (
        SELECT post_id, count(*) AS comments
        FROM comments
        WHERE creation_date IS NOT NULL
        GROUP BY post_id, year(creation_date)
    ) yearly
    GROUP BY post_id
) discussed ON discussed.post_id = posts.id
WHERE posts.post_type_id = 1
"""


def sql_over_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count askers and sum their question views, grouped by number of questions asked."""
    users, posts = read_tables(spark, data_dir, "users", "posts")
    return run_sql(ASKERS_BY_QUESTION_COUNT_SQL, {"users": users, "posts": posts})


def derived_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's number of years with comments and its peak yearly comment count."""
    posts, comments = read_tables(spark, data_dir, "posts", "comments")
    return run_sql(
        COMMENTED_YEARS_PER_QUESTION_SQL, {"posts": posts, "comments": comments}
    )
