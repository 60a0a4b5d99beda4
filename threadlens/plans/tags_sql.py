"""DuckDB reference queries for the jobs in :mod:`threadlens.plans.tags`."""

from threadlens.plans.report_sql import PERIOD_VOTE_COUNTS_SQL

QUESTION_TAGS_SQL = """
SELECT id, unnest(list_distinct(regexp_extract_all(lower(tags), '<([^<>]+)>', 1))) AS tag
FROM posts
WHERE post_type_id = 1
"""

TOP_QUESTIONS_PER_TAG_SQL = f"""
SELECT tag,
       (row_number() OVER (
           PARTITION BY tag ORDER BY comments_total_score DESC NULLS LAST, post_id
       ))::INT AS position,
       post_id, title, comments_total_score
FROM (
    SELECT t.tag, p.id AS post_id, p.title, sum(c.score)::BIGINT AS comments_total_score
    FROM ({QUESTION_TAGS_SQL}) t
    JOIN posts p ON p.id = t.id
    JOIN comments c ON c.post_id = p.id
    GROUP BY ALL
)
QUALIFY position <= 10
"""

TAG_SHARE_BY_PERIOD_SQL = f"""
WITH asked AS (
    SELECT id, CASE WHEN year(creation_date) BETWEEN 2019 AND 2021 THEN 'during'
                    WHEN year(creation_date) = 2022 THEN 'after'
                    ELSE 'before' END AS period
    FROM posts
    WHERE post_type_id = 1
)
SELECT tag, count(*) AS questions,
       count(*) FILTER (period = 'before')
           / (SELECT nullif(count(*), 0) FROM asked WHERE period = 'before') AS before_share,
       count(*) FILTER (period = 'during')
           / (SELECT nullif(count(*), 0) FROM asked WHERE period = 'during') AS during_share,
       count(*) FILTER (period = 'after')
           / (SELECT nullif(count(*), 0) FROM asked WHERE period = 'after') AS after_share
FROM ({QUESTION_TAGS_SQL}) JOIN asked USING (id)
GROUP BY tag
"""

TAG_PAIRS_SQL = f"""
WITH tagged AS (SELECT *, count(*) OVER (PARTITION BY tag) AS uses FROM ({QUESTION_TAGS_SQL}))
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS questions,
       count(*) * (SELECT count(DISTINCT id) FROM tagged) / (a.uses * b.uses) AS lift
FROM tagged a JOIN tagged b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.uses, b.uses
"""

UNANSWERED_QUESTIONS_PER_TAG_SQL = f"""
SELECT tag, count(*) AS open_questions, count(*) FILTER (waiting) AS unanswered,
       coalesce(sum(view_count) FILTER (waiting), 0)::BIGINT AS unanswered_views
FROM (
    SELECT tag, view_count,
           NOT EXISTS (FROM posts a WHERE a.parent_id = q.id AND a.post_type_id = 2) AS waiting
    FROM ({QUESTION_TAGS_SQL}) JOIN posts q USING (id)
    WHERE closed_date IS NULL
)
GROUP BY tag
"""

PERIOD_VOTES_PER_TAG_SQL = f"""
SELECT tag,
       sum(before_covid_votes)::BIGINT AS before_covid_votes,
       sum(during_covid_votes)::BIGINT AS during_covid_votes,
       sum(after_covid_votes)::BIGINT AS after_covid_votes,
       sum(votes)::BIGINT AS votes
FROM ({QUESTION_TAGS_SQL}) JOIN ({PERIOD_VOTE_COUNTS_SQL}) ON post_id = id
GROUP BY tag
"""

QUESTION_VIEW_OUTLIERS_SQL = f"""
WITH ranked AS (
    SELECT tag, strftime(creation_date, '%Y') AS year, id AS post_id, view_count,
           count(*) OVER (PARTITION BY tag, year) AS questions,
           row_number() OVER (PARTITION BY tag, year ORDER BY view_count) AS place
    FROM ({QUESTION_TAGS_SQL}) JOIN posts USING (id)
    WHERE creation_date IS NOT NULL AND view_count IS NOT NULL
)
SELECT * EXCLUDE (place),
       max(view_count) FILTER (place = ceil(questions / 4)) OVER own AS lower_quartile,
       max(view_count) FILTER (place = ceil(3 * questions / 4)) OVER own AS upper_quartile
FROM ranked
WINDOW own AS (PARTITION BY tag, year)
QUALIFY view_count > upper_quartile + 3 * (upper_quartile::HUGEINT - lower_quartile)
"""
