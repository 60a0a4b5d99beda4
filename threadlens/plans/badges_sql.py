"""DuckDB reference queries for the jobs in :mod:`threadlens.plans.badges`."""

BADGE_SHARES_PER_YEAR_SQL = """
WITH shares AS (
    SELECT *, awards / sum(awards) OVER (PARTITION BY year) AS share,
           (rank() OVER (PARTITION BY year ORDER BY awards DESC))::INT AS place
    FROM (SELECT year(date) AS year, name, count(*) AS awards
          FROM badges WHERE date IS NOT NULL GROUP BY ALL)
)
SELECT printf('%04d', s.year) AS year, s.name, s.awards, s.share, s.place,
       if(s.year - 1 IN (SELECT year FROM shares), coalesce(p.share, 0), NULL) AS previous_share
FROM shares s LEFT JOIN shares p ON p.year = s.year - 1 AND p.name IS NOT DISTINCT FROM s.name
"""

BADGE_ACTIVITY_EFFECT_SQL = """
WITH earned AS (
    SELECT user_id, name, min(date) AS t
    FROM badges
    WHERE user_id IS NOT NULL AND name IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
), counted AS (
    SELECT e.user_id, e.name,
           count(*) FILTER (p.creation_date >= t - INTERVAL 30 DAY AND p.creation_date < t)
               AS early,
           count(*) FILTER (p.creation_date >= t AND p.creation_date < t + INTERVAL 30 DAY) AS late
    FROM earned e LEFT JOIN posts p ON p.owner_user_id = e.user_id
    GROUP BY ALL
)
SELECT name, count(*) AS holders, sum(early)::BIGINT AS posts_before,
       sum(late)::BIGINT AS posts_after, count(*) FILTER (late > early) AS more_active
FROM counted
GROUP BY name
"""
