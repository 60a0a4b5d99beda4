"""DuckDB SQL reference queries for the jobs on the archived export, with no intermediate files."""

from threadlens.ingest.full_report import LONG_REPORT
from threadlens.plans.report import DEFAULT_SETTINGS, ReportSettings
from threadlens.plans.report_sql import analyses_sql
from threadlens.schemas import REQUIRED_COLUMNS, export_name, schema_of

_FIELD = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_TIMESTAMP = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"

_REQUIRED_COLUMN_VALUES = ", ".join(
    f"('{export_name(table)}', '{export_name(field.name)}', '{field.dataType.simpleString()}')"
    for table, columns in REQUIRED_COLUMNS.items()
    for field in schema_of(table, *columns)
)

_PARSED_CTES = f"""
WITH required(table_name, column_name, kind) AS (VALUES {_REQUIRED_COLUMN_VALUES}),
split AS (
    SELECT table_name, file_id, record_id, csv_text,
           record_id = min(record_id) OVER (PARTITION BY table_name, file_id) AS is_header,
           CASE WHEN regexp_full_match(csv_text, '{_FIELD}(,{_FIELD})*')
                THEN [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                      FOR f IN regexp_extract_all(csv_text || ',', '{_FIELD},', 1)]
                ELSE [] END AS fields
    FROM dump_records
), headers AS (
    SELECT table_name, file_id, fields AS names,
           table_name IN (SELECT table_name FROM required) AS known,
           (SELECT coalesce(string_agg(column_name, ',' ORDER BY column_name), '') FROM required r
            WHERE r.table_name = s.table_name AND NOT list_contains(s.fields, column_name))
               AS missing_columns
    FROM split s
    WHERE is_header
), records AS (
    SELECT *, len(fields) = len(names) AND len(fields) > 0 AS fits,
           CASE WHEN missing_columns <> '' THEN 'missing_column'
                WHEN fits THEN 'loaded' ELSE 'malformed' END AS outcome
    FROM split JOIN headers USING (table_name, file_id)
    WHERE NOT is_header
), cells AS (
    SELECT table_name, record_id, column_name, kind,
           fields[list_position(names, column_name)] AS raw,
           nullif(raw, 'NA') AS as_string,
           if(regexp_full_match(raw, '-?[0-9]+'), TRY_CAST(raw AS INT), NULL) AS as_int,
           if(regexp_full_match(raw, '-?[0-9]+'), TRY_CAST(raw AS BIGINT), NULL) AS as_bigint,
           if(regexp_full_match(raw, '{_TIMESTAMP}'), TRY_CAST(raw AS TIMESTAMP), NULL)
               AS as_timestamp_ntz
    FROM records JOIN required USING (table_name)
    WHERE outcome = 'loaded'
)
"""


def _typed_table_sql(table: str) -> str:
    columns = ", ".join(
        f"max(as_{field.dataType.simpleString()}) "
        f"FILTER (column_name = '{export_name(field.name)}') AS {field.name}"
        for field in schema_of(table, *REQUIRED_COLUMNS[table])
    )
    table_filter = f"table_name = '{export_name(table)}'"
    return f"SELECT {columns} FROM cells WHERE {table_filter} GROUP BY record_id"


LOAD_DUMP_SQL = f"""
{_PARSED_CTES} SELECT table_name, outcome, count(*) AS records FROM records WHERE known GROUP BY ALL
"""

LOAD_POSTS_FROM_DUMP_SQL = _PARSED_CTES + _typed_table_sql("posts")

RESUME_DUMP_LOAD_SQL = f"""
{_PARSED_CTES}
SELECT table_name, file_id, if(h.missing_columns = '', 'loaded', 'refused') AS status,
       count(*) FILTER (outcome = 'loaded') AS loaded_records
FROM headers h LEFT JOIN records USING (table_name, file_id)
WHERE h.known
GROUP BY ALL
"""

REPLAY_QUARANTINE_SQL = f"""
{_PARSED_CTES}
SELECT table_name, file_id,
       row_number() OVER (PARTITION BY table_name, file_id ORDER BY record_id) AS record_number,
       csv_text, outcome AS reason,
       outcome = 'malformed' AND csv_text <> '' AND len(fields) BETWEEN 1 AND len(names)
           AS recovered
FROM records
WHERE known
QUALIFY outcome <> 'loaded'
"""

CHECK_DUMP_HEADERS_SQL = f"""
{_PARSED_CTES}
SELECT table_name, file_id, len(h.names)::INT AS column_count, h.missing_columns,
       CASE table_name
           WHEN 'Posts' THEN len(h.names) = 22 AND h.names[1] = 'Id'
               AND h.names[4] = 'CreationDate' AND h.names[6] = 'ViewCount'
               AND h.names[8] = 'OwnerUserId' AND h.names[12] = 'Title'
               AND h.names[15] = 'CommentCount'
           WHEN 'Badges' THEN h.names[4] IS NOT DISTINCT FROM 'Date'
           WHEN 'Votes' THEN h.names[4] IS NOT DISTINCT FROM 'CreationDate'
           ELSE true
       END AS positions_ok,
       count(record_id) AS data_records
FROM headers h LEFT JOIN records USING (table_name, file_id)
WHERE h.known
GROUP BY ALL
"""

DUMP_UNREADABLE_VALUES_SQL = f"""
{_PARSED_CTES}
SELECT table_name, column_name, raw AS raw_value, count(*) AS records
FROM cells
WHERE raw NOT IN ('', 'NA')
  AND CASE kind WHEN 'int' THEN as_int IS NULL WHEN 'bigint' THEN as_bigint IS NULL
                WHEN 'timestamp_ntz' THEN as_timestamp_ntz IS NULL END
GROUP BY ALL
"""

INFER_DUMP_SCHEMA_SQL = rf"""
{_PARSED_CTES}, spread AS (
    SELECT table_name, file_id, position, h.names[position] AS column_name,
           r.fields[position] AS raw, if(raw IN ('', 'NA'), NULL, raw) AS v
    FROM (SELECT *, generate_subscripts(names, 1) AS position FROM headers) h
    LEFT JOIN (FROM records WHERE fits) r USING (table_name, file_id)
)
SELECT table_name, file_id, position::INT AS position, column_name,
       CASE count(v)
           WHEN count(v) FILTER (v IN ('T', 'F', 'TRUE', 'FALSE', 'True', 'False', 'true', 'false'))
               THEN 'boolean'
           WHEN count(TRY_CAST(v AS BIGINT)) FILTER (regexp_full_match(v, '[+-]?\d+'))
               THEN 'integer'
           WHEN count(v) FILTER (regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
               THEN 'double'
           ELSE 'string'
       END AS inferred_type,
       count(raw) - count(v) AS missing_values
FROM spread
GROUP BY 1, 2, 3, 4
"""

_UNIQUE_ID_FILTER = "WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) = 1"


def _overview_sql(settings: ReportSettings) -> str:
    analyses = analyses_sql(settings)
    return f"""
{_PARSED_CTES},
posts AS (FROM ({_typed_table_sql("posts")}) {_UNIQUE_ID_FILTER}),
users AS (FROM ({_typed_table_sql("users")}) {_UNIQUE_ID_FILTER}),
badges AS ({_typed_table_sql("badges")}),
comments AS ({_typed_table_sql("comments")}),
votes AS ({_typed_table_sql("votes")})
SELECT 'posts_per_year' AS analysis,
       (row_number() OVER (ORDER BY year NULLS LAST))::INT AS position,
       year AS label, total_number::DOUBLE AS amount,
       NULL::BIGINT AS before_votes, NULL::BIGINT AS after_votes
FROM ({analyses["posts_per_year"]})
UNION ALL
SELECT 'top_users_by_question_views',
       (row_number() OVER (ORDER BY total_views DESC NULLS LAST, id))::INT,
       display_name, total_views, NULL, NULL
FROM ({analyses["top_users_by_question_views"]})
UNION ALL
SELECT 'top_badge_per_year', (row_number() OVER (ORDER BY year))::INT,
       name, max_percentage, NULL, NULL
FROM ({analyses["top_badge_per_year"]})
UNION ALL
SELECT 'top_questions_by_comment_score',
       (row_number() OVER (ORDER BY sum(c.score) DESC NULLS LAST, p.id))::INT AS position,
       p.title, sum(c.score), NULL, NULL
FROM posts p JOIN users u ON u.id = p.owner_user_id JOIN comments c ON c.post_id = p.id
WHERE p.post_type_id = 1
GROUP BY p.id, p.title
QUALIFY position <= {settings.top_questions}
UNION ALL
SELECT 'top_posts_by_period_votes',
       (row_number() OVER (ORDER BY during_covid_votes DESC, votes DESC, post_id))::INT,
       title, during_covid_votes, before_covid_votes, after_covid_votes
FROM ({analyses["top_posts_by_period_votes"]})
"""


FULL_REPORT_FROM_DUMP_SQL = f"""
SELECT analysis, position, label, amount FROM ({_overview_sql(DEFAULT_SETTINGS)})
"""

CHECKED_REPORT_FROM_DUMP_SQL = (
    f"SELECT *, true AS equivalent FROM ({_overview_sql(LONG_REPORT)})"
)
