import duckdb
import pytest

from tests.support import bag
from threadlens.llm import queries, queries_sql


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (queries.document_duplicates, "documents", queries_sql.DOCUMENT_DUPLICATES_SQL),
        (
            queries.embedding_duplicates,
            "embeddings",
            queries_sql.EMBEDDING_DUPLICATES_SQL,
        ),
    ],
    ids=["documents", "embeddings"],
)
def test_duplicates_match_all_pairs_sql_reference(spark, usual_site, job, table, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{usual_site}/{table}.parquet").create_view(table)
        assert bag(job(spark, usual_site)) == bag(conn.sql(sql).fetchall())
