import duckdb
import pytest

from carefold.llm import queries, queries_sql
from tests.comparison import assert_same_tables


@pytest.mark.parametrize(
    "query, table",
    [
        (queries.embedding_duplicates, "embeddings"),
        (queries.repeated_passages, "documents"),
    ],
)
def test_query_matches_reference_sql(spark, sample, query, table):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW {table} AS FROM '{sample}/{table}.parquet'")
    expected = connection.sql(
        getattr(queries_sql, query.__name__.upper())
    ).to_arrow_table()
    assert_same_tables(query(spark, sample).toArrow(), expected)
