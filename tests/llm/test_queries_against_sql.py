import duckdb
import pytest

from shelfrank.llm import queries
from tests.support import to_multiset


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
        (queries.near_copies, queries.NEAR_COPIES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        actual_df = query(spark, data_dir)
        expected = conn.sql(statement)
        assert actual_df.columns == expected.columns
        assert to_multiset(actual_df) == to_multiset(expected.fetchall())
