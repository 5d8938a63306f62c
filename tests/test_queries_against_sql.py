"""Check that each query with reference SQL returns the same schema and rows as that SQL does in DuckDB."""

import inspect

import duckdb
import pytest

from shelfrank.queries import all_queries
from shelfrank.schemas import SOURCE_TABLES
from tests.support import assert_same_rows, run_cases_concurrently

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
}

STATEMENTS = {
    name: statement
    for name, query in all_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        for name in SOURCE_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield connection


@pytest.fixture(scope="module")
def outcomes(spark, data_dir, request):
    """Run the selected queries concurrently and collect their column types and rows."""

    def run_query(name):
        result_df = all_queries()[name](spark, data_dir)
        return result_df.dtypes, result_df.collect()

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    return run_cases_concurrently(run_query, selected_names)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(outcomes, database, name):
    (dtypes, rows), expected = outcomes[name].result(), database.sql(STATEMENTS[name])
    assert dtypes == [
        (column, SPARK_TYPES[str(duckdb_type)])
        for column, duckdb_type in zip(expected.columns, expected.types)
    ]
    assert rows
    assert_same_rows(rows, expected.fetchall())
