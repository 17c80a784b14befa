"""Test that each query with a SQL definition returns the same rows as that SQL in DuckDB."""

from pathlib import Path

import pytest

import listening_enrich
from listening_enrich.cli import discover_queries
from listening_enrich.definitions import load_sql_definition
from tests.helpers import assert_same_rows, connect_duckdb, get_study_dir

QUERIES = discover_queries()
SQL_FILE_STEMS = {
    path.stem for path in Path(listening_enrich.__file__).parent.rglob("*.sql")
}


@pytest.mark.parametrize("name", [name for name in QUERIES if name in SQL_FILE_STEMS])
def test_query_matches_sql_definition(spark, name):
    data_dir = get_study_dir("sf0.01")
    expected = connect_duckdb(data_dir).sql(load_sql_definition(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data_dir).toArrow(), expected)
