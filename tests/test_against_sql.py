"""Check query results against their reference SQL, for every query that defines one."""

import sys
from functools import partial

import pytest

from returnrisk.cli.scoring import named_queries
from tests.helpers import assert_matches_sql, get_data_dir

QUERIES = named_queries()
SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}


@pytest.fixture
def compare_all(spark, for_each):
    def compare_query(data_dir: str, query_name: str) -> None:
        assert_matches_sql(
            QUERIES[query_name](spark, data_dir), SQL_STATEMENTS[query_name], data_dir
        )

    return lambda data_dir: for_each(SQL_STATEMENTS, partial(compare_query, data_dir))


def test_matches_sql_on_small_tables(compare_all):
    compare_all(get_data_dir("sf0.001"))


def test_matches_sql_on_edge_case_values(compare_all, odd_folder):
    compare_all(odd_folder)


@pytest.mark.usefixtures("spread_out")
def test_matches_sql_on_messy_tables_with_many_partitions(compare_all, messy_folder):
    compare_all(messy_folder)
