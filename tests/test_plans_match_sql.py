"""Tests that each query with DuckDB reference SQL returns the same columns and rows as that SQL."""

import importlib
import importlib.util

import pytest

from stakescope.plans.catalog import get_named_queries
from tests.comparison import assert_matches_sql


def get_reference_sql(query):
    sql_module_name = f"{query.__module__}_sql"
    module = importlib.util.find_spec(sql_module_name) and importlib.import_module(
        sql_module_name
    )
    return getattr(module, query.__name__.upper(), None)


QUERIES_WITH_SQL = [
    query for query in get_named_queries().values() if get_reference_sql(query)
]
QUERIES_WITHOUT_SQL = [
    query for query in get_named_queries().values() if not get_reference_sql(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, query, sample_dir, awkward_dir, empty_dir):
    assert_matches_sql(
        spark, query, get_reference_sql(query), sample_dir, awkward_dir, empty_dir
    )


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty_dir, query
):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "name, column, descending",
    [
        ("validator_economics", "activated_stake_sol", True),
        ("network_risk", "reward_date", False),
        ("reward_concentration", "reward_date", False),
        ("nakamoto_series", "reward_date", False),
        ("validator_count_history", "day", False),
        ("net_revenue_curve", "rank", False),
        ("revenue_by_tier", "tier", False),
        ("revenue_mix", "total", False),
        ("block_share_bands", "band_order", False),
        ("mev_share_bands", "band_order", False),
        ("mev_adoption_series", "epoch", False),
    ],
)
def test_reports_are_sorted_by_expected_column(
    spark, awkward_dir, name, column, descending
):
    rows = get_named_queries()[name](spark, awkward_dir).collect()
    values = [row[column] for row in rows if row[column] is not None]
    assert values == sorted(values, reverse=descending)
