"""Check that corpus queries match the schema and rows of their DuckDB reference SQL."""

import duckdb
import pytest

from stakescope.llm import queries, queries_sql
from tests.comparison import DUCKDB_TO_SPARK_TYPES
from tests.llm.corpus import assert_rows_equal


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_overlap, queries.cross_site_lines, queries.near_duplicates],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    result = query(spark, sample_dir)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(getattr(queries_sql, query.__name__.upper()))
        spark_types = [
            DUCKDB_TO_SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, spark_types))
        assert_rows_equal(result.collect(), expected.fetchall())
