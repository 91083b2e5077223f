import duckdb
import pytest

from bidwright.llm import queries
from bidwright.llm.tables import CORPUS_TABLES
from tests.support import CODEGEN_CONF, assert_rows_equal, settings

REFERENCE_SQL_BY_QUERY = {
    queries.duplicate_groups: queries.DUPLICATE_GROUPS_SQL,
    queries.benchmark_contamination: queries.BENCHMARK_CONTAMINATION_SQL,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for table_name in CORPUS_TABLES:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{medium_dir}/{table_name}.parquet'"
            )
        expected = connection.sql(REFERENCE_SQL_BY_QUERY[query]).to_arrow_table()
    with settings(spark, CODEGEN_CONF):
        actual_df = query(spark, medium_dir)
        assert actual_df.columns == expected.column_names
        assert_rows_equal(actual_df, expected)
