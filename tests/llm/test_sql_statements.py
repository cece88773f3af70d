"""Tests that corpus queries with a SQL equivalent match the result of that SQL in DuckDB."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lanegauge.llm import queries, queries_sql
from lanegauge.sources.tables import table_path
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "name", ["near_duplicates", "repeated_passages", "quality_verdicts"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(table_path(sample_dir, "documents"))
        )
        expected = pa.table(connection.sql(getattr(queries_sql, name.upper())))
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)
