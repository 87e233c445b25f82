"""Tests that queries return exactly the same results as their reference SQL in DuckDB."""

import duckdb
import pytest

from reviewmill.llm import queries, statements
from tests.comparison import assert_same_table


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.embedding_groups, statements.EMBEDDING_GROUPS_SQL),
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.nearest_neighbours, statements.NEAREST_NEIGHBOURS_SQL),
    ],
    ids=["embedding groups", "near-duplicate groups", "nearest neighbours"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(statement).to_arrow_table()
    assert_same_table(query(spark, medium_dir), expected)
