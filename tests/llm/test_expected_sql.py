"""Check the deterministic corpus jobs against reference SQL run in DuckDB."""

import pytest

from starmart.llm import expected_sql, queries
from tests.support import assert_matches_sql

EXPECTED_SQL_BY_QUERY = {
    queries.exact_copies: expected_sql.EXACT_DUPLICATES,
    queries.repeated_passages: expected_sql.REPEATED_PASSAGES,
    queries.nearest_embeddings: expected_sql.NEAREST_EMBEDDINGS,
    queries.near_copies: expected_sql.NEAR_DUPLICATES,
}


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_QUERY)
def test_job_matches_reference_sql(spark, data_root, job):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_sql(job(spark, data_dir), data_dir, EXPECTED_SQL_BY_QUERY[job])
