"""Tests that jobs writing tables and files return correct results when Spark retries stages."""

import pytest

from foldcensus.queries import annotation, annotation_sql, calls, calls_sql
from tests.comparison import assert_same_rows, run_sql
from tests.faults import losing_shuffle_files

REFERENCE_SQL = {
    annotation.annotate_dataset: annotation_sql.ANNOTATE_DATASET,
    calls.merge_rerun_hits: calls_sql.MERGE_RERUN_HITS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_results_are_unchanged_after_shuffle_file_loss(spark, sample_tables, query):
    expected = run_sql(sample_tables, REFERENCE_SQL[query])
    with losing_shuffle_files(spark):
        assert_same_rows(query(spark, sample_tables), expected)
