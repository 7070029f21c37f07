"""Results must be deterministic across Spark stage retries."""

import pytest

import corpus_pipeline
from foldcensus.llm import queries
from tests.faults import losing_shuffle_files
from tests.llm.corpus import sort_rows


@pytest.mark.parametrize(
    "query",
    [corpus_pipeline.run, queries.archived_pages],
    ids=lambda query: query.__name__,
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, sample_tables, query):
    expected = query(spark, sample_tables).collect()
    with losing_shuffle_files(spark):
        recovered = query(spark, sample_tables).collect()
    assert sort_rows(recovered) == sort_rows(expected)
