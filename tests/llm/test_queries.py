"""Test the predefined queries and the pipeline on sample, edge-case and empty tables."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from foldcensus.llm import queries, queries_sql
from foldcensus.llm.__main__ import main
from foldcensus.runtime import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text

TABLES = ("documents", "labels", "pages", "embeddings")
QUERIES = [*queries.QUERIES, corpus_pipeline.run]
REFERENCE_SQL = {
    queries.source_mix: queries_sql.SOURCE_SIZES_SQL,
    queries.license_report: queries_sql.LICENSE_MENTIONS_SQL,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES_SQL,
    queries.quality_report: queries_sql.QUALITY_COUNTS_SQL,
}


@pytest.fixture(scope="module")
def empty_tables(sample_tables, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        schema = pq.read_schema(f"{sample_tables}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_statement(data_dir: str, statement: str) -> pa.Table:
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(statement).to_arrow_table()


def get_stage_results(spark, docs, data_dir: str) -> list:
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results[1:]


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_queries_match_reference_sql(spark, sample_tables, query):
    expected = run_statement(sample_tables, REFERENCE_SQL[query])
    assert_same_rows(
        query(spark, sample_tables).select(expected.column_names).toArrow(), expected
    )


@pytest.mark.filterwarnings("ignore:anyone can undo")
@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


def test_warns_when_using_default_secret(spark, sample_tables):
    with pytest.warns(UserWarning, match=queries.SECRET_CONFIG_KEY):
        queries.pseudonymized_documents(spark, sample_tables)


def test_cli_runs_query_and_saves_result(spark, sample_tables, tmp_path, monkeypatch):
    monkeypatch.setattr("foldcensus.llm.__main__.session", lambda: spark)
    main(["license_report", "--data", sample_tables, "--save", f"{tmp_path}/report"])
    assert (
        spark.read.parquet(f"{tmp_path}/report")
        .filter("labels = 'gpl,gpl-3.0'")
        .count()
    )


def test_each_pipeline_stage_produces_expected_output(spark, sample_tables):
    docs, labels = (
        queries.read_corpus_table(spark, sample_tables, n) for n in TABLES[:2]
    )
    # Different line breaks let this near-duplicate pass line deduplication, but SimHash catches it.
    text = generate_text(1, 300)
    near_duplicates = [(10**6, text), (10**6 + 1, text.replace(". ", ".\n"))]
    docs = docs.unionByName(
        spark.createDataFrame(near_duplicates, ["doc_id", "text"]), True
    )
    non_toxic_df, line_deduped_df, doc_deduped_df, mixed_df, packed_df = (
        get_stage_results(spark, docs, sample_tables)
    )

    retained_counts = dict(
        labels.join(non_toxic_df, "doc_id").groupBy("toxic").count().collect()
    )
    total_counts = dict(labels.groupBy("toxic").count().collect())
    assert retained_counts[0] >= 0.99 * total_counts[0]
    assert retained_counts.get(1, 0) <= 0.3 * total_counts[1]
    lines = [
        line
        for row in line_deduped_df.collect()
        for line in row.text.split("\n")
        if line.strip()
    ]
    assert len(lines) == len(set(lines))
    assert line_deduped_df.filter("n_chars != length(text)").isEmpty()
    assert line_deduped_df.filter("doc_id >= 1000000").count() == 2
    assert doc_deduped_df.filter("doc_id >= 1000000").select("doc_id").collect() == [
        (10**6,)
    ]
    assert mixed_df.subtract(doc_deduped_df).isEmpty()
    assert mixed_df.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 3
    packed_ids_df = packed_df.filter("start = 0").select("doc_id")
    assert sort_rows(packed_ids_df.collect()) == sort_rows(
        mixed_df.select("doc_id").collect()
    )


def test_pipeline_stages_handle_edge_case_rows(spark, empty_tables):
    results = get_stage_results(spark, documents(spark, EDGE_CASE_ROWS), empty_tables)
    non_toxic_df, line_deduped_df, doc_deduped_df, mixed_df, packed_df = results
    assert non_toxic_df.count() == line_deduped_df.count() == len(EDGE_CASE_ROWS)
    expected_ids = [None, -9007, 9001, 9005, 9005, 9009, 2**62]
    assert sort_rows(doc_deduped_df.select("doc_id").collect()) == sort_rows(
        zip(expected_ids)
    )
    assert mixed_df.filter("doc_id = 9001").isEmpty()
    assert packed_df.filter("start = 0").count() == mixed_df.count() > 0
