"""Tests against hand-computed results and the exact contents of published files."""

import math

import pytest
from pyspark.errors import PySparkException

from foldcensus.filesystem import RetryPolicy
from foldcensus.operators.hits import filter_valid_hits
from foldcensus.operators.proteins import compute_protein_means
from foldcensus.plans.hit_tables import RejectedHitsError, store_labelled_hits
from foldcensus.plans.publish import publish_calls, summarize_reports
from foldcensus.queries import calls, families, proteins
from foldcensus.sinks import statistics
from foldcensus.sources.files import create_datasets_df
from foldcensus.sources.tables import SCHEMAS, read_table
from foldcensus.sources.tsv import (
    SEGMENT_COLUMNS,
    get_ragged_lines,
    read_lines,
    parse_rows_with_extra_columns,
)
from tests.builders import START_TIME, read_tree, collect_sorted_rows, write_tree

# Synthetic tool output, ending with one deliberately malformed line of each kind.
SEARCH_TSV = """query\tdom_plddt\tmetadata
a_merizo_1\t80\t"{""cath"":""3.40.50.300""}"
a_merizo_2\t100\t{"cath":"1.10.8.10"}
b_merizo_1\t60\t{"cath":"3.40.50.300"}
c_merizo_1\t70\t{"cath":"2.60.40.10"}
c_merizo_1\t75\t{"cath":"2.60.40.10"}
c_merizo_2\t80\t{"cath":"3.40.50.300"}
n_merizo_1\tnan\t{"cath":null}
b_merizo_2\t1\t{bad
ragged
"""
SEGMENT_TSV = "filename\tothercol\na\t123\na\t456\n007\t1\n"
STATS_SCHEMA = "organism string, mean_plddt double, plddt_std double"


@pytest.fixture
def one_call(spark):
    files = [f"{name}.pdb" for name in ("a", "b", "c", "n", "007")]
    row = (
        1,
        1,
        "coli",
        0,
        "w",
        START_TIME,
        START_TIME,
        files,
        0,
        SEARCH_TSV,
        SEGMENT_TSV,
    )
    return spark.createDataFrame([row], SCHEMAS["tool_calls"])


def test_published_files_match_expected_contents(spark, one_call, folders, tmp_path):
    totals = publish_calls(one_call, folders).first()
    assert tuple(totals) == ("coli", 5, 4, 7, 4, 75.0, pytest.approx(12.247449))

    files = read_tree(tmp_path / "outputs/coli")
    assert len(files) == 10
    assert files["a.parsed"] == (
        "#a Results. mean plddt: 90.0\ncath_id,count\n3.40.50.300,1\n1.10.8.10,1"
    )
    assert files["n.parsed"] == "#n Results. mean plddt: nan\ncath_id,count\nNone,1"
    assert files["n_search.tsv"] == (
        'query\tdom_plddt\tmetadata\nn_merizo_1\tnan\t"{""cath"":null}"\n'
    )
    assert files["a_segment.tsv"] == "filename\tothercol\na\t123\na\t456\n"
    assert files["007_segment.tsv"] == "filename\tothercol\n007\t1\n"
    assert read_tree(tmp_path / "summaries") == {
        "coli_cath_summary.csv": (
            "cath_code,count\n1.10.8.10,1\n2.60.40.10,2\n3.40.50.300,3\nNone,1"
        ),
        "plDDT_means.csv": "organism,mean plddt,plddt std\ncoli,75.0,12.24744871391589\n",
    }
    quarantined_df = folders.table(spark, "quarantined_lines").read()
    assert collect_sorted_rows(quarantined_df, "line_no", "reject_reason") == [
        (8, "bad_json"),
        (9, "ragged"),
    ]


def test_publishing_is_idempotent(spark, sample_tables, tmp_path):
    snapshots = []
    for _ in range(2):
        calls.publish_tool_results(spark, sample_tables, str(tmp_path))
        snapshots.append(
            [read_tree(tmp_path / name) for name in ("outputs", "summaries")]
        )
    assert snapshots[0] == snapshots[1]


def test_summary_reads_both_report_formats_and_ignores_other_files(
    spark, folders, tmp_path
):
    reports = {
        "zero.parsed": "#zero Results.mean plddt: 0\ncath_id,count\na,b,2",
        "sub/some.parsed": "#some Results. mean plddt: 50.0\ncath_id,count\na,b,1\n1.10,4\n",
        "none.parsed": "#none Results. mean plddt: nan\ncath_id,count\n1.10,1",
        "some.parsed.tmp": "#some Results. mean plddt: 1.0\ncath_id,count\n9,9",
    }
    write_tree(tmp_path / "outputs/coli", reports)
    totals_df = summarize_reports(create_datasets_df(spark, ["coli"]), folders)
    assert collect_sorted_rows(totals_df) == [("coli", 3, 8, 2, 25.0, 25.0)]
    summary = (tmp_path / "summaries/coli_cath_summary.csv").read_text()
    assert summary == 'cath_code,count\n1.10,5\n"a,b",3'


def test_dataset_without_hits_overwrites_summary_with_header_only(
    spark, awkward_tables, tmp_path
):
    write_tree(tmp_path, {"summaries/idle_cath_summary.csv": "cath_code,count\n1.10,5"})
    families.family_summary(spark, awkward_tables, str(tmp_path))
    assert (
        tmp_path / "summaries/idle_cath_summary.csv"
    ).read_text() == "cath_code,count\n"


def test_report_paths_are_escaped_to_prevent_path_traversal(
    spark, awkward_tables, tmp_path
):
    reports_df = proteins.write_parsed_reports(spark, awkward_tables, str(tmp_path))
    files = read_tree(tmp_path / "outputs/alpha")
    expected = collect_sorted_rows(
        reports_df.filter("organism = 'alpha'"), "header", "body"
    )
    assert sorted(files.values()) == sorted(map("\n".join, expected))
    assert "%=../up.parsed" in files


def test_writes_one_metric_file_per_worker(spark, awkward_tables, tmp_path):
    counts = calls.failure_counts(spark, awkward_tables, str(tmp_path)).collect()
    expected = {f"{row.instance}.prom": f"{row.metric_line}\n" for row in counts}
    assert read_tree(tmp_path / "metrics") == expected


def test_means_do_not_depend_on_partitioning(spark):
    scores = [round(20 + (n * 37.77) % 79, 2) for n in range(3000)]
    rows = [("a", "p", score, '{"cath": "1"}') for score in scores]
    hits_df = spark.createDataFrame(
        rows, ["organism", "query", "dom_plddt", "metadata"]
    )
    for n_partitions in (1, 7):
        mean = (
            compute_protein_means(filter_valid_hits(hits_df.repartition(n_partitions)))
            .first()
            .mean_plddt
        )
        assert mean == math.fsum(scores) / len(scores)


def test_strict_labelling_raises_but_saves_rejected_rows(
    spark, awkward_tables, folders
):
    hits_df = read_table(spark, awkward_tables, "search_hits")
    with pytest.raises(RejectedHitsError):
        store_labelled_hits(hits_df, folders, strict=True)
    assert folders.table(spark, "rejected_hits").version
    assert not folders.table(spark, "labelled_hits").version
    assert (
        store_labelled_hits(
            hits_df.filter("hit_id = -1").distinct(), folders, True
        ).count()
        == 1
    )


def test_tsv_files_with_different_headers_are_read_together(spark, tmp_path):
    tsv_files = {
        "1_segment.tsv": 'filename\tnres\tdevice\nNA\t007\t"c""pu"\nshort\n',
        "2_segment.tsv": "nres\tfilename\n\n-1\t12e3",
        "3_segment.tsv": "",
    }
    write_tree(tmp_path, tsv_files)
    lines_df = read_lines(spark, str(tmp_path), "_segment.tsv")
    assert collect_sorted_rows(
        parse_rows_with_extra_columns(lines_df, SEGMENT_COLUMNS),
        "filename",
        "nres",
        "other_columns",
    ) == [
        ("12e3", None, {}),
        ("NA", 7, {"device": 'c"pu'}),
    ]
    assert collect_sorted_rows(get_ragged_lines(lines_df), "line_no", "line") == [
        (2, "short")
    ]
    assert read_lines(spark, str(tmp_path / "absent"), "_segment.tsv").isEmpty()


def test_upsert_preserves_other_rows_and_columns_verbatim(spark, tmp_path):
    stats_path = tmp_path / "plDDT_means.csv"
    header = '"a, `b`.c",organism,mean plddt,plddt std\n'
    stats_path.write_text(header + 'x,human,60.50,9\n"",coli,70,5\n007,coli,1,1\n')
    updates_df = spark.createDataFrame(
        [("yeast", 80.0, 3.0), ("coli", 75.0, None)], STATS_SCHEMA
    )
    for _ in range(2):
        statistics.upsert_statistics(updates_df, str(tmp_path))
        assert stats_path.read_text() == (
            header + 'x,human,60.50,9\n"",coli,75.0,\n007,coli,75.0,\n,yeast,80.0,3.0\n'
        )


def test_upsert_rejects_duplicate_keys_in_updates(spark, tmp_path):
    updates_df = spark.createDataFrame(
        [("coli", 1.0, 1.0), ("coli", 2.0, 2.0)], STATS_SCHEMA
    )
    with pytest.raises(PySparkException, match="more than one update for coli"):
        statistics.upsert_statistics(updates_df, str(tmp_path))
    assert not read_tree(tmp_path)


def test_read_statistics_returns_empty_if_missing_and_raises_if_unreadable(
    spark, tmp_path, monkeypatch
):
    assert statistics.read_statistics(spark, str(tmp_path)).isEmpty()

    write_tree(tmp_path, {"plDDT_means.csv": "something,else\n1,2\n"})
    with pytest.raises(ValueError, match="lacks the columns"):
        statistics.read_statistics(spark, str(tmp_path))

    attempts = []

    def raise_os_error(location):
        attempts.append(location)
        raise OSError("the store does not answer")

    monkeypatch.setattr(statistics, "exists", raise_os_error)
    with pytest.raises(OSError, match="does not answer"):
        statistics.read_statistics(spark, str(tmp_path), RetryPolicy(pause_seconds=0))
    assert len(attempts) == 3
