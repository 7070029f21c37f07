"""Tests for running the external tool on batches of files, using real subprocesses."""

import sys
import time
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from foldcensus.conventions import DOMAIN_SEPARATOR
from foldcensus.queries import calls
from foldcensus.queries.annotation import isolate_tool_failures, log_tool_run
from foldcensus.queries.annotation_sql import STRUCTURE_FILES, RUN_TOOL_BATCHES
from foldcensus.tool.command import STUB_TOOL, Tool
from foldcensus.tool.runner import assign_files_to_tasks, run_tool
from tests.builders import (
    input_files,
    make_logging_tool,
    read_tree,
    collect_sorted_rows,
    make_structure,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql

# Writes a segment row for each input file, then exits with the next exit code listed in a file.
SCRIPTED_PROGRAM = """
import pathlib, sys
script, prefix, *files = map(pathlib.Path, sys.argv[1:])
code, *rest = script.read_text().split()
script.write_text(" ".join(rest))
rows = [f"{file.stem}\\t{code}" for file in files]
pathlib.Path(str(prefix) + "_segment.tsv").write_text("\\n".join(["filename\\tcode", *rows]))
sys.exit(int(code))
"""


def test_from_command_line_builds_search_arguments():
    tool = Tool.from_command_line(
        "python -W ignore '/opt/my tool.py'", library="/db", threads=4
    )
    assert tool.arguments(["a.pdb", "b.pdb"], "out") == [
        *(
            "python",
            "-W",
            "ignore",
            "/opt/my tool.py",
            "easy-search",
            "a.pdb",
            "b.pdb",
            "/db",
        ),
        *("out", "tmp", "--iterate", "--output_headers", "-d", "cpu", "--threads", "4"),
    ]
    custom_tool = Tool.from_command_line("search --out={prefix} {files}")
    assert custom_tool.arguments(["a.pdb"], "x") == ["search", "--out=x", "a.pdb"]
    with pytest.raises(ValueError):
        Tool(["search"])


def test_staged_files_are_removed_after_success_failure_and_error(
    tmp_path, monkeypatch
):
    monkeypatch.setenv("SPARK_LOCAL_DIRS", str(tmp_path))
    assert STUB_TOOL.call([b"END"])[:2] == (0, None)
    assert STUB_TOOL.call([b"END", b"\xff"]) == (1, None, None, "input1: no END line\n")
    with pytest.raises(FileNotFoundError):
        Tool(["/no/such/program", "{files}"]).call([b""])
    assert not list(tmp_path.iterdir())


def test_call_is_killed_on_timeout():
    start_time = time.monotonic()
    result = Tool(["sh", "-c", "sleep 60", "{files}"], timeout_seconds=0.2).call([b""])
    assert result.exit_code == -9
    assert time.monotonic() - start_time < 30


@pytest.mark.parametrize(
    "leftover, n_folders", [("touch left", 1), ("mkdir -p left/over", 3)]
)
def test_calls_in_task_reuse_working_dir_and_stay_isolated(
    spark, folders, leftover, n_folders
):
    tool = Tool(["sh", "-c", f"pwd; ls -A; {leftover}; exit 1", "{files}"], retries=1)
    files = input_files(spark, {name: make_structure(("ALA", 1)) for name in "ab"})
    run = run_tool(files, tool, folders.table(spark, "calls"), partitions=1)
    logs = [
        call.log_tail.splitlines() for call in run.calls.orderBy("call_id").collect()
    ]

    batch_listing = ["input0.pdb", "input1.pdb", "log"]
    retry_listing = ["input0.pdb", "log"]
    assert [names for _, *names in logs] == [
        batch_listing,
        retry_listing,
        retry_listing,
    ]
    assert len({folder for folder, *_ in logs}) == n_folders
    assert not any(Path(folder).exists() for folder, *_ in logs)


def test_call_is_killed_on_timeout_without_pidfd_support(monkeypatch):
    monkeypatch.delattr("os.pidfd_open", raising=False)
    assert STUB_TOOL.call([b"END"]).exit_code == 0
    assert (
        Tool(["sh", "-c", "sleep 60", "{files}"], timeout_seconds=0.2).call([b""])[0]
        == -9
    )


def test_call_log_file_count_is_bounded_with_many_tasks(spark, folders):
    files = input_files(spark, {f"p{n}": make_structure(("ALA", n)) for n in range(72)})
    run = run_tool(files, STUB_TOOL, folders.table(spark, "calls"), partitions=40)

    assert len(run.calls.inputFiles()) <= spark.sparkContext.defaultParallelism
    assert collect_sorted_rows(run.outcomes(), "protein_id") == sorted(
        (f"p{n}",) for n in range(72)
    )
    assert run.calls.count() == run.calls.select("call_id").distinct().count() > 25


def test_bad_file_does_not_fail_other_files_in_batch(spark, folders, tmp_path):
    tool, get_logged_calls = make_logging_tool(tmp_path)
    contents = {f"sub{n}/same": make_structure(("ALA", n)) for n in range(7)}
    files = input_files(
        spark, {**contents, "bad": make_structure(("BAD", 1), whole=False)}
    )
    run = run_tool(files, tool, folders.table(spark, "calls"), partitions=1)

    assert collect_sorted_rows(run.outcomes(), "status", "n_calls") == [
        ("failed", 4),
        *[("ok", 2)] * 7,
    ]
    assert collect_sorted_rows(run.failures(), "protein_id", "exit_code") == [
        ("bad", 1)
    ]
    assert collect_sorted_rows(run.hits(), "query", "dom_plddt") == [
        (f"sub{n}/same_merizo_1", n) for n in range(7)
    ]
    assert get_logged_calls() == [8, *[1] * 10]


def test_successful_retry_discards_output_of_failed_attempts(spark, folders, tmp_path):
    exit_codes_file = Path(tmp_path, "exit_codes")
    exit_codes_file.write_text("1 0 1 0")
    command = [
        sys.executable,
        "-c",
        SCRIPTED_PROGRAM,
        "{library}",
        "{prefix}",
        "{files}",
    ]
    tool = Tool(command, library=str(exit_codes_file), retries=2)
    files = input_files(spark, {"file1": "content1", "file2": "content2"})
    run = run_tool(files, tool, folders.table(spark, "calls"), partitions=1)

    assert collect_sorted_rows(run.outcomes(), "status", "n_calls") == [
        ("ok", 2),
        ("ok", 3),
    ]
    assert collect_sorted_rows(run.segment_lines, "cells") == [
        (["file1", "0"],),
        (["file2", "0"],),
    ]
    assert run.hits().isEmpty()
    assert exit_codes_file.read_text() == ""


def test_crashed_task_is_retried_and_counted_once(spark, folders, tmp_path):
    # On its third call the tool kills its parent Python worker.
    script = 'echo >> "$0"; if [ "$(wc -l < "$0")" -eq 3 ]; then kill -9 $PPID; fi; exec "$@"'
    command = ["sh", "-c", script, str(tmp_path / "calls.log"), *STUB_TOOL.command]
    files = input_files(spark, {f"p{n}": make_structure(("ALA", n)) for n in range(4)})
    tool = replace(STUB_TOOL, command=command, batch_size=1)
    run = run_tool(files, tool, folders.table(spark, "calls"), partitions=1)

    assert (tmp_path / "calls.log").read_text() == "\n" * (3 + 4)
    assert collect_sorted_rows(run.outcomes(), "status", "n_calls") == [("ok", 1)] * 4
    assert collect_sorted_rows(run.hits(), "dom_plddt") == [(0,), (1,), (2,), (3,)]


def test_missing_executable_fails_job_without_logging_file_failures(spark, folders):
    tool = Tool(["/no/such/program", "{files}"])
    call_log = folders.table(spark, "calls")
    with pytest.raises(PythonException, match="/no/such/program"):
        run_tool(input_files(spark, {"p": "END"}), tool, call_log)
    assert not call_log.version


@pytest.mark.parametrize(
    ("n_files", "partitions", "expected"),
    [
        *((0, 300, 1), (3, 300, 3), (100, 12, 12), (4400, 300, 300)),
        *((90, None, 4), (10**6, None, 10**4)),
    ],
)
def test_task_count_uses_requested_partitions_or_file_count(
    spark, n_files, partitions, expected
):
    files = spark.range(n_files).selectExpr(
        "'a' organism", "id protein_id", "string(id) path"
    )
    assigned_df, n_tasks = assign_files_to_tasks(files, partitions)
    assert n_tasks == expected
    files_per_task = dict(assigned_df.groupBy("task").count().collect())
    assert set(files_per_task) <= set(range(n_tasks))
    assert all(count <= 2 * n_files / n_tasks + 5 for count in files_per_task.values())


def test_partition_count_is_configurable_per_dataset(spark):
    files = spark.range(3000).selectExpr(
        "string(id % 3) organism",
        "id protein_id",
        "string(id) path",
        "int(id % 3 * 7) n_partitions",
    )
    assigned_df, n_tasks = assign_files_to_tasks(files)
    task_counts = assigned_df.groupBy("organism").agg(count_distinct("task"))
    assert (collect_sorted_rows(task_counts), n_tasks) == (
        [("0", 10), ("1", 7), ("2", 14)],
        31,
    )


def make_fixed_output_tool(lines: str) -> Tool:
    """Build a tool that writes ``lines`` as search output, replacing ``%s`` with its only input path."""
    script = 'printf "query\\tmetadata\\n$0" | sed "s|PATH|$2|" > "$1_search.tsv"'
    return Tool(
        ["sh", "-c", script, lines.replace("%s", "PATH"), "{prefix}", "{files}"]
    )


def test_every_output_line_is_parsed_or_quarantined_including_full_paths(
    spark, folders
):
    valid_metadata = '{"cath": "1.10"}'
    tool = make_fixed_output_tool(
        f"%s_merizo_1\t{valid_metadata}\nragged\ninput7_merizo_1\t{valid_metadata}\ninput0_merizo_2\t{{}}\n\t{valid_metadata}\n"
    )
    run = run_tool(
        input_files(spark, {'sub/a\t"b': ""}), tool, folders.table(spark, "calls")
    )
    assert collect_sorted_rows(run.hits(), "query", "cath_id") == [
        ('sub/a\t"b_merizo_1', "1.10")
    ]
    assert collect_sorted_rows(run.quarantined(), "line_no", "reject_reason") == [
        (2, "ragged"),
        (3, "unknown_input"),
        (4, "no_cath"),
        (5, "unknown_input"),
    ]


def test_output_matching_no_input_fails_job(spark, folders):
    call_log = folders.table(spark, "calls")
    with pytest.raises(PythonException, match="names none of its inputs"):
        run_tool(
            input_files(spark, {"p": ""}),
            make_fixed_output_tool("other_merizo_1\t{}\n"),
            call_log,
        )


def test_stored_call_log_can_be_analysed_and_published(
    spark, awkward_tables, folders, tmp_path
):
    totals = log_tool_run(spark, awkward_tables, str(tmp_path))
    expected = run_sql(
        awkward_tables,
        f"""SELECT organism, count(DISTINCT path) AS n_files,
                   count(*) FILTER (NOT is_whole) AS n_failed, count(hit_no) AS n_hits
            FROM {STRUCTURE_FILES} LEFT JOIN ({RUN_TOOL_BATCHES}) USING (path, organism) GROUP BY ALL""",
    )
    assert_same_rows(totals.select(expected.column_names), expected)
    assert totals.filter("n_calls != n_batches + n_retried + 2 * n_failed").isEmpty()

    call_log = folders.table(spark, "tool_calls").read()
    data_dir = write_tables(tmp_path / "data", prior_stats=[])
    assert call_log.select("call_id").distinct().count() == call_log.count()
    call_log.write.parquet(f"{data_dir}/tool_calls.parquet")
    n_files, n_failed = (sum(column.to_pylist()) for column in expected.columns[1:3])
    assert list(read_tree(tmp_path / "metrics").values()) == [
        f"merizo_search_failed {n_failed}\n"
    ]
    assert calls.failure_counts(spark, data_dir).first().n_failed == n_failed
    status_counts = calls.file_outcomes(spark, data_dir).groupBy("status").count()
    assert collect_sorted_rows(status_counts) == [
        ("failed", n_failed),
        ("ok", n_files - n_failed),
    ]
    completed_total = calls.worker_throughput(spark, data_dir).agg(
        F.sum("n_files_done")
    )
    assert completed_total.first()[0] == n_files - n_failed
    # Publishing from a log matches on domain name, which is ambiguous if an id contains the separator.
    unambiguous_hits_sql = f"SELECT * FROM ({RUN_TOOL_BATCHES}) WHERE NOT contains(path, '{DOMAIN_SEPARATOR}')"
    n_hits = run_sql(awkward_tables, unambiguous_hits_sql).num_rows
    assert (
        calls.publish_tool_results(spark, data_dir).agg(F.sum("n_hits")).first()[0]
        == n_hits
    )


@pytest.mark.parametrize("batch_size", [8, 3])
def test_file_outcomes_are_consistent_with_batch_membership(
    spark, awkward_tables, batch_size
):
    files = run_sql(
        awkward_tables, f"SELECT path, is_whole FROM {STRUCTURE_FILES}"
    ).to_pydict()
    is_complete = dict(zip(*files.values()))
    batches = defaultdict(list)
    tool = Tool.stand_in(batch_size=batch_size)
    outcomes = isolate_tool_failures(spark, awkward_tables, tool=tool).collect()
    assert sorted(row.path for row in outcomes) == sorted(is_complete)
    for row in outcomes:
        batches[row.batch_key].append(is_complete[row.path])
    assert max(map(len, batches.values())) == batch_size
    for row in outcomes:
        success_outcome = ("ok", 1 if all(batches[row.batch_key]) else 2)
        assert (row.status, row.n_calls) == (
            success_outcome if is_complete[row.path] else ("failed", 4)
        )
