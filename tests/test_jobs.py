"""Tests for the annotate, resume and validate jobs, through the Python API and the CLI."""

import json
import os

import pytest
from pyspark.sql.functions import udf

from foldcensus.cli import main
from foldcensus.conventions import OUTPUT_SUFFIXES
from foldcensus.operators.inputs import get_inputs_from_listing
from foldcensus.operators.inventory import classify_folder_outputs
from foldcensus.plans import annotate, end_to_end
from foldcensus.plans.folders import Folders
from foldcensus.plans.validate import has_failed, validate_folders
from foldcensus.queries.annotation import resume_annotation
from foldcensus.sources.files import list_files, create_datasets_df
from foldcensus.sources.tables import read_table
from foldcensus.tool import runner
from foldcensus.tool.command import STUB_TOOL, Tool
from tests.builders import (
    gz,
    input_files,
    make_logging_tool,
    read_tree,
    collect_sorted_rows,
    make_structure,
    tar,
    write_tree,
)

STRUCTURES = {
    "a": make_structure(("GLY", 100), ("ALA", 80)),
    "sub/a": make_structure(("ALA", 60)),
    "c_merizo_9": make_structure(("VAL", 70), ("VAL", 75), ("ALA", 80)),
    "no hits": make_structure(),
    "cut": make_structure(("ALA", 1), whole=False),
}


def read_published_files(root) -> dict[str, str]:
    return {
        f"{folder}/{name}": text
        for folder in ("outputs", "summaries", "metrics")
        for name, text in read_tree(root / folder).items()
    }


@pytest.fixture
def run_command(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("foldcensus.cli.session", lambda: spark)
    return lambda command: main([*command.split(), "--root", str(tmp_path)])


def test_output_is_independent_of_batching_partitioning_and_chunking(
    spark, tmp_path, monkeypatch
):
    files_df = input_files(spark, STRUCTURES)
    datasets_df = create_datasets_df(spark, ["a", "empty"])
    folders = Folders.under(f"{tmp_path}/one")
    totals_df = annotate.annotate(files_df, datasets_df, folders, STUB_TOOL, 1).totals
    assert collect_sorted_rows(totals_df) == [
        ("a", 5, 1, 3, 6, 3, 75.0, pytest.approx(12.247449)),
        ("empty", 0, 0, 0, 0, 0, None, None),
    ]
    outputs = read_published_files(tmp_path / "one")
    assert len(outputs) == 10 + 3 + 1
    assert outputs["outputs/a/sub/a.parsed"] == (
        "#sub/a Results. mean plddt: 60.0\ncath_id,count\nALA,1"
    )
    assert (
        outputs["outputs/a/no hits_segment.tsv"]
        == "filename\tnres\tndom\nno hits\t0\t0\n"
    )
    assert (
        outputs["summaries/a_cath_summary.csv"]
        == "cath_code,count\nALA,3\nGLY,1\nVAL,2"
    )
    assert outputs["summaries/plDDT_means.csv"].endswith(
        "\na,75.0,12.24744871391589\nempty,,\n"
    )
    assert outputs["metrics/annotation.prom"] == "merizo_search_failed 1\n"

    monkeypatch.setattr(runner, "tasks_per_wave", lambda spark: 1)
    batched_tool = Tool.stand_in(batch_size=2)
    annotate.annotate(
        files_df, datasets_df, Folders.under(f"{tmp_path}/two"), batched_tool, 2
    )
    assert read_published_files(tmp_path / "two") == outputs


def test_interrupted_run_keeps_completed_chunks(spark, folders, tmp_path, monkeypatch):
    write_tree(
        tmp_path / "inputs/a",
        {f"{n}.pdb": make_structure(("ALA", n)) for n in range(40)},
    )
    datasets_df = create_datasets_df(spark, ["a"])
    files_df = get_inputs_from_listing(list_files(datasets_df, folders.inputs))
    side_effects = iter([annotate.results_of])
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(runner, "tasks_per_wave", lambda spark: 2)
        patch.setattr(annotate, "results_of", lambda run: next(side_effects)(run))
        annotate.annotate(files_df, datasets_df, folders, STUB_TOOL)
    completed_inodes = {
        path: path.stat().st_ino for path in (tmp_path / "outputs/a").iterdir()
    }
    assert 0 < len(completed_inodes) < 3 * 40

    tool, get_logged_calls = make_logging_tool(tmp_path)
    annotate.resume(
        files_df,
        classify_folder_outputs(list_files(datasets_df, folders.outputs)),
        folders,
        tool,
    )
    assert sum(get_logged_calls()) == 40 - len(completed_inodes) // 3
    assert len(read_tree(tmp_path / "outputs")) == 3 * 40
    assert completed_inodes == {path: path.stat().st_ino for path in completed_inodes}


def test_input_is_read_once_regardless_of_chunk_count(spark, folders, monkeypatch):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda content: read_count.add(1) or content)
    files_df = input_files(spark, {str(n): make_structure() for n in range(40)})
    monkeypatch.setattr(runner, "tasks_per_wave", lambda spark: 1)
    call_log = folders.table(spark, "calls")
    chunks = runner.run_tool_in_chunks(
        files_df.withColumn("content", counting_udf("content")), STUB_TOOL, call_log, 20
    )
    assert [is_last for _, is_last in chunks] == [False] * 19 + [True]
    assert read_count.value == runner.ToolRun(call_log.read()).outcomes().count() == 40


def test_each_dataset_is_published_to_its_configured_location(run_command, tmp_path):
    write_tree(tmp_path / "store/in", {"sub/p.pdb": make_structure(("ALA", 50))})
    overrides = {
        "summary_bucket": "own",
        "summary_key": "x/counts.csv",
        "statistics_key": "x/means.csv",
    }
    settings = [
        {
            "organism": "a",
            "input_bucket": "in",
            "output_bucket": "out-a",
            "n_partitions": 2,
        },
        {"organism": "b", "input_bucket": "in", "output_bucket": "out-b", **overrides},
    ]
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    options = f"--store {tmp_path}/store --tool stand-in"
    assert run_command(f"run {tmp_path}/settings.json {options}") == 0
    stored_files = read_tree(tmp_path / "store")
    assert (
        stored_files["own/x/means.csv"] == "organism,mean plddt,plddt std\nb,50.0,0.0\n"
    )
    assert set(stored_files) == {
        *("in/sub/p.pdb", "own/x/counts.csv", "own/x/means.csv"),
        *("cath-summary/a_cath_summary.csv", "cath-summary/plDDT_means.csv"),
        *(
            f"out-{dataset}/sub/p{suffix}"
            for dataset in "ab"
            for suffix in OUTPUT_SUFFIXES.values()
        ),
    }


def test_resume_records_failures_and_outdated_outputs(
    spark, run_command, folders, tmp_path
):
    write_tree(
        tmp_path / "outputs/coli", {"changed.parsed": "", "changed_search.tsv": ""}
    )
    write_tree(
        tmp_path / "inputs/coli", {"changed.pdb": make_structure(), "cut.pdb": ""}
    )
    for _ in range(2):
        assert run_command("annotate --tool stand-in --resume") == 0
    assert read_tree(tmp_path / "metrics") == {
        "annotation.prom": "merizo_search_failed 1\n"
    }
    assert collect_sorted_rows(
        folders.table(spark, "failed_files").read(), "protein_id"
    ) == [("cut",)]
    assert collect_sorted_rows(folders.table(spark, "outdated_outputs").read()) == [
        ("coli", "changed.parsed"),
        ("coli", "changed_search.tsv"),
    ]


def test_process_handles_long_ids_and_path_collisions(
    spark, run_command, folders, tmp_path
):
    ids = ["y" * 245, "é" * 300, "p", "p.pdb/q", "p.parsed/q"]
    (tmp_path / "downloads").mkdir()
    members = [(f"{name}.pdb.gz", gz(make_structure(("ALA", 50)))) for name in ids]
    (tmp_path / "downloads/all.tar").write_bytes(tar(members))
    assert (
        run_command(f"process coli --archives {tmp_path}/downloads --tool stand-in")
        == 0
    )
    verdicts_df = folders.table(spark, "verdicts").read()
    assert collect_sorted_rows(verdicts_df, "n_inputs", "verdict") == [(5, "complete")]
    inputs_df = list_files(create_datasets_df(spark, ["coli"]), folders.inputs)
    assert {row.key for row in inputs_df.collect()} == {f"{name}.pdb" for name in ids}


def test_second_resume_retries_only_failed_files(spark, awkward_tables, tmp_path):
    first_statuses, second_statuses = (
        dict(
            collect_sorted_rows(
                resume_annotation(spark, awkward_tables, str(tmp_path)),
                "path",
                "status",
            )
        )
        for _ in range(2)
    )
    assert set(first_statuses.values()) == {"ok", "failed", "skipped"}
    assert second_statuses == {
        path: status.replace("ok", "skipped") for path, status in first_statuses.items()
    }


def test_validation_produces_each_verdict_and_its_reports(spark, folders, tmp_path):
    suffixes_by_verdict = {
        "complete": ["_segment.tsv", "_search.tsv", ".parsed"],
        "missing_segments": [],
        "inconsistent": ["_segment.tsv", "_search.tsv"],
        "needs_recheck": ["_segment.tsv"],
    }
    for name, suffixes in suffixes_by_verdict.items():
        text = make_structure(("ALA", 1)) if suffixes else ""
        write_tree(tmp_path / "inputs" / name, {"b,1.pdb": text, "notes.txt": ""})
        write_tree(
            tmp_path / "outputs" / name, {f"b,1{suffix}": "" for suffix in suffixes}
        )
    write_tree(
        tmp_path,
        {"reports/complete_missing_search/ids.csv": "id\nfrom an earlier run\n"},
    )
    outputs = read_tree(tmp_path / "outputs")

    validation = validate_folders(
        create_datasets_df(spark, suffixes_by_verdict), folders, STUB_TOOL
    )
    verdicts_df = validation.verdicts
    assert collect_sorted_rows(verdicts_df, "organism", "verdict") == [
        (name, name) for name in sorted(suffixes_by_verdict)
    ]
    failed_datasets = [
        name
        for name in suffixes_by_verdict
        if has_failed(verdicts_df.filter(f"organism = '{name}'"))
    ]
    assert failed_datasets == ["missing_segments", "inconsistent"]
    assert collect_sorted_rows(validation.rechecks, "organism", "n_hits", "ok") == [
        ("needs_recheck", 1, False)
    ]
    assert read_tree(tmp_path / "reports") == {
        f"{name}_missing_{kind}/ids.csv": (
            "id\n" if kind in "".join(suffixes) else 'id\n"b,1"\n'
        )
        for name, suffixes in suffixes_by_verdict.items()
        for kind in ("segment", "search", "parsed")
    }
    assert read_tree(tmp_path / "outputs") == outputs


def test_restart_resumes_after_last_completed_stage(
    spark, awkward_tables, folders, tmp_path, monkeypatch
):
    archives_df = read_table(spark, awkward_tables, "source_archives")
    tool, get_logged_calls = make_logging_tool(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(end_to_end, "validate_folders", None)
        end_to_end.process_archives(archives_df, folders, tool)
    result_df = end_to_end.process_archives(archives_df, folders, tool)
    assert collect_sorted_rows(result_df, "organism", "verdict") == [
        ("", "complete"),
        ("alpha", "complete"),
    ]
    assert get_logged_calls() == [1]


def test_cli_loads_annotates_and_validates_tar_files(run_command, tmp_path):
    members = [(f"{name}.pdb.gz", gz(text)) for name, text in STRUCTURES.items()]
    (tmp_path / "downloads").mkdir()
    (tmp_path / "downloads/all.tar").write_bytes(tar(members))
    options = f"--tool stand-in --outputs {tmp_path}/bucket"
    assert run_command(f"load coli --archives {tmp_path}/downloads") == 0
    assert run_command(f"annotate coli {options} --batch-size 2 --partitions 2") == 0
    assert run_command(f"validate coli {options}") == 1
    assert (
        tmp_path / "reports/coli_missing_segment/ids.csv"
    ).read_text() == "id\ncut\n"

    write_tree(tmp_path, {"inputs/coli/cut.pdb": make_structure(("NEW", 75))})
    assert run_command(f"annotate coli {options} --resume") == 0
    assert run_command(f"validate coli {options}") == 0
    summary = (tmp_path / "summaries/coli_cath_summary.csv").read_text()
    assert summary == "cath_code,count\nALA,3\nGLY,1\nNEW,1\nVAL,2"


def test_resume_excludes_stale_and_orphaned_reports_from_summary(run_command, tmp_path):
    old_report = "#x Results. mean plddt: 1.0\ncath_id,count\nOLD,1"
    write_tree(
        tmp_path / "outputs/coli",
        {"changed.parsed": old_report, "gone.parsed": old_report},
    )
    os.utime(tmp_path / "outputs/coli/changed.parsed", (0, 0))
    inputs = {"changed.pdb": make_structure(), "new.pdb": make_structure(("NEW", 50))}
    write_tree(tmp_path / "inputs/coli", inputs)
    assert run_command("annotate --tool stand-in --resume") == 0
    assert (
        tmp_path / "summaries/coli_cath_summary.csv"
    ).read_text() == "cath_code,count\nNEW,1"


def test_resume_restores_missing_output(run_command, tmp_path):
    write_tree(tmp_path / "inputs/coli", {"p.pdb": make_structure(("ALA", 50))})
    report_path = tmp_path / "outputs/coli/p.parsed"
    for _ in range(2):
        report_path.unlink(missing_ok=True)
        assert run_command("annotate --tool stand-in --resume") == 0
        assert report_path.exists()


def test_trial_run_processes_100_files_in_isolated_directory(run_command, tmp_path):
    write_tree(
        tmp_path / "inputs/coli", {f"{n:03}.pdb": make_structure() for n in range(105)}
    )
    assert run_command("annotate --tool stand-in --trial") == 0
    assert sorted(os.listdir(tmp_path)) == ["inputs", "tables"]
    [output_dir] = tmp_path.glob("tables/trial-*/outputs/coli")
    assert sorted(os.listdir(output_dir)) == [f"{n:03}_segment.tsv" for n in range(100)]
    assert run_command("annotate --tool false --retries 1 --trial") == 1


def test_cli_processes_single_dataset_from_tables(
    run_command, awkward_tables, tmp_path
):
    options = f"alpha --data {awkward_tables} --tool stand-in"
    assert run_command(f"process {options}") == 0
    assert run_command(f"annotate {options}") == 0
    assert run_command(f"validate {options}") == 1
    assert os.listdir(tmp_path / "outputs") == ["alpha"]
    assert len(read_tree(tmp_path / "reports")) == 3


def test_cli_runs_query_and_saves_result(spark, run_command, sample_tables, tmp_path):
    assert (
        run_command(
            f"query family_summary --data {sample_tables} --save {tmp_path}/rows"
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/rows").columns == [
        "organism",
        "cath_code",
        "count",
    ]
    assert read_tree(tmp_path / "summaries")


def test_cli_parses_tsv_files(spark, run_command, folders, tmp_path):
    write_tree(tmp_path, {"raw/1_search.tsv": "rmsd\tquery\n1.5\ta_merizo_1\n"})
    assert run_command(f"parse {tmp_path}/raw") == 0
    hits_df = folders.table(spark, "parsed_hits").read()
    assert collect_sorted_rows(hits_df, "query", "other_columns") == [
        ("a_merizo_1", {"rmsd": "1.5"})
    ]


@pytest.mark.parametrize(
    "text",
    [
        "annotate a b --tool stand-in --outputs /shared",
        "annotate mistyped --tool stand-in",
        "query annotate_dataset --data x",
    ],
)
def test_cli_rejects_unsafe_commands(run_command, text):
    with pytest.raises(SystemExit):
        run_command(text)
