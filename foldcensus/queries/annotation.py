"""Jobs that load structures and run the search tool on them.

By default, ``tool`` is the stub program from
:meth:`foldcensus.tool.command.Tool.stand_in`. ``partitions`` sets the number of partitions per
dataset; if it is omitted, the jobs run one task per 100 files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from foldcensus.operators.calls import call_stats_by_dataset, failures_by_worker
from foldcensus.operators.inputs import (
    get_bucket_inputs,
    get_configured_inputs,
    filter_inputs_by_bucket,
    disambiguate_protein_ids,
)
from foldcensus.operators.inventory import classify_bucket_objects
from foldcensus.plans.annotate import CALL_LOG, annotate, resume
from foldcensus.plans.configured import run_datasets
from foldcensus.plans.end_to_end import process_archives
from foldcensus.plans.folders import Folders
from foldcensus.plans.load import load_archives
from foldcensus.runtime import run_concurrently
from foldcensus.sinks.reports import write_worker_metrics
from foldcensus.sinks.statistics import initialize_statistics
from foldcensus.sources.archives import MEMBER_KEY, read_members
from foldcensus.sources.tables import read_table
from foldcensus.sources.tsv import SEGMENT_COLUMNS, parse_rows_with_extra_columns
from foldcensus.tool.command import STUB_TOOL, Tool
from foldcensus.tool.runner import ToolRun, run_tool


def load_dataset_archives(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Extract gzipped structures from downloaded tar archives for annotation.

    Returns one row per stored file, with its size, checksum and source archive. Duplicate names
    resolve to the newest archive. Corrupt downloads are recorded and skipped.
    """
    archives = read_table(spark, data_dir, "source_archives")
    objects = load_archives(archives, Folders.of_run(spark, out))
    return objects.select(
        "organism", "object_key", "archive_id", "n_bytes", "content_md5"
    )


def archive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrupt archives and archive members without loading them.

    Each row includes a reject reason, to help identify which archives to download again.
    """
    members = read_members(read_table(spark, data_dir, "source_archives"))
    rejects = members.filter(col("reject_reason").isNotNull())
    return rejects.select(*MEMBER_KEY, "member_name", "reject_reason")


def annotate_dataset(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tool: Tool = STUB_TOOL,
    partitions: int | None = None,
) -> DataFrame:
    """Run the main job: search all configured datasets and publish the results.

    Writes per-protein files, per-dataset family summaries, the shared statistics and the failure
    metric. Returns one row of totals per configured dataset, including datasets with no files.
    """
    folders = Folders.of_run(spark, out)
    configs = read_table(spark, data_dir, "dataset_configs")
    initialize_statistics(read_table(spark, data_dir, "prior_stats"), folders.summaries)
    files = get_configured_inputs(
        read_table(spark, data_dir, "structure_files"), configs
    )
    return annotate(files, configs, folders, tool, partitions).totals


def annotate_dataset_trial(
    spark: SparkSession, data_dir: str, out: str | None = None, tool: Tool = STUB_TOOL
) -> DataFrame:
    """Smoke-test the main job on the first 100 files in path order.

    Detects a misconfigured tool or library in minutes without modifying production output. Returns
    each file's status, hit count and mean confidence.
    """
    files = get_bucket_inputs(read_table(spark, data_dir, "structure_files"))
    annotation = annotate(files, files, Folders.of_run(spark, out), tool, trial=True)
    return annotation.files.select("path", "organism", "status", "n_hits", "mean_plddt")


def resume_annotation(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tool: Tool = STUB_TOOL,
    partitions: int | None = None,
) -> DataFrame:
    """Resume an interrupted run, skipping inputs whose outputs are already published.

    Returns every input with status ``skipped``, ``ok`` (with its hit count) or ``failed``.
    """
    configs = read_table(spark, data_dir, "dataset_configs")
    files = get_configured_inputs(
        read_table(spark, data_dir, "structure_files"), configs
    )
    objects = classify_bucket_objects(
        read_table(spark, data_dir, "bucket_objects"), configs
    )
    folders = Folders.of_run(spark, out)
    statuses = resume(
        files.filter("in_input_bucket"), objects, folders, tool, partitions
    )
    return statuses.select("path", "organism", "status", "n_hits")


def load_annotate_validate(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tool: Tool = STUB_TOOL,
    partitions: int | None = None,
) -> DataFrame:
    """Extract, annotate and validate new datasets end to end.

    Returns one row per dataset, with its totals and a validation verdict based on the files
    actually written.
    """
    archives = read_table(spark, data_dir, "source_archives")
    return process_archives(archives, Folders.of_run(spark, out), tool, partitions)


def run_configured_datasets(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tool: Tool = STUB_TOOL,
    store: str | None = None,
) -> DataFrame:
    """Search and publish each dataset using its configured buckets and partition count.

    The buckets are located under ``store``, which defaults to a folder under ``out``. Returns every
    object in the store after the run, with its kind and record count.
    """
    folders = Folders.of_run(spark, out)
    configs = read_table(spark, data_dir, "dataset_configs")
    files = filter_inputs_by_bucket(
        read_table(spark, data_dir, "structure_files"), configs
    )
    return run_datasets(
        files, configs, store or f"{folders.tables}/buckets", folders, tool
    )


def _run_on_all_files(
    spark: SparkSession,
    data_dir: str,
    folders: Folders,
    tool: Tool,
    partitions: int | None,
) -> ToolRun:
    files = get_bucket_inputs(read_table(spark, data_dir, "structure_files"))
    return run_tool(files, tool, folders.table(spark, CALL_LOG), partitions)


def log_tool_run(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tool: Tool = STUB_TOOL,
    partitions: int | None = None,
) -> DataFrame:
    """Search all structures, writing only the call log and per-worker failure metrics.

    The stored ``tool_calls`` table can be analysed or published like any other call log. Returns
    per-dataset counts of files, hits, batches, calls and failures, computed from that table.
    """
    folders = Folders.of_run(spark, out)
    files = disambiguate_protein_ids(
        get_bucket_inputs(read_table(spark, data_dir, "structure_files"))
    )
    run = run_tool(files, tool, folders.table(spark, CALL_LOG), partitions)
    write_worker_metrics(failures_by_worker(run.calls), folders.metrics)
    hit_counts = run.hits().groupBy("organism").count()
    return (
        call_stats_by_dataset(run.calls)
        .join(hit_counts, "organism", "left")
        .select(
            *("organism", "n_files", "n_failed", zeroifnull("count").alias("n_hits")),
            *("n_batches", "n_failed_batches", "n_retried", "n_calls"),
        )
    )


def run_tool_batches(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tool: Tool = STUB_TOOL,
    partitions: int | None = None,
) -> DataFrame:
    """Search all structures and save the tool's output as tables, without publishing files.

    Returns one row per hit. Use it to test a tool, or to analyse hits without per-protein reports.
    """
    folders = Folders.of_run(spark, out)
    run = _run_on_all_files(spark, data_dir, folders, tool, partitions)
    segments = parse_rows_with_extra_columns(run.segment_lines, SEGMENT_COLUMNS)
    hits, *_ = run_concurrently(
        spark,
        lambda: folders.table(spark, "tool_hits").replace(run.hits()),
        lambda: folders.table(spark, "tool_segments").replace(segments),
        lambda: folders.table(spark, "quarantined_lines").replace(run.quarantined()),
    )
    hit_no = col("domain_no").alias("hit_no")
    family = col("cath_id").alias("family")
    return hits.select("path", hit_no, "organism", family, "dom_plddt")


def isolate_tool_failures(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tool: Tool = STUB_TOOL,
    partitions: int | None = None,
) -> DataFrame:
    """Search all structures and report whether the tool succeeded on each file.

    Each row has the file's batch key and the number of calls that included it. Files that still
    fail in isolation are also saved, with their exit code and the tail of the tool's log.
    """
    folders = Folders.of_run(spark, out)
    run = _run_on_all_files(spark, data_dir, folders, tool, partitions)
    folders.table(spark, "failed_files").replace(run.failures())
    return run.outcomes().select("path", "organism", "status", "batch_key", "n_calls")
