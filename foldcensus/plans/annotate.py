"""Annotate datasets by running the tool on their structure files and publishing the results.

``files`` has the columns ``organism, protein_id, path``, plus ``content`` when read from a table.
"""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    count_if,
    explode,
    when,
)

from foldcensus.conventions import OUTPUT_SUFFIXES, PROTEIN_KEY
from foldcensus.filesystem import DATASET_PLACEHOLDER, list_entries
from foldcensus.operators.inventory import INPUT_KIND, has_kind, aggregate_presence
from foldcensus.operators.joins import semi_join_with_pushdown
from foldcensus.operators.proteins import protein_results
from foldcensus.operators.sampling import take_first_files
from foldcensus.plans.folders import Folders
from foldcensus.plans.publish import publish_protein_files, publish_summaries
from foldcensus.runtime import checkpoint, run_concurrently
from foldcensus.sinks.reports import write_run_metric
from foldcensus.tool.command import Tool
from foldcensus.tool.runner import FILE_KEY_COLUMNS, ToolRun, run_tool_in_chunks

CALL_LOG = "tool_calls"
TRIAL_PARTITIONS = 12

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AnnotationResult:
    """The result of an annotation run.

    Attributes:
        totals: per-dataset statistics and counts of files, failures, proteins with hits and
            families.
        files: per-file ``status``, ``n_hits`` and ``mean_plddt``.
        folders: the run's output locations.
    """

    totals: DataFrame
    files: DataFrame
    folders: Folders

    def empty_folders(self) -> list[str]:
        """Return the output and summary folders that are empty after the run."""
        outputs = self.folders.outputs.removesuffix(f"/{DATASET_PLACEHOLDER}")
        return [
            folder
            for folder in (outputs, self.folders.summaries)
            if not any(list_entries(folder))
        ]


def results_of(run: ToolRun) -> DataFrame:
    """Compute and checkpoint the protein result of every file that has hits."""
    return checkpoint(protein_results(run.hits(), "line_no", FILE_KEY_COLUMNS))


def publish_files_of(run: ToolRun, results: DataFrame, folders: Folders) -> None:
    """Write the per-protein output files for every successfully processed input."""
    publish_protein_files(
        run.search_lines, run.segment_lines, results, folders, FILE_KEY_COLUMNS
    )


def _summarize_per_file(run: ToolRun, results: DataFrame) -> DataFrame:
    joined = (
        run.outcomes()
        .join(results, list(FILE_KEY_COLUMNS), "left")
        .fillna({"n_hits": 0})
    )
    return joined.select(*FILE_KEY_COLUMNS, "status", "n_hits", "mean_plddt")


def record_failures(run: ToolRun, folders: Folders, append: bool = False) -> None:
    """Write ``failed_files`` and ``quarantined_lines``, and publish the failure metric."""
    spark = run.calls.sparkSession

    def write_and_count(table_name: str, df: DataFrame) -> int:
        table = folders.table(spark, table_name)
        (table.append if append else table.replace)(df)
        return table.read().count()

    n_failed, n_quarantined = run_concurrently(
        spark,
        lambda: write_and_count("failed_files", run.failures()),
        lambda: write_and_count("quarantined_lines", run.quarantined()),
    )
    write_run_metric(n_failed, folders.metrics)
    if n_quarantined:
        _log.warning(
            "%d lines of the tool's output are in quarantined_lines", n_quarantined
        )


def search_and_publish(
    files: DataFrame,
    folders: Folders,
    tool: Tool,
    partitions: int | None,
    publish: Callable[[ToolRun, DataFrame], None],
) -> tuple[ToolRun, DataFrame, Callable[[], None]]:
    """Search in chunks, calling ``publish`` on each chunk's calls and results before the next.

    Returns all calls, all protein results, and a callback that publishes the last chunk. All tool
    runs have finished by then, so the caller may run the callback concurrently with its own steps.
    """
    call_log = folders.table(files.sparkSession, CALL_LOG)
    start_version = call_log.version
    write_run_metric(0, folders.metrics)
    for chunk_index, (run, is_last) in enumerate(
        run_tool_in_chunks(files, tool, call_log, partitions)
    ):
        results = results_of(run)
        if not is_last:
            publish(run, results)
            record_failures(run, folders, append=chunk_index > 0)
    publish_last_chunk = partial(publish, run, results)
    if chunk_index > 0:
        run = ToolRun.since(call_log, start_version)
        results = results_of(run)
    return run, results, publish_last_chunk


def annotate(
    files: DataFrame,
    datasets: DataFrame,
    folders: Folders,
    tool: Tool,
    partitions: int | None = None,
    trial: bool = False,
) -> AnnotationResult:
    """Search ``files`` and publish per-protein files, summaries, statistics and the failure metric.

    Each dataset is split across ``partitions`` tasks, by default one per 100 files. Failed files
    and invalid lines do not fail the job; see :func:`record_failures`. Every output is fully
    overwritten, so rerunning after an interruption produces the same outputs.

    A ``trial`` processes only the first 100 files, writing to new folders under ``folders.tables``.
    """
    if trial:
        return _run_trial(files, folders, tool)
    publish = partial(publish_files_of, folders=folders)
    run, results, publish_last_chunk = search_and_publish(
        files, folders, tool, partitions, publish
    )
    file_counts = (
        run.outcomes()
        .unionByName(datasets.select("organism"), allowMissingColumns=True)
        .groupBy("organism")
        .agg(
            count("path").alias("n_files"),
            count_if(col("status") == "failed").alias("n_failed"),
        )
    )
    totals, *_ = run_concurrently(
        files.sparkSession,
        lambda: publish_summaries(results, file_counts, folders),
        lambda: record_failures(run, folders),
        publish_last_chunk,
    )
    return AnnotationResult(totals, _summarize_per_file(run, results), folders)


def _run_trial(files: DataFrame, folders: Folders, tool: Tool) -> AnnotationResult:
    trial_files = checkpoint(take_first_files(files))
    trial_folders = Folders.under(f"{folders.tables}/trial-{uuid.uuid4().hex[:12]}")
    annotation = annotate(
        trial_files, trial_files, trial_folders, tool, TRIAL_PARTITIONS
    )
    for folder in annotation.empty_folders():
        _log.error("the trial left nothing in %s", folder)
    return annotation


def _find_stale_outputs(file_results: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return the existing search files and reports of inputs that no longer have hits."""
    suffixes = (
        when(has_kind(kind), OUTPUT_SUFFIXES[kind]) for kind in ("search", "parsed")
    )
    return (
        file_results.filter("status = 'ok' AND n_hits = 0")
        .join(outputs, list(PROTEIN_KEY))
        .withColumn("suffix", explode(array_compact(array(*suffixes))))
        .select("organism", concat("protein_id", "suffix").alias("object_key"))
    )


def resume(
    files: DataFrame,
    objects: DataFrame,
    folders: Folders,
    tool: Tool,
    partitions: int | None = None,
    objects_are_current: bool = False,
) -> DataFrame:
    """Search and publish only the incomplete ``files``, which must include ``modified_at``.

    A file is complete if ``objects`` lists a segment file at least as new as the input, and both or
    neither of its other outputs. A stored listing can be stale, so unless ``objects_are_current``
    is set, a file is also complete if a previous resume published the same version of it.

    Failures are recorded as in :func:`annotate`. If a modified file no longer has hits, its old
    search file and report are recorded in the ``outdated_outputs`` table rather than deleted.

    Returns each file's ``status`` (``skipped``, ``ok`` or ``failed``) and, if ``ok``, ``n_hits``.
    """
    spark = files.sparkSession
    version_key = [*FILE_KEY_COLUMNS, "modified_at"]
    published_table = folders.table(spark, "published_files")
    file_versions = files.select(*version_key)
    outputs = aggregate_presence(
        objects.filter(col("kind") != INPUT_KIND)
    ).withColumnRenamed("id", "protein_id")
    is_complete = (col("segment_at") >= col("modified_at")) & (
        has_kind("search") == has_kind("parsed")
    )
    incomplete = file_versions.join(outputs, list(PROTEIN_KEY), "left").filter(
        ~is_complete.eqNullSafe(True)
    )
    pending = checkpoint(
        incomplete
        if objects_are_current
        else published_table.lacking(incomplete, version_key)
    )
    pending_versions = pending.select(*version_key)

    is_ok = col("status") == "ok"

    def publish(run: ToolRun, results: DataFrame) -> None:
        outdated_table = folders.table(spark, "outdated_outputs")
        stale_outputs = _find_stale_outputs(_summarize_per_file(run, results), pending)
        outdated_table.append(
            outdated_table.lacking(stale_outputs, stale_outputs.columns)
        )
        publish_files_of(run, results, folders)
        published_table.append(
            pending_versions.join(
                run.outcomes().filter(is_ok), list(FILE_KEY_COLUMNS), "left_semi"
            )
        )

    pending_files = semi_join_with_pushdown(files, pending_versions, "path")
    run, results, publish_last_chunk = search_and_publish(
        pending_files, folders, tool, partitions, publish
    )
    run_concurrently(spark, publish_last_chunk, lambda: record_failures(run, folders))
    return (
        file_versions.join(
            _summarize_per_file(run, results), list(FILE_KEY_COLUMNS), "left"
        )
        .fillna({"status": "skipped"})
        .select(*FILE_KEY_COLUMNS, "status", when(is_ok, col("n_hits")).alias("n_hits"))
    )
