"""Jobs that process the search tool's call log."""

from pyspark.sql import DataFrame, SparkSession

from foldcensus.operators import calls
from foldcensus.operators.artifacts import build_tsv_files
from foldcensus.plans import hit_tables
from foldcensus.plans.folders import Folders
from foldcensus.plans.publish import publish_calls
from foldcensus.runtime import checkpoint, repartition_if_needed
from foldcensus.sinks.objects import write_objects
from foldcensus.sinks.reports import write_worker_metrics
from foldcensus.sinks.statistics import initialize_statistics
from foldcensus.sources.tables import read_table
from foldcensus.sources.tsv import SEARCH_COLUMNS, SEGMENT_COLUMNS


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tool_calls")


def _read_calls_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the call log, repartitioning even a small table since each row has many output lines."""
    return repartition_if_needed(_read_calls(spark, data_dir))


def parse_search_output(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse the search output of successful calls into typed hit rows.

    Columns are resolved by header name because their order varies between tool versions. Unknown
    columns are saved as strings, and lines that do not match their header are quarantined.
    """
    lines = calls.extract_output_lines(
        _read_calls_for_parsing(spark, data_dir), "search"
    )
    hits = hit_tables.store_parsed_lines(lines, "search", Folders.of_run(spark, out))
    return hits.select("call_id", "line_no", "organism", *SEARCH_COLUMNS)


def parse_segment_output(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse the segmentation output of successful calls into typed rows.

    Works like :func:`parse_search_output`. Ids such as ``007`` or ``NA`` are preserved as strings.
    """
    lines = calls.extract_output_lines(_read_calls(spark, data_dir), "segment")
    segments = hit_tables.store_parsed_lines(
        lines, "segment", Folders.of_run(spark, out)
    )
    return segments.select("call_id", "line_no", "organism", *SEGMENT_COLUMNS)


def split_protein_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Split each batch's search and segment output into per-protein files and publish them.

    Researchers fetch results by protein id, not by batch. Only each protein's latest successful
    call is used. Returns each file's name and content.
    """
    call_log = _read_calls_for_parsing(spark, data_dir)
    searched_proteins = calls.get_searched_proteins(_read_calls(spark, data_dir))
    search_files, segment_files = (
        build_tsv_files(
            calls.get_latest_output_lines(call_log, searched_proteins, kind), kind
        )
        for kind in ("search", "segment")
    )
    files = checkpoint(search_files.union(segment_files))
    write_objects(repartition_if_needed(files), Folders.of_run(spark, out).outputs)
    return files


def publish_tool_results(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish a run's results from its call log without rerunning the tool.

    Writes the same files as a full annotation, and returns one row of totals per dataset.
    """
    folders = Folders.of_run(spark, out)
    initialize_statistics(read_table(spark, data_dir, "prior_stats"), folders.summaries)
    return publish_calls(_read_calls_for_parsing(spark, data_dir), folders)


def merge_rerun_hits(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the results of a partial rerun into the stored hit table.

    All existing hits of a rerun protein are deleted, even if it has no new hits.
    Returns the full table; only new rows have a ``call_id``.
    """
    hits = read_table(spark, data_dir, "search_hits")
    table = hit_tables.get_or_create_hit_table(hits, Folders.of_run(spark, out))
    merged = hit_tables.merge_rerun(table, _read_calls(spark, data_dir))
    return merged.select(
        "organism", "query", "target_id", "dom_plddt", "metadata", "call_id"
    )


def refresh_family_summary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rewrite the family summaries after a partial rerun.

    Returns each family's old and new counts and the number of hits removed and added, so that the
    effect of the rerun can be audited.
    """
    hits = read_table(spark, data_dir, "search_hits")
    return hit_tables.refresh_summaries(
        hits, _read_calls(spark, data_dir), Folders.of_run(spark, out)
    )


def file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the call log by file: ``ok``, ``failed`` after all retries, or ``unfinished``.

    Unfinished files can be resubmitted, while failed files should be investigated first.
    """
    return calls.outcomes_by_file(_read_calls(spark, data_dir))


def failure_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish one metric file per worker with the number of files that failed after all retries.

    Also returns total and failed batch counts. An outlier worker is the likely cause of failures.
    """
    counts = checkpoint(calls.failures_by_worker(_read_calls(spark, data_dir)))
    write_worker_metrics(counts, Folders.of_run(spark, out).metrics)
    return counts


def worker_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute files completed and seconds spent on failed calls, per worker and hour.

    Low throughput or high wasted time indicates a slow or unhealthy worker.
    """
    return calls.hourly_throughput(_read_calls(spark, data_dir))


def retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute files completed and tool time spent for each attempt number.

    If later attempts recover very few files, consider lowering the retry limit.
    """
    return calls.success_stats_by_attempt(_read_calls(spark, data_dir))
