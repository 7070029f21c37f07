"""Registry of streaming jobs, each bound to its source table in the data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from foldcensus.plans.folders import Folders
from foldcensus.sources.tables import read_table
from foldcensus.streaming import files, metrics, results
from foldcensus.streaming.job import StreamJob
from foldcensus.streaming.sources import stream_table
from foldcensus.tool.command import Tool
from foldcensus.vectors.exact import Library


def _make_job_builder(
    table_name: str, build_job: Callable[[DataFrame, Folders], StreamJob]
) -> Callable[..., StreamJob]:
    return lambda spark, data_dir, folders: build_job(
        stream_table(spark, data_dir, table_name), folders
    )


def _build_annotation_job(
    spark: SparkSession, data_dir: str, folders: Folders, tool: Tool
) -> StreamJob:
    return files.annotation_job(
        stream_table(spark, data_dir, "structure_files"), folders, tool
    )


def _build_progress_job(
    spark: SparkSession, data_dir: str, folders: Folders
) -> StreamJob:
    configs = read_table(spark, data_dir, "dataset_configs")
    return files.progress_job(
        stream_table(spark, data_dir, "bucket_objects"), configs, folders
    )


def _build_library_search_job(
    spark: SparkSession, data_dir: str, folders: Folders
) -> StreamJob:
    domains = stream_table(spark, data_dir, "domain_vectors")
    library = Library(read_table(spark, data_dir, "domain_library"))
    return results.library_search_job(domains, library, folders)


STREAM_JOBS: dict[str, Callable[..., StreamJob]] = {
    "annotation": _build_annotation_job,
    "progress": _build_progress_job,
    "library_search": _build_library_search_job,
    "protein_results": _make_job_builder("tool_calls", results.protein_results_job),
    "family_summary": _make_job_builder("search_hits", results.family_summary_job),
    "dataset_stats": _make_job_builder("search_hits", results.dataset_stats_job),
    "counter_rates": _make_job_builder("metric_samples", metrics.counter_rates_job),
    "failure_rate": _make_job_builder("metric_samples", metrics.failure_rate_job),
    "memory_usage": _make_job_builder("metric_samples", metrics.memory_usage_job),
    "scrape_gaps": _make_job_builder("metric_samples", metrics.scrape_gaps_job),
}
