"""Streaming queries that run until all available data in the source tables is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldcensus.conventions import FAILURE_METRIC, MEMORY_GAUGES
from foldcensus.operators.rates import is_counter
from foldcensus.plans.folders import Folders
from foldcensus.sources.tables import read_table
from foldcensus.streaming import files, metrics, results
from foldcensus.streaming.sources import replay_samples, stream_table
from foldcensus.tool.command import STUB_TOOL, Tool
from foldcensus.vectors.exact import Library


def stream_annotate_files(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tool: Tool = STUB_TOOL,
    partitions: int | None = None,
) -> DataFrame:
    """Search structures and publish the results as files arrive, instead of in one batch run.

    Returns the cumulative hit and file counts per dataset and family.
    """
    file_stream = stream_table(spark, data_dir, "structure_files")
    return files.annotation_job(
        file_stream, Folders.of_run(spark, out), tool, partitions
    ).catch_up()


def stream_output_completeness(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Track run progress from new bucket objects, counting inputs by which outputs exist so far.

    Returns one row per dataset with counts of reported, segment-only, partial and waiting inputs.
    """
    object_stream = stream_table(spark, data_dir, "bucket_objects")
    configs = read_table(spark, data_dir, "dataset_configs")
    return files.progress_job(
        object_stream, configs, Folders.of_run(spark, out)
    ).catch_up()


def stream_merge_tool_results(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert one result row per protein from the stream of tool calls.

    The result with the highest ``call_id`` is kept, regardless of arrival order.
    """
    call_stream = stream_table(spark, data_dir, "tool_calls")
    return results.protein_results_job(
        call_stream, Folders.of_run(spark, out)
    ).catch_up()


def stream_family_summary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain running hit counts per dataset and family, for monitoring long runs.

    Each row also includes the timestamp of its latest hit.
    """
    hit_stream = stream_table(spark, data_dir, "search_hits")
    return results.family_summary_job(hit_stream, Folders.of_run(spark, out)).catch_up()


def stream_dataset_stats(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain ``plDDT_means.csv`` while hits arrive.

    A hit that comes late corrects its protein's mean, and does not count as another protein.
    """
    hit_stream = stream_table(spark, data_dir, "search_hits")
    return results.dataset_stats_job(hit_stream, Folders.of_run(spark, out)).catch_up()


def stream_library_search(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Match each new embedding against the library, and append the result to a table.

    Unmatched domains are kept, with null match columns.
    """
    vector_stream = stream_table(spark, data_dir, "domain_vectors")
    library = Library(read_table(spark, data_dir, "domain_library"))
    return results.library_search_job(
        vector_stream, library, Folders.of_run(spark, out)
    ).catch_up()


def stream_counter_rates(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain the windowed rates of all counters from the metric stream.

    Samples more than ten minutes late are counted and then dropped.
    """
    samples = read_table(spark, data_dir, "metric_samples").filter(is_counter())
    return replay_samples(
        samples, Folders.of_run(spark, out), metrics.counter_rates_job
    )


def stream_failure_rate(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain the cluster-wide file failure rate from the metric stream.

    The latest windows are written immediately and updated as late samples arrive.
    """
    samples = read_table(spark, data_dir, "metric_samples").filter(
        col("metric") == FAILURE_METRIC
    )
    return replay_samples(samples, Folders.of_run(spark, out), metrics.failure_rate_job)


def stream_memory_usage(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute memory usage from the metric stream, setting ``alert`` above 80 percent.

    The two gauges of a reading may arrive in either order and in different micro-batches.
    """
    is_memory_gauge = col("metric").isin(*MEMORY_GAUGES)
    samples = read_table(spark, data_dir, "metric_samples").filter(is_memory_gauge)
    return replay_samples(samples, Folders.of_run(spark, out), metrics.memory_usage_job)


def stream_scrape_gaps(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Detect gaps of more than one minute between a node's consecutive samples.

    A gap usually indicates a restart or a hung node.
    """
    samples = read_table(spark, data_dir, "metric_samples").select(
        "instance", "ts", "received_at"
    )
    return replay_samples(samples, Folders.of_run(spark, out), metrics.scrape_gaps_job)
