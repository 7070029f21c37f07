"""Monitoring queries over worker metrics."""

from pyspark.sql import DataFrame, SparkSession

from foldcensus.operators import memory, panels, rates
from foldcensus.plans.folders import Folders
from foldcensus.plans.monitoring import load_scrapes, store_dashboard
from foldcensus.runtime import repartition_if_needed
from foldcensus.sources.tables import read_table


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")


def load_metric_scrapes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally load samples from new metric scrapes into a table, and return that table.

    Malformed lines and scrapes without a body are saved separately. No scrape is loaded twice.
    """
    scrapes = repartition_if_needed(read_table(spark, data_dir, "metric_scrapes"))
    return load_scrapes(scrapes, Folders.of_run(spark, out))


def monitor_dashboard(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the data points of all five panels to a single dashboard table.

    The table is partitioned by panel and day. Rerunning updates existing points in place.
    """
    return store_dashboard(
        _read_samples(spark, data_dir), Folders.of_run(spark, out)
    ).drop("day")


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter series' per-second rate over five-minute windows sliding by one minute.

    A decrease in value is treated as a counter reset.
    """
    return rates.compute_windowed_rates(
        _read_samples(spark, data_dir).filter(rates.is_counter())
    )


def failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of failed files per second, summed over all nodes.

    A sudden increase suggests a problem with the tool or the cluster rather than the input files.
    """
    return panels.failures(_read_samples(spark, data_dir))


def cpu_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's CPU utilization at one-minute intervals, averaged over its cores.

    Low utilization during a run suggests increasing the tool threads or tasks per node.
    """
    return panels.cpu(_read_samples(spark, data_dir))


def memory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's memory usage percentage for every scrape that has both gauges."""
    return panels.memory(_read_samples(spark, data_dir))


def disk_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file system's disk usage percentage for every scrape that has both gauges.

    Memory-backed file systems and ``/boot`` are excluded because they hold no run data.
    """
    return panels.disk(_read_samples(spark, data_dir))


def network_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's combined receive and transmit bytes per second at one-minute intervals.

    A device is included only in windows where it reports both directions.
    """
    return panels.network(_read_samples(spark, data_dir))


def memory_pressure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive memory readings above 80 percent into episodes.

    Each episode has a start, end and peak, to distinguish brief spikes from sustained pressure.
    """
    return memory.find_pressure_episodes(memory_usage(spark, data_dir))


def call_memory_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the worker's peak memory usage during each tool call.

    Failures with a high peak call for smaller batches; those with a low peak indicate bad files.
    """
    calls = read_table(spark, data_dir, "tool_calls")
    return memory.compute_call_peaks(calls, memory_usage(spark, data_dir))
