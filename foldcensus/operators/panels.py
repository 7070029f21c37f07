"""Compute the five monitoring panels: failures, CPU, network, memory and disk."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, try_divide, when

from foldcensus.conventions import (
    CPU_METRIC,
    DISK_GAUGES,
    FAILURE_METRIC,
    MEMORY_GAUGES,
    NETWORK_METRICS,
)
from foldcensus.functions.names import has_label, extract_label_value
from foldcensus.operators.rates import filter_finite_samples, compute_windowed_rates

_PANEL_METRICS = {
    "failures": (FAILURE_METRIC,),
    "cpu": (CPU_METRIC,),
    "network": NETWORK_METRICS,
    "memory": MEMORY_GAUGES,
    "disk": DISK_GAUGES,
}


def _panel_for_metric(panels: Sequence[str]) -> Column:
    """Map a row's metric to the panel in ``panels`` that uses it."""
    return coalesce(
        *(when(col("metric").isin(*_PANEL_METRICS[name]), name) for name in panels)
    )


def _filter_panel_samples(samples: DataFrame, panels: Sequence[str]) -> DataFrame:
    return samples.filter(
        col("metric").isin([m for name in panels for m in _PANEL_METRICS[name]])
    )


def _compute_rate_points(samples: DataFrame, *panels: str) -> DataFrame:
    """Compute ``panel, instance, window_end, n_series, value`` for counter panels in one scan."""
    panel = col("panel")
    is_idle = has_label(col("label_text"), "mode", "idle")
    counters = _filter_panel_samples(samples, panels).filter(
        (col("metric") != CPU_METRIC) | is_idle
    )
    rates = compute_windowed_rates(counters).withColumn(
        "panel", _panel_for_metric(panels)
    )
    if "network" in panels:
        rates = (
            rates.groupBy("panel", "instance", "label_text", "window_end")
            .agg(count("*").alias("n_directions"), F.sum("rate").alias("rate"))
            .filter(
                (panel != "network") | (col("n_directions") == len(NETWORK_METRICS))
            )
        )
    instance = (
        when(panel == "failures", "").otherwise(col("instance")).alias("instance")
    )
    value = when(panel == "cpu", 100 - 100 * avg("rate")).otherwise(F.sum("rate"))
    return rates.groupBy("panel", instance, "window_end").agg(
        count("*").alias("n_series"), value.alias("value")
    )


def _compute_gauge_points(samples: DataFrame, *panels: str) -> DataFrame:
    """Compute ``panel, instance, label_text, ts, pct`` for gauge panels in one scan.

    One aggregation pairs the free and capacity gauges by labels and timestamp, and also
    deduplicates samples.
    """
    value = col("value")
    labels = col("label_text")
    is_free = col("metric").isin(MEMORY_GAUGES[0], DISK_GAUGES[0])
    is_ignored = has_label(labels, "fstype", "tmpfs") | has_label(
        labels, "mountpoint", "/boot"
    )
    return (
        filter_finite_samples(_filter_panel_samples(samples, panels))
        .filter(~(col("metric").isin(*DISK_GAUGES) & is_ignored))
        .groupBy(
            _panel_for_metric(panels).alias("panel"), "instance", "label_text", "ts"
        )
        .agg(
            F.max(when(is_free, value)).alias("free"),
            F.max(when(~is_free, value)).alias("capacity"),
        )
        .filter("free IS NOT NULL AND capacity IS NOT NULL")
        .withColumn("pct", 100 * (1 - try_divide("free", "capacity")))
        .drop("free", "capacity")
    )


def failures(samples: DataFrame) -> DataFrame:
    """Return the cluster-wide rate of failed files per second."""
    return _compute_rate_points(samples, "failures").selectExpr(
        "window_end", "n_series", "value AS rate"
    )


def cpu(samples: DataFrame) -> DataFrame:
    """Return each node's CPU utilization as the percentage of non-idle core time."""
    points = _compute_rate_points(samples, "cpu")
    return points.selectExpr(
        "instance", "window_end", "n_series AS n_cpus", "value AS pct"
    )


def network(samples: DataFrame) -> DataFrame:
    """Return each node's bytes received plus sent per second, over devices that report both."""
    points = _compute_rate_points(samples, "network").drop("panel")
    return points.withColumnsRenamed({"n_series": "n_devices", "value": "bytes_per_s"})


def memory(samples: DataFrame) -> DataFrame:
    """Return each node's memory usage in percent, or null if its total is 0. Supports streaming."""
    return _compute_gauge_points(samples, "memory").drop("panel")


def disk(samples: DataFrame) -> DataFrame:
    """Return each file system's usage in percent, excluding tmpfs and ``/boot``."""
    mountpoint = extract_label_value(col("label_text"), "mountpoint").alias(
        "mountpoint"
    )
    return _compute_gauge_points(samples, "disk").select(
        "instance", "label_text", "ts", mountpoint, "pct"
    )


def dashboard(samples: DataFrame) -> DataFrame:
    """Return all five panels as ``panel, instance, label_text, ts, value``, using two scans."""
    gauges = _compute_gauge_points(samples, "memory", "disk").withColumnRenamed(
        "pct", "value"
    )
    counters = _compute_rate_points(samples, "failures", "cpu", "network")
    return gauges.unionByName(
        counters.selectExpr(
            "panel", "instance", "'' AS label_text", "window_end AS ts", "value"
        )
    )
