"""Aggregate memory readings over time intervals: pressure episodes and peak usage per tool call."""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    inline,
    inline_outer,
    lag,
    lit,
    shiftright,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from foldcensus.conventions import MEMORY_ALERT_THRESHOLD
from foldcensus.functions.numbers import sum_or_zero
from foldcensus.operators.joins import skew_join
from foldcensus.operators.rates import assign_time_chunks, to_micros

_NODE_KEY = ("instance", "label_text")
_MAX_GAPS_PER_CHUNK = 20

# Time buckets of 2**bits microseconds: 1 microsecond, then about 1 minute, 1 hour, 3 days and
# 7 months.
_TIME_BUCKET_BITS = (0, 26, 32, 38, 44, 63)


def find_pressure_episodes(
    readings: DataFrame,
    threshold: float = MEMORY_ALERT_THRESHOLD,
    max_gap: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """Find the maximal runs of readings above ``threshold`` with no gap longer than ``max_gap``.

    Readings are first sessionized within time chunks. Only the partial runs at a chunk's
    boundaries, at most two, are then merged in a window over the whole series.
    """
    chunk_duration = max_gap * _MAX_GAPS_PER_CHUNK
    max_gap_micros = to_micros(max_gap)
    ts_micros = col("at")
    is_high = col("pct") > threshold
    chunk_window = Window.partitionBy(*_NODE_KEY, "chunk").orderBy("at")
    continues_run = lag(is_high).over(chunk_window) & (
        ts_micros - lag(ts_micros).over(chunk_window) <= max_gap_micros
    )
    partial_runs = (
        assign_time_chunks(
            readings.filter(col("pct").isNotNull()), chunk_duration, max_gap
        )
        .withColumn("opens", ~coalesce(continues_run, lit(False)))
        .filter(is_high & (ts_micros >= col("chunk")))
        .withColumn("piece_no", count_if("opens").over(chunk_window))
        .groupBy(*_NODE_KEY, "chunk", "piece_no")
        .agg(
            F.min(ts_micros).alias("first"),
            F.max(ts_micros).alias("last"),
            count("*").alias("n_readings"),
            F.max("pct").alias("peak_pct"),
        )
    )
    starts_episode = col("piece_no") > 0
    is_interior = starts_episode & (
        col("last") + max_gap_micros < col("chunk") + to_micros(chunk_duration)
    )
    series_window = Window.partitionBy(*_NODE_KEY, "interior_of").orderBy("first")
    return (
        partial_runs.withColumn("interior_of", when(is_interior, col("chunk")))
        .withColumn("episode_no", count_if(starts_episode).over(series_window))
        .groupBy(*_NODE_KEY, "interior_of", "episode_no")
        .agg(
            timestamp_micros(F.min("first")).alias("started_at"),
            timestamp_micros(F.max("last")).alias("ended_at"),
            F.sum("n_readings").alias("n_readings"),
            F.max("peak_pct").alias("peak_pct"),
        )
        .drop("interior_of", "episode_no")
    )


def _aggregate_time_buckets(readings: DataFrame) -> DataFrame:
    """Compute the count and peak of each node's readings per time bucket, at every granularity."""
    ts_micros = unix_micros("ts")
    buckets = [
        struct(
            lit(bits).alias("bits"),
            shiftright(ts_micros, parent_bits).alias("parent"),
            shiftright(ts_micros, bits).alias("cell"),
        )
        for bits, parent_bits in pairwise(_TIME_BUCKET_BITS)
    ]
    return (
        readings.filter(col("pct").isNotNull())
        .select("instance", "pct", inline(array(*buckets)))
        .groupBy("instance", "bits", "parent", "cell")
        .agg(count("*").alias("count"), F.max("pct").alias("peak"))
    )


def _covering_bucket_ranges(start: Column, end: Column) -> Column:
    """Return disjoint bucket ranges that cover ``[start, end]``, each within one parent bucket."""
    ranges = []
    for bits, parent_bits in pairwise(_TIME_BUCKET_BITS):
        # The buckets that contain the two endpoints are covered at a finer granularity.
        margin = min(bits, 1)
        low, high = shiftright(start, bits) + margin, shiftright(end, bits) - margin
        ranges += [
            struct(
                lit(bits).alias("bits"),
                shiftright(endpoint, parent_bits).alias("parent"),
                low.alias("low"),
                high.alias("high"),
            )
            for endpoint in (start, end)
        ]
    return array_distinct(
        F.filter(array(*ranges), lambda bounds: bounds["low"] <= bounds["high"])
    )


def compute_call_peaks(calls: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the count and peak of the worker's readings between each call's start and end.

    Readings are pre-aggregated into hierarchical time buckets. Each call then equi-joins to a
    bounded number of buckets, regardless of its duration or how many other calls overlap it.
    """
    call_cols = ("call_id", "instance", "exit_code")
    bucket_ranges = _covering_bucket_ranges(
        unix_micros("started_at"), unix_micros("ended_at")
    )
    call_ranges = calls.select(*call_cols, inline_outer(bucket_ranges))
    in_range = col("cell").between(col("low"), col("high"))
    return (
        skew_join(
            call_ranges,
            _aggregate_time_buckets(readings),
            ["instance", "bits", "parent"],
            "left",
        )
        .groupBy(*call_cols)
        .agg(
            sum_or_zero(when(in_range, col("count"))).alias("n_readings"),
            F.max(when(in_range, col("peak"))).alias("peak_pct"),
        )
    )
