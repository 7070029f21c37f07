"""Compute per-second counter rates over a trailing window.

A window is ``[window_end - length, window_end)``. A series needs at least two samples in a window
to have a rate: the sum of their increases divided by the time from the first to the last. A
decrease is treated as a counter reset, so the increase is the new value. Nothing is extrapolated.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from foldcensus.conventions import FAILURE_METRIC, SERIES_KEY
from foldcensus.functions.numbers import finite_or_null, floor_to_multiple

_WINDOW_LENGTHS_PER_CHUNK = 6


@dataclass(frozen=True)
class RateWindows:
    """Sliding windows of the given ``length``, ending at every multiple of ``step``."""

    length: timedelta = timedelta(minutes=5)
    step: timedelta = timedelta(minutes=1)

    def __post_init__(self) -> None:
        if not timedelta(0) < self.step <= self.length or self.length % self.step:
            raise ValueError(
                "the length of a window must be a positive multiple of its step"
            )


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def is_counter() -> Column:
    """Return whether a sample's metric is treated as a counter."""
    return col("metric").endswith("_total") | (col("metric") == FAILURE_METRIC)


def filter_finite_samples(samples: DataFrame) -> DataFrame:
    """Return the samples that have a finite value."""
    return samples.filter(finite_or_null("value").isNotNull())


def increase(previous: Column, value: Column) -> Column:
    """Return a counter's increase between consecutive samples, accounting for resets."""
    return when(value < previous, value).otherwise(value - previous)


def assign_time_chunks(
    df: DataFrame, chunk_duration: timedelta, lookback: timedelta
) -> DataFrame:
    """Add ``at`` (``ts`` in microseconds) and ``chunk``, the start time of the row's chunk.

    Rows at most ``lookback`` before a chunk's start are replicated into that chunk. A window over
    one chunk then has all the history it needs, and no task has to sort a whole series.
    """
    ts_micros = col("at")
    current_chunk = floor_to_multiple(ts_micros, to_micros(chunk_duration))
    overlap_chunk = floor_to_multiple(
        ts_micros + to_micros(lookback), to_micros(chunk_duration)
    )
    chunks = when(current_chunk == overlap_chunk, array(current_chunk)).otherwise(
        array(current_chunk, overlap_chunk)
    )
    return df.withColumn("at", unix_micros("ts")).withColumn("chunk", explode(chunks))


def compute_rates_from_deltas(
    deltas: DataFrame, chunk_duration: timedelta, windows: RateWindows
) -> DataFrame:
    """Aggregate ``since, at, increase`` rows into rates for windows ending within their ``chunk``.

    Each row is the delta between two consecutive samples and contributes to the windows that
    contain both. All other columns form the series key.
    """
    series_cols = deltas.drop("chunk", "since", "at", "increase").columns
    length_micros = to_micros(windows.length)
    step_micros = to_micros(windows.step)
    first_end = floor_to_multiple(greatest("at", "chunk"), step_micros) + step_micros
    last_end = least(
        col("since") + length_micros, col("chunk") + to_micros(chunk_duration)
    )
    window_ends = sequence(first_end, last_end, lit(step_micros))
    elapsed_seconds = (F.max("at") - F.min("since")) / 1e6
    return (
        deltas.filter(col("since").isNotNull() & (first_end <= last_end))
        .withColumn("end", explode(window_ends))
        .groupBy(*series_cols, "chunk", "end")
        .agg(
            (count("*") + 1).alias("n_samples"),
            (F.sum("increase") / elapsed_seconds).alias("rate"),
        )
        .select(
            *series_cols,
            timestamp_micros("end").alias("window_end"),
            "n_samples",
            "rate",
        )
    )


def compute_windowed_rates(
    samples: DataFrame, windows: RateWindows = RateWindows()
) -> DataFrame:
    """Compute ``n_samples`` and ``rate`` per series and ``window_end`` on deduplicated samples."""
    chunk_duration = windows.length * _WINDOW_LENGTHS_PER_CHUNK
    chunk_window = Window.partitionBy(*SERIES_KEY, "chunk").orderBy("at")
    deduplicated = (
        filter_finite_samples(samples).select(*SERIES_KEY, "ts", "value").distinct()
    )
    deltas = assign_time_chunks(deduplicated, chunk_duration, windows.length).select(
        *SERIES_KEY,
        "chunk",
        "at",
        "value",
        lag("at").over(chunk_window).alias("since"),
        lag("value").over(chunk_window).alias("previous"),
    )
    deltas = deltas.withColumn("increase", increase(col("previous"), col("value")))
    return compute_rates_from_deltas(
        deltas.drop("previous", "value"), chunk_duration, windows
    )
