"""Streaming monitoring jobs over metric samples that arrive in ``received_at`` order.

Samples received more than ``lateness`` after their ``ts`` are dropped. The check uses only the
sample itself, so results do not depend on micro-batch boundaries. Data points are written as soon
as they are available and updated if a delayed sample changes them.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    get,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    unix_micros,
    window,
)

from foldcensus.conventions import (
    FAILURE_METRIC,
    MEMORY_GAUGES,
    MEMORY_ALERT_THRESHOLD,
    SERIES_KEY,
)
from foldcensus.functions.numbers import floor_to_multiple
from foldcensus.operators import panels
from foldcensus.operators.ranking import latest
from foldcensus.operators.rates import (
    RateWindows,
    increase,
    is_counter,
    filter_finite_samples,
    to_micros,
    compute_rates_from_deltas,
)
from foldcensus.plans.folders import Folders
from foldcensus.runtime import checkpoint
from foldcensus.streaming.job import (
    BATCH_NO,
    KeyedTable,
    RunningTotals,
    StreamJob,
    append_batch,
    make_foreach_batch_starter,
    overwrite_for_batch,
    with_batch_id,
)

LATENESS = timedelta(minutes=10)
LONGEST_SILENCE = timedelta(seconds=60)

_WINDOW_LENGTHS_PER_CHUNK = 2
_SERIES_WINDOW = (*SERIES_KEY, "window_end")


def _is_on_time(lateness: timedelta) -> Column:
    return unix_micros("received_at") - unix_micros("ts") <= to_micros(lateness)


def _apply_watermark(samples: DataFrame, lateness: timedelta) -> DataFrame:
    """Filter to on-time samples and apply a watermark that drops none of them.

    A node whose clock runs ahead would advance a ``ts`` watermark past the other nodes' samples.
    Spark uses the minimum of multiple watermarks, so a second watermark on arrival time, defined
    on a union branch that emits no rows, guards against this clock skew.
    """
    delay = f"{int(lateness.total_seconds()) + 1} seconds"
    on_time = samples.filter(_is_on_time(lateness))
    arrival_stream = on_time.withColumn("ts", col("received_at")).withWatermark(
        "ts", delay
    )
    return on_time.withWatermark("ts", delay).unionByName(
        arrival_stream.filter(col("ts").isNull())
    )


def _aggregate_sample_chunks(
    samples: DataFrame, windows: RateWindows, lateness: timedelta
) -> DataFrame:
    """Collect each series' distinct samples into time chunks for :func:`_compute_chunk_rates`.

    A delayed sample may fall between two others, so the state holds the raw samples, one per
    scrape. All rate windows that end within a chunk share one copy of that state, which the
    watermark evicts once no new sample can affect any of those windows.
    """
    chunk_length = windows.length * _WINDOW_LENGTHS_PER_CHUNK
    duration, slide = (
        f"{to_micros(interval)} microseconds"
        for interval in (chunk_length + windows.length, chunk_length)
    )
    points = sort_array(collect_set(struct(unix_micros("ts").alias("at"), "value")))
    return (
        _apply_watermark(filter_finite_samples(samples), lateness)
        .groupBy(*SERIES_KEY, window("ts", duration, slide))
        .agg(points.alias("points"), F.max("received_at").alias("received_at"))
    )


def _compute_chunk_rates(chunks: DataFrame, windows: RateWindows) -> DataFrame:
    """Compute rates for a batch of updated chunks, keeping each chunk's latest ``received_at``."""
    point = col("point")
    previous = get("points", col("position") - 1)
    deltas = chunks.select("*", posexplode("points").alias("position", "point")).select(
        *SERIES_KEY,
        "received_at",
        (unix_micros("window.start") + to_micros(windows.length)).alias("chunk"),
        previous["at"].alias("since"),
        point["at"].alias("at"),
        increase(previous["value"], point["value"]).alias("increase"),
    )
    return compute_rates_from_deltas(
        deltas, windows.length * _WINDOW_LENGTHS_PER_CHUNK, windows
    )


def counter_rates_job(
    samples: DataFrame,
    folders: Folders,
    windows: RateWindows = RateWindows(),
    lateness: timedelta = LATENESS,
) -> StreamJob:
    """Build a job that maintains ``counter_rates`` and per-node drop counts in ``late_samples``."""
    spark = samples.sparkSession
    counters = samples.filter(is_counter())
    rates_table = KeyedTable(folders.table(spark, "counter_rates"), _SERIES_WINDOW)
    late_counts = RunningTotals(folders.table(spark, "late_samples"), ["instance"])
    late_samples = counters.filter(~_is_on_time(lateness)).select(
        "instance", lit(1).alias("n_late")
    )

    def process_batch(chunks: DataFrame, batch_id: int) -> None:
        rates_table.upsert(
            _compute_chunk_rates(chunks, windows).drop("received_at"), batch_id
        )

    writers = [
        make_foreach_batch_starter(
            _aggregate_sample_chunks(counters, windows, lateness),
            folders,
            "counter_rates",
            process_batch,
        ),
        make_foreach_batch_starter(
            late_samples, folders, "late_samples", late_counts.add
        ),
    ]
    return StreamJob(writers, rates_table.read)


def failure_rate_job(
    samples: DataFrame,
    folders: Folders,
    windows: RateWindows = RateWindows(),
    lateness: timedelta = LATENESS,
) -> StreamJob:
    """Build a job that maintains ``failure_panel``, the failure rate summed over all nodes.

    Spark does not support chained aggregations in update mode, so the rates of chunks that may
    still change are stored in a state table and summed from there.
    """
    spark = samples.sparkSession
    panel_table = KeyedTable(folders.table(spark, "failure_panel"), ["window_end"])
    state_table = folders.table(spark, "open_failure_rates")
    retention_micros = to_micros(lateness + windows.length * _WINDOW_LENGTHS_PER_CHUNK)

    def process_batch(chunks: DataFrame, batch_id: int) -> None:
        updated_rates = with_batch_id(_compute_chunk_rates(chunks, windows), batch_id)
        rates = checkpoint(
            latest(state_table.together_with(updated_rates), _SERIES_WINDOW, BATCH_NO)
        )
        max_received_micros, max_batch_id = rates.agg(
            F.max(unix_micros("received_at")), F.max(BATCH_NO)
        ).first()
        if max_batch_id == batch_id or not state_table.version:
            aggregates = count("*").alias("n_series"), F.sum("rate").alias("rate")
            panel_table.upsert(rates.groupBy("window_end").agg(*aggregates), batch_id)
            is_open = (
                unix_micros("window_end") > lit(max_received_micros) - retention_micros
            )
            overwrite_for_batch(state_table, rates.filter(is_open), batch_id)

    chunks = _aggregate_sample_chunks(
        samples.filter(col("metric") == FAILURE_METRIC), windows, lateness
    )
    return StreamJob(
        [make_foreach_batch_starter(chunks, folders, "failure_panel", process_batch)],
        panel_table.read,
    )


def memory_usage_job(
    samples: DataFrame, folders: Folders, lateness: timedelta = LATENESS
) -> StreamJob:
    """Build a job that upserts readings into ``memory_usage`` with an ``alert`` flag.

    A reading is emitted once both of its gauge samples have arrived.
    """
    table = folders.table(samples.sparkSession, "memory_usage")
    usage_table = KeyedTable(table, ["instance", "label_text", "ts"])
    gauges = _apply_watermark(
        filter_finite_samples(samples).filter(col("metric").isin(*MEMORY_GAUGES)),
        lateness,
    )
    alert = coalesce(col("pct") > MEMORY_ALERT_THRESHOLD, lit(False))
    readings = panels.memory(gauges.dropDuplicates([*SERIES_KEY, "ts"])).withColumn(
        "alert", alert
    )
    return StreamJob(
        [
            make_foreach_batch_starter(
                readings, folders, "memory_usage", usage_table.upsert
            )
        ],
        usage_table.read,
    )


def _find_gaps(spans: DataFrame) -> DataFrame:
    gap_micros = unix_micros("back_at") - unix_micros("last_seen")
    gaps = spans.filter(gap_micros > to_micros(LONGEST_SILENCE))
    gap_seconds = (gap_micros / 1e6).alias("gap_seconds")
    return gaps.select("instance", "last_seen", "back_at", gap_seconds)


def scrape_gaps_job(
    samples: DataFrame, folders: Folders, lateness: timedelta = LATENESS
) -> StreamJob:
    """Build a job that finds the start and end of each node's scrape gaps longer than a minute.

    Such a gap cannot fit within one minute, so samples are pre-aggregated to the first and last
    timestamp per node and minute before the shuffle. Minutes that a delayed sample may still
    change are kept in ``open_sightings``; earlier gaps are final and appended to ``scrape_gaps``.
    """
    spark = samples.sparkSession
    gaps_table = folders.table(spark, "scrape_gaps")
    state_table = folders.table(spark, "open_sightings")
    instance_window = Window.partitionBy("instance")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        watermark = F.max(unix_micros("received_at")).over(instance_window) - to_micros(
            lateness
        )
        spans = checkpoint(
            state_table.together_with(batch)
            .groupBy("instance", "minute")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.max("received_at").alias("received_at"),
            )
            .withColumn(
                "back_at", lead("first_seen").over(instance_window.orderBy("minute"))
            )
            .withColumn(
                "is_final", coalesce(unix_micros("back_at") <= watermark, lit(False))
            )
        )
        append_batch(gaps_table, _find_gaps(spans.filter("is_final")), batch_id)
        overwrite_for_batch(
            state_table, spans.filter(~col("is_final")).drop("is_final"), batch_id
        )

    heartbeats = samples.filter(_is_on_time(lateness)).select(
        "instance",
        floor_to_multiple(unix_micros("ts"), to_micros(LONGEST_SILENCE)).alias(
            "minute"
        ),
        col("ts").alias("first_seen"),
        col("ts").alias("last_seen"),
        "received_at",
        lit(None).cast("timestamp").alias("back_at"),
    )
    writer = make_foreach_batch_starter(
        heartbeats, folders, "scrape_gaps", process_batch
    )
    return StreamJob(
        [writer], lambda: gaps_table.read().unionByName(_find_gaps(state_table.read()))
    )
