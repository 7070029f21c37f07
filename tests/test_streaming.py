"""Streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from foldcensus.operators.rates import RateWindows, is_counter, compute_windowed_rates
from foldcensus.queries import streams, streams_sql
from foldcensus.session import SQL_DEFAULTS
from foldcensus.sinks.statistics import read_statistics
from foldcensus.sinks.table import Table
from foldcensus.sources.tables import read_table
from foldcensus.streaming import metrics
from foldcensus.streaming.catalog import STREAM_JOBS
from foldcensus.streaming.metrics import counter_rates_job, scrape_gaps_job
from foldcensus.streaming.sources import replay_samples
from tests.builders import (
    at,
    make_hit,
    make_logging_tool,
    read_tree,
    collect_sorted_rows,
    settings,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql

N_DELIVERIES = 4
N_INPUT_BATCHES = 2


@pytest.fixture
def run_with_a_stop(spark, awkward_tables, folders, tmp_path, monkeypatch):
    """Stream a table in chunks, injecting one failure between a write and the batch commit."""
    original_write = Table._write
    injected_failures = []

    def write_then_fail_once(table, rows, dropped, batch_id=None):
        write_result = original_write(table, rows, dropped, batch_id)
        if batch_id == N_INPUT_BATCHES and not injected_failures:
            injected_failures.append(table)
            raise OSError("stopped by the test")
        return write_result

    def run(job_name: str, table_name: str, **options):
        data_dir = tmp_path / "data"
        source_dir = data_dir / f"{table_name}.parquet"
        source_dir.mkdir(parents=True)
        for static_table in ("dataset_configs", "domain_library"):
            shutil.copy(Path(awkward_tables, f"{static_table}.parquet"), data_dir)
        rows = pq.read_table(Path(awkward_tables, source_dir.name))
        if "received_at" in rows.column_names:
            rows = rows.sort_by("received_at")
        chunk_size = rows.num_rows // N_DELIVERIES + 1
        job = STREAM_JOBS[job_name](spark, str(data_dir), folders, **options)
        for i in range(N_DELIVERIES):
            pq.write_table(
                rows.slice(i * chunk_size, chunk_size), source_dir / f"{i}.parquet"
            )
            try:
                result = job.catch_up()
            except StreamingQueryException as error:
                assert "stopped by the test" in str(error)
                result = job.catch_up()
        assert injected_failures
        return result

    monkeypatch.setattr(Table, "_write", write_then_fail_once)
    return run


@pytest.mark.parametrize(
    ("job", "table", "statement", "quarantine"),
    [
        ("progress", "bucket_objects", "STREAM_OUTPUT_COMPLETENESS", None),
        (
            "library_search",
            "domain_vectors",
            "STREAM_LIBRARY_SEARCH",
            "live_unusable_embeddings",
        ),
        (
            "protein_results",
            "tool_calls",
            "STREAM_MERGE_TOOL_RESULTS",
            "live_quarantined_lines",
        ),
        (
            "family_summary",
            "search_hits",
            "STREAM_FAMILY_SUMMARY",
            "live_rejected_hits",
        ),
        ("failure_rate", "metric_samples", "STREAM_FAILURE_RATE", None),
        ("scrape_gaps", "metric_samples", "STREAM_SCRAPE_GAPS", None),
    ],
)
def test_stream_matches_batch_result_after_restart(
    spark, awkward_tables, folders, run_with_a_stop, job, table, statement, quarantine
):
    expected = run_sql(awkward_tables, getattr(streams_sql, statement))
    assert_same_rows(run_with_a_stop(job, table), expected)
    if quarantine:
        reasons = set(
            collect_sorted_rows(
                folders.table(spark, quarantine).read(), "reject_reason"
            )
        )
        assert len(reasons) >= 3
        assert (None,) not in reasons


def read_state_keys(spark, folders, job_name):
    state = spark.read.format("statestore").load(
        f"{folders.tables}/checkpoints/{job_name}"
    )
    return state.select("key.*")


def test_rates_evict_closed_windows_and_count_late_samples(
    spark, awkward_tables, folders, run_with_a_stop
):
    rates = run_with_a_stop("counter_rates", "metric_samples")
    assert_same_rows(rates, run_sql(awkward_tables, streams_sql.STREAM_COUNTER_RATES))
    [expected] = run_sql(
        awkward_tables,
        """SELECT count(*) FILTER (is_late) AS n_late,
                  epoch(least(
                      max(ts) FILTER (NOT is_late), max(received_at) FILTER (NOT is_late)
                  )) AS clock
           FROM (SELECT *, received_at > ts + INTERVAL 10 MINUTE AS is_late FROM metric_samples)
           WHERE ends_with(metric, '_total') OR ends_with(metric, '_failed')""",
    ).to_pylist()
    late_samples = folders.table(spark, "late_samples").read()
    assert late_samples.agg(F.sum("n_late")).first()[0] == expected["n_late"]
    min_window_end = read_state_keys(spark, folders, "counter_rates").agg(
        F.min(unix_seconds("window.end"))
    )
    assert min_window_end.first()[0] >= expected["clock"] - 602


def test_rates_match_batch_with_custom_windows_and_lateness(
    spark, awkward_tables, folders
):
    windows = RateWindows(length=timedelta(seconds=90), step=timedelta(seconds=30))
    counters = read_table(spark, awkward_tables, "metric_samples").filter(is_counter())

    def custom_rates_job(samples, folders):
        return counter_rates_job(
            samples, folders, windows, lateness=timedelta(minutes=30)
        )

    rates = replay_samples(counters, folders, custom_rates_job, min_slices=4)
    assert_same_rows(rates, compute_windowed_rates(counters, windows))


def test_memory_usage_evicts_old_samples_from_state(
    spark, awkward_tables, folders, run_with_a_stop
):
    usage = run_with_a_stop("memory_usage", "metric_samples")
    assert_same_rows(usage, run_sql(awkward_tables, streams_sql.STREAM_MEMORY_USAGE))
    assert read_state_keys(spark, folders, "memory_usage").count() < usage.count() / 4


def test_statistics_file_includes_late_hits(
    spark, awkward_tables, folders, run_with_a_stop
):
    expected = run_sql(awkward_tables, streams_sql.STREAM_DATASET_STATS)
    assert_same_rows(run_with_a_stop("dataset_stats", "search_hits"), expected)
    assert_same_rows(
        read_statistics(spark, folders.summaries), expected.drop_columns("n_proteins")
    )


def test_replayed_batch_does_not_rerun_tool(
    spark, awkward_tables, folders, tmp_path, run_with_a_stop
):
    tool, get_logged_calls = make_logging_tool(tmp_path)
    totals = run_with_a_stop("annotation", "structure_files", tool=tool)
    assert_same_rows(totals, run_sql(awkward_tables, streams_sql.STREAM_ANNOTATE_FILES))
    calls = folders.table(spark, "streamed_calls").read()
    assert len(get_logged_calls()) == calls.count()
    failed_files = folders.table(spark, "given_up_files").read()
    assert failed_files.count() == calls.filter("attempt = 3").count() > 0
    count = totals.filter("organism = 'alpha' AND cath_code = 'ALA'").first()["count"]
    assert (
        f"\nALA,{count}\n"
        in read_tree(tmp_path / "summaries")["alpha_cath_summary.csv"]
    )


def test_replay_resumes_from_previous_run(spark, awkward_tables, folders):
    samples = read_table(spark, awkward_tables, "metric_samples")
    early_samples = samples.filter(col("received_at") < at(2000))
    for stored_samples in (samples.limit(0), early_samples, samples, samples):
        gaps = replay_samples(stored_samples, folders, scrape_gaps_job, min_slices=3)
    assert_same_rows(gaps, run_sql(awkward_tables, streams_sql.STREAM_SCRAPE_GAPS))
    assert (
        spark.read.parquet(f"{folders.tables}/inboxes/*_job").count() == samples.count()
    )


@pytest.mark.parametrize(
    "name", ["counter_rates", "failure_rate", "memory_usage", "scrape_gaps"]
)
def test_replay_starts_each_query_once_and_scans_at_most_three_times(
    spark, awkward_tables, folders, tmp_path, monkeypatch, name
):
    original_start = DataStreamWriter.start
    start_calls = []
    rows_read = spark.sparkContext.accumulator(0)

    def spy_start(writer, **options):
        start_calls.append(options)
        return original_start(writer, **options)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(DataStreamWriter, "start", spy_start)
    stored_samples = read_table(spark, awkward_tables, "metric_samples")
    samples = stored_samples.mapInArrow(count_scanned_rows, stored_samples.schema)
    result = replay_samples(
        samples, folders, getattr(metrics, f"{name}_job"), min_slices=10
    )
    reference_sql = getattr(streams_sql, f"STREAM_{name.upper()}")
    assert_same_rows(result, run_sql(awkward_tables, reference_sql))
    assert len(start_calls) == len(
        list(tmp_path.glob("tables/checkpoints/*/commits/9"))
    )
    # One scan counts the samples, one computes the slice boundaries, and one writes the slices.
    assert rows_read.value <= 3 * stored_samples.count()


def make_gauge_sample(
    metric: str, offset_seconds: int, value: float, delay: int = 0
) -> dict:
    series = {"metric": metric, "instance": "w1", "label_text": ""}
    return {
        **series,
        "ts": at(offset_seconds),
        "value": value,
        "received_at": at(offset_seconds + delay),
    }


def test_samples_added_after_replay_are_processed_or_counted_as_late(
    spark, folders, tmp_path
):
    initial = [
        make_gauge_sample("c_total", 1000, 1.0),
        make_gauge_sample("c_total", 1030, 7.0),
    ]
    backfilled = [
        make_gauge_sample("c_total", 1015, 4.0),
        make_gauge_sample("c_total", 0, 0.0),
    ]
    for i, samples in enumerate([initial, initial + backfilled, initial + backfilled]):
        data_dir = write_tables(tmp_path / str(i), metric_samples=samples)
        rates = streams.stream_counter_rates(spark, data_dir, str(tmp_path))
    assert rates.agg(F.max("n_samples")).first()[0] == 3
    assert_same_rows(folders.table(spark, "counter_rates").read(), rates)
    assert collect_sorted_rows(
        folders.table(spark, "late_samples").read(), "n_late"
    ) == [(1,)]


def test_memory_usage_deduplicates_samples(spark, tmp_path):
    free = "node_memory_MemAvailable_bytes"
    total = "node_memory_MemTotal_bytes"
    samples = [
        make_gauge_sample(free, 0, 1.0),
        make_gauge_sample(total, 0, 4.0),
        make_gauge_sample(free, 0, 1.0, delay=30),
    ]
    for n_stored in (2, 3):
        data_dir = write_tables(
            tmp_path / str(n_stored), metric_samples=samples[:n_stored]
        )
        usage = streams.stream_memory_usage(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(spark.read.parquet(*usage.inputFiles()), "pct") == [
        (75.0,)
    ]


def test_small_stddev_is_numerically_stable(spark, tmp_path):
    hits = [make_hit(0, "p", dom_plddt=90.0), make_hit(1, "q", dom_plddt=90.00005)]
    statistics = streams.stream_dataset_stats(
        spark, write_tables(tmp_path, search_hits=hits)
    )
    assert statistics.first().plddt_std == pytest.approx(
        (90.00005 - 90) / 2, rel=1e-12, abs=0
    )


def test_follow_processes_files_as_they_arrive(
    spark, awkward_tables, folders, tmp_path
):
    hits = pq.read_table(Path(awkward_tables, "search_hits.parquet"))
    (tmp_path / "search_hits.parquet").mkdir()
    with settings(spark, SQL_DEFAULTS), ThreadPoolExecutor() as pool:
        job = STREAM_JOBS["dataset_stats"](spark, str(tmp_path), folders)
        future = pool.submit(job.follow, "100 milliseconds")
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for i, chunk in enumerate((hits[:400], hits[400:])):
                pq.write_table(chunk, tmp_path / "draft")
                (tmp_path / "draft").rename(
                    tmp_path / f"search_hits.parquet/{i}.parquet"
                )
                query.processAllAvailable()
        finally:
            query.stop()
        future.result()
    assert_same_rows(
        job.result(), run_sql(awkward_tables, streams_sql.STREAM_DATASET_STATS)
    )
