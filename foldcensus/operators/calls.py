"""Derive protein results and file and worker statistics from the tool call log.

Attempt 0 processes a batch of files. If it fails, attempts 1 to 3 retry each file individually.
The exit code is null if the call's worker was lost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    format_string,
    greatest,
    lit,
    max_by,
    size,
    timestamp_seconds,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
)

from foldcensus.conventions import (
    FAILURE_METRIC,
    INPUT_SUFFIX,
    NAME_COLUMNS,
    PROTEIN_KEY,
)
from foldcensus.functions.evaluation import evaluate_once
from foldcensus.functions.names import extract_protein_id, strip_suffix
from foldcensus.functions.numbers import floor_to_multiple, sum_or_zero
from foldcensus.operators.hits import labelled_hits
from foldcensus.operators.joins import skew_join
from foldcensus.sources.tsv import (
    RAGGED_REASON,
    is_ragged,
    get_ragged_lines,
    split_lines,
    filter_well_formed_lines,
    extract_columns,
)

LAST_ATTEMPT = 3


def _succeeded() -> Column:
    return col("exit_code") == 0


def _retries_exhausted(calls: DataFrame) -> Column:
    """Return whether a call failed on its final attempt.

    Logs written by this library flag that attempt with ``is_last``, because the number of
    attempts is configurable.
    """
    is_last = (
        col("is_last") if "is_last" in calls.columns else col("attempt") >= LAST_ATTEMPT
    )
    return ~_succeeded() & is_last


def extract_output_lines(calls: DataFrame, kind: str) -> DataFrame:
    """Split successful calls' ``search`` or ``segment`` TSV into lines, including ragged ones."""
    tsv_col = f"{kind}_tsv"
    return split_lines(
        calls.filter(_succeeded()).select("call_id", "organism", tsv_col), tsv_col
    )


def get_searched_proteins(calls: DataFrame) -> DataFrame:
    """Return each protein passed to a successful call, with the latest such ``call_id``."""
    file_name = col("file_name")
    return (
        calls.filter(_succeeded())
        .select("organism", "call_id", explode("input_files").alias("file_name"))
        .filter(file_name.isNotNull())
        .groupBy("organism", strip_suffix(file_name, INPUT_SUFFIX).alias("protein_id"))
        .agg(F.max("call_id").alias("call_id"))
    )


def get_latest_output_lines(
    calls: DataFrame, searched_proteins: DataFrame, kind: str
) -> DataFrame:
    """Return each searched protein's well-formed lines from its latest successful call."""
    return filter_latest_lines(
        extract_output_lines(calls, kind), searched_proteins, kind
    )


def filter_latest_lines(
    lines: DataFrame, searched_proteins: DataFrame, kind: str
) -> DataFrame:
    """Like :func:`get_latest_output_lines`, but take the output of :func:`extract_output_lines`."""
    lines = extract_columns(filter_well_formed_lines(lines), [NAME_COLUMNS[kind]])
    protein_id = extract_protein_id("query") if kind == "search" else col("filename")
    return skew_join(
        lines.withColumn("protein_id", evaluate_once(protein_id)),
        searched_proteins,
        [*PROTEIN_KEY, "call_id"],
    )


def quarantined_lines(calls: DataFrame) -> DataFrame:
    """Return ragged lines and invalid hits from successful calls, with a ``reject_reason``."""
    return rejected_lines(
        extract_output_lines(calls, "search"), extract_output_lines(calls, "segment")
    )


def rejected_lines(search_lines: DataFrame, segment_lines: DataFrame) -> DataFrame:
    """Like :func:`quarantined_lines`, but take the output of :func:`extract_output_lines`."""
    hits = labelled_hits(extract_columns(search_lines, ["query", "metadata"]))
    reason = when(is_ragged(), RAGGED_REASON).otherwise(col("reject_reason"))
    search_rejects = hits.filter(is_ragged() | col("cath_id").isNull()).select(
        "call_id", "organism", "line_no", "line", reason.alias("reject_reason")
    )
    segment_rejects = get_ragged_lines(segment_lines)
    return search_rejects.withColumn("kind", lit("search")).unionByName(
        segment_rejects.withColumn("kind", lit("segment"))
    )


def outcomes_by_file(calls: DataFrame) -> DataFrame:
    """Return each file's call and retry counts and status: ``ok``, ``failed`` or ``unfinished``."""
    status = (
        when(bool_or(_succeeded()), "ok")
        .when(bool_or(_retries_exhausted(calls)), "failed")
        .otherwise("unfinished")
    )
    return (
        calls.withColumn("file_name", explode(array_distinct("input_files")))
        .filter(col("file_name").isNotNull())
        .groupBy("organism", "file_name")
        .agg(
            count("*").alias("n_calls"),
            count_if(col("attempt") > 0).alias("n_retries"),
            status.alias("status"),
            max_by("exit_code", "call_id").alias("last_exit_code"),
        )
    )


def failures_by_worker(calls: DataFrame) -> DataFrame:
    """Count batches, failed batches and distinct files that exhausted their retries, per worker."""
    is_batch = col("attempt") == 0
    return (
        calls.withColumn(
            "given_up",
            explode_outer(when(_retries_exhausted(calls), col("input_files"))),
        )
        .groupBy("instance")
        .agg(
            count_if(is_batch).alias("n_batches"),
            count_if(is_batch & ~_succeeded()).alias("n_failed_batches"),
            count_distinct("organism", "given_up").alias("n_failed"),
        )
        .withColumn("metric_line", format_string(f"{FAILURE_METRIC} %d", "n_failed"))
    )


def call_stats_by_dataset(calls: DataFrame) -> DataFrame:
    """Count files, batches, calls, failures and retried files per dataset for a single run."""
    is_batch = col("attempt") == 0
    n_files = size("input_files")
    return calls.groupBy("organism").agg(
        sum_or_zero(when(is_batch, n_files)).alias("n_files"),
        sum_or_zero(when(_retries_exhausted(calls), n_files)).alias("n_failed"),
        count_if(is_batch).alias("n_batches"),
        count_if(is_batch & ~_succeeded()).alias("n_failed_batches"),
        sum_or_zero(when(is_batch & ~_succeeded(), n_files)).alias("n_retried"),
        count("*").alias("n_calls"),
    )


def success_stats_by_attempt(calls: DataFrame) -> DataFrame:
    """Aggregate files tried, files completed and time per completed file by dataset and attempt."""
    n_files = size("input_files")
    duration_us = unix_micros("ended_at") - unix_micros("started_at")
    return (
        calls.groupBy("organism", "attempt")
        .agg(
            count("*").alias("n_calls"),
            F.sum(n_files).alias("n_files_tried"),
            sum_or_zero(when(_succeeded(), n_files)).alias("n_files_done"),
            (F.sum(greatest(duration_us, lit(0))) / 1e6).alias("tool_seconds"),
        )
        .withColumn("seconds_per_file_done", try_divide("tool_seconds", "n_files_done"))
    )


def hourly_throughput(calls: DataFrame) -> DataFrame:
    """Aggregate completed files, tool time and time on failed calls by worker and UTC end hour."""
    duration_us = unix_micros("ended_at") - unix_micros("started_at")
    hour_start = timestamp_seconds(floor_to_multiple(unix_seconds("ended_at"), 3600))
    return (
        calls.filter(
            col("exit_code").isNotNull() & (col("ended_at") >= col("started_at"))
        )
        .groupBy("instance", hour_start.alias("hour_start"))
        .agg(
            count("*").alias("n_calls"),
            sum_or_zero(when(_succeeded(), size("input_files"))).alias("n_files_done"),
            (F.sum(duration_us) / 1e6).alias("tool_seconds"),
            (sum_or_zero(when(~_succeeded(), duration_us)) / 1e6).alias(
                "wasted_seconds"
            ),
        )
    )
