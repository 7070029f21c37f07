"""Writers for dataset-level files: family summaries, missing-ID reports and metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, explode, lit

from foldcensus.conventions import (
    FAILURE_METRIC,
    OUTPUT_SUFFIXES,
    SUMMARY_HEADER,
    SUMMARY_SUFFIX,
)
from foldcensus.filesystem import RetryPolicy, write_bytes
from foldcensus.functions.delimited import format_csv_line
from foldcensus.sinks.objects import (
    group_lines_into_blocks,
    write_line_files,
    write_objects,
)

MISSING_IDS_FILE = "ids.csv"
RUN_METRIC_FILE = "annotation.prom"


def write_family_summaries(
    summary: DataFrame,
    datasets: DataFrame,
    folder: str,
    file_name: Column | None = None,
) -> None:
    """Write ``{organism}_cath_summary.csv``, or ``name``, from ``organism, cath_code, count`` rows.

    Families go in order of their code. Each of ``datasets`` without any gets the header alone.
    """
    file_name = (
        concat("organism", lit(SUMMARY_SUFFIX)) if file_name is None else file_name
    )
    file_name = file_name.alias("object_key")
    line = format_csv_line(col("cath_code"), col("count"))
    lines = summary.select(
        file_name, col("cath_code").alias("position"), line.alias("line")
    )
    write_line_files(
        lines, datasets.select(file_name), folder, SUMMARY_HEADER, final_newline=False
    )


def write_missing_reports(missing: DataFrame, datasets: DataFrame, folder: str) -> None:
    """Write a CSV of missing IDs under ``{organism}_missing_{kind}`` for every dataset and kind."""
    key = concat("organism", lit("_missing_"), "kind", lit(f"/{MISSING_IDS_FILE}"))
    key = key.alias("object_key")
    lines = missing.select(
        key, col("id").alias("position"), format_csv_line(col("id")).alias("line")
    )
    report_files = datasets.withColumn(
        "kind", explode(lit(list(OUTPUT_SUFFIXES)))
    ).select(key)
    write_line_files(group_lines_into_blocks(lines), report_files, folder, "id")


def write_run_metric(n_failed: int, folder: str) -> None:
    """Write the run's count of permanently failed files for a Prometheus textfile collector."""
    line = f"{FAILURE_METRIC} {n_failed}\n"
    RetryPolicy().call(write_bytes, f"{folder}/{RUN_METRIC_FILE}", line.encode())


def write_worker_metrics(metrics: DataFrame, folder: str) -> None:
    """Write each ``instance, metric_line`` row to that worker's ``{instance}.prom`` file."""
    files = metrics.select(
        lit("").alias("organism"),
        concat("instance", lit(".prom")).alias("object_key"),
        concat("metric_line", lit("\n")).alias("content"),
    )
    write_objects(files, folder)
