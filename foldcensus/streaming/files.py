"""Streaming jobs that annotate incoming structure files and track progress from bucket objects."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit, when

from foldcensus.operators.inputs import get_bucket_inputs
from foldcensus.operators.inventory import (
    INPUT_KIND,
    OUTPUT_KINDS,
    classify_bucket_objects,
)
from foldcensus.plans.annotate import publish_files_of, results_of
from foldcensus.plans.folders import Folders
from foldcensus.runtime import run_concurrently
from foldcensus.sinks.reports import write_family_summaries
from foldcensus.streaming.job import (
    BATCH_NO,
    RunningTotals,
    StreamJob,
    append_batch,
    make_foreach_batch_starter,
)
from foldcensus.streaming.revisions import (
    to_changelog,
    aggregate_running_and_batch_sums,
)
from foldcensus.tool.command import Tool
from foldcensus.tool.runner import run_tool


def annotation_job(
    files: DataFrame, folders: Folders, tool: Tool, partitions: int | None = None
) -> StreamJob:
    """Build a job that searches new files, publishes their outputs and updates family summaries.

    Permanently failed files go to ``given_up_files`` and quarantined lines to ``given_up_lines``.
    Each batch's tool calls are persisted first, so a batch replayed after a restart is published
    from the stored calls without rerunning the tool.
    """
    spark = files.sparkSession
    calls_table = folders.table(spark, "streamed_calls")
    failures_table = folders.table(spark, "given_up_files")
    quarantine_table = folders.table(spark, "given_up_lines")
    totals = RunningTotals(
        folders.table(spark, "family_totals"), ["organism", "cath_code"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        run = run_tool(batch, tool, calls_table, partitions, batch_id)
        results = results_of(run)

        def update_summaries() -> None:
            counts = results.select(
                "organism", inline("families"), lit(1).alias("n_files")
            )
            summary = totals.add(
                counts.withColumnRenamed("cath_id", "cath_code"), batch_id
            )
            affected_datasets = run.outcomes().select("organism").distinct()
            affected_totals = summary.drop(BATCH_NO).join(
                affected_datasets, "organism", "left_semi"
            )
            write_family_summaries(
                affected_totals, affected_datasets, folders.summaries
            )

        run_concurrently(
            spark,
            lambda: publish_files_of(run, results, folders),
            lambda: append_batch(failures_table, run.failures(), batch_id),
            lambda: append_batch(quarantine_table, run.quarantined(), batch_id),
            update_summaries,
        )

    return StreamJob(
        [
            make_foreach_batch_starter(
                get_bucket_inputs(files), folders, "annotation", process_batch
            )
        ],
        totals.read,
    )


def progress_job(listing: DataFrame, configs: DataFrame, folders: Folders) -> StreamJob:
    """Build a job that maintains ``progress``, each dataset's input counts by processing stage.

    Handles out-of-order events (an output listed before its input) and duplicate events.
    """
    progress = RunningTotals(
        folders.table(listing.sparkSession, "progress"), ["organism"]
    )
    key_cols = ("organism", "id")
    kind_indicators = {
        kind: (col("kind") == kind).cast("int") for kind in (INPUT_KIND, *OUTPUT_KINDS)
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        has_segment, has_search, has_parsed = (col(kind) > 0 for kind in OUTPUT_KINDS)
        stages = {
            "n_inputs": lit(True),
            "n_reported": has_segment & has_search & has_parsed,
            "n_segment_only": has_segment & ~has_search & ~has_parsed,
            "n_waiting": ~has_segment & ~has_search & ~has_parsed,
            "n_partial": (has_search | has_parsed)
            & ~(has_segment & has_search & has_parsed),
        }
        deltas = [
            when(in_stage, col("sign")).otherwise(0).alias(name)
            for name, in_stage in stages.items()
        ]
        input_changes = to_changelog(batch, key_cols).filter(col(INPUT_KIND) > 0)
        progress.add(input_changes.select("organism", *deltas), batch_id)

    object_counts = aggregate_running_and_batch_sums(
        classify_bucket_objects(listing, configs), key_cols, kind_indicators
    )
    return StreamJob(
        [make_foreach_batch_starter(object_counts, folders, "progress", process_batch)],
        progress.read,
    )
