"""Run the tool over a DataFrame of files, in batches and with failure isolation.

Tasks only start subprocesses and return one log row per call. They publish nothing, so Spark can
safely retry them after losing an executor. The log is persisted before it is read, because every
subsequent action would otherwise rerun the tool.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    get,
    inline,
    least,
    lit,
    overlay,
    shiftright,
    substring_index,
    transform,
    when,
    xxhash64,
)

from foldcensus.conventions import DOMAIN_SEPARATOR, NAME_COLUMNS
from foldcensus.functions.delimited import tsv_cell
from foldcensus.operators.hits import labelled_hits, filter_valid_hits
from foldcensus.operators.joins import MAX_BROADCAST_KEYS
from foldcensus.runtime import checkpoint, map_rows, materialize, get_parallelism
from foldcensus.sinks.table import Table
from foldcensus.sources.tsv import (
    RAGGED_REASON,
    SEARCH_COLUMNS,
    is_ragged,
    get_header_index,
    split_lines,
    parse_rows_with_extra_columns,
    extract_columns,
)
from foldcensus.tool.batches import (
    CALL_SCHEMA,
    FILE_KEY_COLUMNS,
    ID_BITS,
    calls_of_task,
    get_first_call_id,
)
from foldcensus.tool.command import Tool

FILES_PER_TASK = 100

_MAX_LOG_FILES_PER_CORE = 8


@dataclass(frozen=True)
class ToolRun:
    """A persisted log of tool calls, with views derived from it without rerunning the tool."""

    calls: DataFrame

    @classmethod
    def since(cls, log: Table, version: int) -> "ToolRun":
        """Return the calls appended to ``log`` after the given table version."""
        return cls(log.read().filter(col("call_id") >= get_first_call_id(version)))

    def outcomes(self) -> DataFrame:
        """Return each file's ``status``, ``batch_key``, ``n_calls`` and final exit code and log."""
        return self.calls.filter("is_last").select(
            inline("inputs"),
            when(col("exit_code") == 0, "ok").otherwise("failed").alias("status"),
            "batch_key",
            (col("attempt") + 1).alias("n_calls"),
            "exit_code",
            "log_tail",
        )

    def failures(self) -> DataFrame:
        """Return the outcomes of files that failed after all retries."""
        return self.outcomes().filter(col("exit_code") != 0)

    @cached_property
    def search_lines(self) -> DataFrame:
        """Well-formed search output lines, keyed by input file, with the original protein IDs."""
        return self._placed_lines("search")

    @cached_property
    def segment_lines(self) -> DataFrame:
        """Well-formed segment output lines, keyed by input file, with the original protein IDs."""
        return self._placed_lines("segment")

    def hits(self) -> DataFrame:
        """Return the valid hits for each file, with their family and ``domain_no``."""
        domain_no = substring_index("query", DOMAIN_SEPARATOR, -1).try_cast("int")
        hits = filter_valid_hits(
            parse_rows_with_extra_columns(self.search_lines, SEARCH_COLUMNS)
        )
        return hits.withColumn("domain_no", domain_no)

    def quarantined(self) -> DataFrame:
        """Return output lines that are not valid hits or segment lines, with a ``reject_reason``."""
        line_error = when(is_ragged(), RAGGED_REASON).when(
            col("file").isNull(), "unknown_input"
        )
        search = labelled_hits(
            extract_columns(self._lines("search"), ["query", "metadata"])
        )
        search = search.withColumn(
            "reject_reason", line_error.otherwise(col("reject_reason"))
        )
        segment = self._lines("segment").withColumn("reject_reason", line_error)
        columns = ("call_id", "organism", "line_no", "line", "reject_reason", "kind")
        lines = search.select(*columns).union(segment.select(*columns))
        return lines.filter("reject_reason IS NOT NULL")

    def _lines(self, kind: str) -> DataFrame:
        """Split the ``kind`` output into lines, each with its input ``file`` (null if unmatched)."""
        input_files = transform(f"{kind}_owners", lambda index: get("inputs", index))
        outputs = self.calls.select(
            "call_id", "organism", input_files.alias("file"), f"{kind}_tsv"
        )
        return split_lines(outputs, f"{kind}_tsv").withColumns(
            {"file": get("file", col("line_no") - 1), "kind": lit(kind)}
        )

    def _placed_lines(self, kind: str) -> DataFrame:
        name_column = NAME_COLUMNS[kind]
        # The logged TSV cannot contain an ID's tabs and newlines, so restore them here.
        original_name = tsv_cell(overlay(name_column, "protein_id", 1))
        restored_cells = transform(
            "cells",
            lambda cell, i: when(
                i == get_header_index(name_column), original_name
            ).otherwise(cell),
        )
        matched_lines = self._lines(kind).filter("file IS NOT NULL")
        lines = matched_lines.select("header", "line_no", "line", "cells", "file.*")
        return (
            extract_columns(lines, [name_column])
            .withColumn("cells", restored_cells)
            .drop(name_column)
        )


def assign_files_to_tasks(
    files: DataFrame, partitions: int | None = None
) -> tuple[DataFrame, int]:
    """Return the files with a ``task`` column, and the number of tasks.

    Tasks are balanced by file count, because the tool's cost is per file, not per byte.

    A dataset's task count comes from its ``n_partitions`` column, falling back to ``partitions``,
    and is capped at its file count. If neither is set, it gets one task per ``FILES_PER_TASK``
    files, or more if cores would be idle, and small datasets share a task.
    """
    requested_tasks = lit(partitions).cast("int")
    if "n_partitions" in files.columns:
        requested_tasks = coalesce(F.max("n_partitions"), requested_tasks)
    n_files = col("n_files")
    global_window = Window.orderBy()
    files_per_core = F.sum(n_files).over(global_window) / get_parallelism(
        files.sparkSession
    )
    target_tasks = coalesce(
        "asked", n_files / least(files_per_core, lit(FILES_PER_TASK))
    )
    task_ranges = checkpoint(
        files.groupBy("organism")
        .agg(
            count("*").alias("n_files"),
            when(requested_tasks > 0, requested_tasks).alias("asked"),
        )
        .select("organism", least(target_tasks, n_files).alias("width"))
        .withColumn("end", F.sum("width").over(Window.orderBy("organism")))
    )
    n_datasets, total_width = task_ranges.agg(count("*"), F.max("end")).first()
    n_tasks = max(round(total_width or 0), 1)
    hash_fraction = xxhash64("path") / 2.0**64 + 0.5
    task = least(floor(col("end") - hash_fraction * col("width")), lit(n_tasks - 1))
    content_columns = (
        [col("content").cast("binary")] if "content" in files.columns else []
    )
    task_ranges = (
        broadcast(task_ranges) if n_datasets <= MAX_BROADCAST_KEYS else task_ranges
    )
    joined = files.select(*FILE_KEY_COLUMNS, *content_columns).join(
        task_ranges, "organism"
    )
    return joined.withColumn("task", task.cast("int")).drop("width", "end"), n_tasks


def _run_tasks(
    assigned_files: DataFrame,
    n_tasks: int,
    tool: Tool,
    log: Table,
    batch_id: int | None = None,
) -> ToolRun:
    n_cores = assigned_files.sparkSession.sparkContext.defaultParallelism
    partitioned = assigned_files.repartitionById(n_tasks, "task").sortWithinPartitions(
        "organism", "path"
    )
    calls = map_rows(
        partitioned, partial(calls_of_task, tool, log.version), CALL_SCHEMA
    )
    if n_tasks > _MAX_LOG_FILES_PER_CORE * n_cores:
        # Avoid one small file per task, which is slow to write and read. A task's calls stay in
        # one partition, so the log never mixes two attempts of a task that Spark retried.
        calls = calls.repartition(n_cores, shiftright("call_id", ID_BITS))
    return ToolRun(log.append(calls, batch_id))


def run_tool(
    files: DataFrame,
    tool: Tool,
    log: Table,
    partitions: int | None = None,
    batch_id: int | None = None,
) -> ToolRun:
    """Run the tool on ``organism, protein_id, path`` rows and append its calls to ``log``.

    File contents come from the ``content`` column if present, and are otherwise read from ``path``
    on the executors. Files are partitioned by :func:`assign_files_to_tasks`. A ``batch_id`` that
    is already in the log is not rerun.
    """
    if batch_id is not None and log.holds(batch_id):
        return ToolRun(log.read_newest())
    return _run_tasks(*assign_files_to_tasks(files, partitions), tool, log, batch_id)


def tasks_per_wave(spark: SparkSession) -> int:
    """Return the number of tasks per chunk, large enough to amortise waiting for stragglers."""
    return max(1000, 4 * get_parallelism(spark))


def run_tool_in_chunks(
    files: DataFrame, tool: Tool, log: Table, partitions: int | None = None
) -> Iterator[tuple[ToolRun, bool]]:
    """Run like :func:`run_tool`, but in chunks, yielding ``(run, is_last_chunk)`` for each.

    Each chunk can be published before the next starts, which bounds the work lost on interruption.
    The files are materialized once, partitioned by chunk, so each chunk reads only its own.
    """
    assigned_files, n_tasks = assign_files_to_tasks(files, partitions)
    chunk_size = tasks_per_wave(files.sparkSession)
    wave = col("wave")
    assigned_files = assigned_files.withColumn("wave", floor(col("task") / chunk_size))
    if n_tasks > chunk_size:
        assigned_files = materialize(
            assigned_files.hint("rebalance", "wave"), partition_by=["wave"]
        )
    for chunk_index, offset in enumerate(range(0, n_tasks, chunk_size)):
        chunk = assigned_files.filter(wave == chunk_index).withColumn(
            "task", col("task") - offset
        )
        yield _run_tasks(
            chunk, min(chunk_size, n_tasks - offset), tool, log
        ), offset + chunk_size >= n_tasks
